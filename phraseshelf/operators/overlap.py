"""Exact set similarity join that avoids comparing every pair of sets that share a member.

The input has one row per `owner` and `member`. Two owners are similar if they share at least
`min_shared` members and their Jaccard similarity is at least `min_similarity`.

Sets of equal size that differ only in members unique to them are equivalent: they have the same
overlap with any other set. Only one representative is compared, regardless of how many duplicates
and near-duplicates exist.

Candidate pairs are generated by prefix filtering. With members sorted globally, rarest first, two
similar sets must share a member in their prefixes (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). A very common member sorts last and generates no candidates, but
still counts during verification. If even a set's prefix members are frequent, it uses two-member
composite keys, which are far more selective. No set is ever collected into a single row.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.numbers import EPSILON
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.placement import repartition_by_key
from phraseshelf.operators.ranking import top_n_per_group, with_running_totals
from phraseshelf.scratch import materialize

# A prefix key shared by more sets than this is treated as a hot key.
CROWD_SIZE = 200
# A member is frequent for a set if its owner count exceeds this multiple of the set's size.
FREQUENT = 2
# Probes per pass and number of passes for a hot key. Sets that are still unattached afterwards are
# compared with every set under that key.
PROBES = 16
PROBING_PASSES = 3

_CANDIDATE_COLUMNS = ["key", "set_id", "size", "remaining"]
_PAIR_COLUMNS = ["set_a", "set_b", "size_a", "size_b"]


@dataclass(frozen=True)
class OverlapIndex:
    """Similarity join index that stays compact by deduplicating equivalent sets.

    `owners` maps each `owner` that may have a match to a `set_id`, the lowest owner among its
    equivalent sets. `members` lists the ordered members of each `set_id`.
    """

    owners: DataFrame
    members: DataFrame
    min_shared: int
    min_similarity: float

    def candidates(self) -> DataFrame:
        """Return the candidate set pairs for `pairs` to verify. May contain duplicates."""
        return self._candidates(*self._prefixes())

    def pairs(self) -> DataFrame:
        """Return all similar pairs, ordered `owner_a` < `owner_b`, with `shared` and `similarity`."""
        matches = self._matches(self.candidates())
        owners = self.owners.select("set_id", "owner")
        with_left_owner = lookup_join(matches, owners.toDF("set_a", "one"), "set_a")
        owner_pairs = lookup_join(
            with_left_owner, owners.toDF("set_b", "other"), "set_b"
        )
        is_canonical_pair = (F.col("set_a") != F.col("set_b")) | (
            F.col("one") < F.col("other")
        )
        return owner_pairs.filter(is_canonical_pair).select(
            F.least("one", "other").alias("owner_a"),
            F.greatest("one", "other").alias("owner_b"),
            "shared",
            "similarity",
        )

    def links(self) -> DataFrame:
        """Return `nodes` arrays with the same connected components as `pairs`, in far fewer edges."""
        matches = self._matches(self._connecting_candidates())
        set_edges = materialize(
            matches.select(F.array("set_a", "set_b").alias("nodes"))
        )
        matched_sets = set_edges.select(F.explode("nodes").alias("set_id")).distinct()
        matched_owners = lookup_join(self.owners, matched_sets, "set_id", "left_semi")
        return set_edges.union(matched_owners.select(F.array("owner", "set_id")))

    def _prefixes(self) -> tuple[DataFrame, DataFrame]:
        """Return each set's prefix keys as the smaller and as the larger side of a pair.

        The smaller set determines whether a composite key is needed, so the larger emits both kinds.
        """
        size = F.col("size")
        min_match_size = size * self.min_similarity

        def is_frequent_for(smaller_size: Column) -> Column:
            return (F.col("holders") > FREQUENT * smaller_size) & (self.min_shared > 1)

        is_frequent = is_frequent_for(size)
        smaller = self._keys(self._needed(size, size), ~is_frequent, is_frequent)
        larger = self._keys(
            self._needed(min_match_size, size),
            F.lit(True),
            is_frequent_for(min_match_size),
        )
        return materialize(smaller), materialize(larger)

    def _keys(
        self, min_overlap: Column, use_single: Column, use_composite: Column
    ) -> DataFrame:
        """Build single or composite keys for each member that could be a pair's first shared one."""
        members = self.members.withColumn("needed", min_overlap)
        remaining = F.col("remaining")
        prefix = members.filter(remaining >= F.col("needed"))
        extended_prefix = members.filter(
            use_composite & (remaining + 1 >= F.col("needed"))
        )
        second_members = extended_prefix.selectExpr(
            "set_id", "member AS second", "remaining AS later"
        )
        composite_keys = (
            prefix.filter(use_composite)
            .join(second_members, "set_id")
            .filter(F.col("later") < remaining)
        )
        composite_keys = composite_keys.withColumn("remaining", F.col("later") + 1)
        all_keys = prefix.filter(use_single).unionByName(
            composite_keys, allowMissingColumns=True
        )
        # Hash collisions are harmless: they only produce extra candidates to verify.
        return all_keys.select(
            F.xxhash64("member", "second").alias("key"), "set_id", "size", remaining
        )

    def _needed(self, size_a: Column, size_b: Column) -> Column:
        overlap = (size_a + size_b) * (self.min_similarity / (1 + self.min_similarity))
        return F.greatest(overlap * (1 - EPSILON), F.lit(self.min_shared))

    def _candidates(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Return pairs that share a prefix key and pass the positional filter, smaller set first."""
        # A small input can fan out into many pairs, so salt keys to about CROWD_SIZE sets per bucket.
        salt_counts = smaller.groupBy("key").agg(
            F.ceil(F.count("*") / CROWD_SIZE).alias("tiles")
        )
        salt = F.pmod(F.xxhash64("set_a"), "tiles")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        salted = lookup_join(
            _suffix_join_columns(smaller, "a"), salt_counts, "key"
        ).withColumn("tile", salt)
        replicated = lookup_join(
            _suffix_join_columns(larger, "b"), salt_counts, "key"
        ).withColumn("tile", all_salts)
        joined = repartition_by_key(salted, "key", "tile").join(
            repartition_by_key(replicated, "key", "tile"), ["key", "tile"]
        )
        size_a, size_b = F.col("size_a"), F.col("size_b")
        is_ordered = (size_a < size_b) | (
            (size_a == size_b) & (F.col("set_a") < F.col("set_b"))
        )
        return joined.filter(is_ordered & self._reachable()).select(_PAIR_COLUMNS)

    def _reachable(self) -> Column:
        min_overlap = self._needed(F.col("size_a"), F.col("size_b"))
        return F.least("remaining_a", "remaining_b") >= min_overlap

    def _connecting_candidates(self) -> DataFrame:
        """Return candidate pairs, pruning hot-key pairs that cannot change connectivity.

        The smallest set under a hot key is its hub. The first pass attaches the sets that match the
        hub, and later passes attach those that match a sample of the newly attached sets. Attached
        sets are connected transitively, whether or not they match each other, so only unattached
        sets are compared with every set under the key.
        """
        smaller, larger = self._prefixes()
        hub = F.min(F.struct("size", "set_id", "remaining"))
        key_stats = smaller.groupBy("key").agg(
            F.count("*").alias("sets"), hub.alias("hub")
        )
        frontier = materialize(
            key_stats.filter(F.col("sets") > CROWD_SIZE).select("key", "hub.*")
        )
        if frontier.isEmpty():
            return self._candidates(smaller, larger)
        attached, pair_dfs = frontier.select("key", "set_id"), []

        def exclude_attached(df: DataFrame) -> DataFrame:
            return df.join(attached, ["key", "set_id"], "left_anti")

        for _ in range(PROBING_PASSES):
            new_edges = materialize(self._spokes(frontier, exclude_attached(larger)))
            if new_edges.isEmpty():
                break
            pair_dfs.append(new_edges.select(_PAIR_COLUMNS))
            frontier = new_edges.select("key", "set_b", "size_b", "remaining_b").toDF(
                *_CANDIDATE_COLUMNS
            )
            attached = attached.union(frontier.select("key", "set_id"))
        pair_dfs.append(self._candidates(exclude_attached(smaller), larger))
        pair_dfs.append(self._candidates(smaller, exclude_attached(larger)))
        return reduce(DataFrame.union, pair_dfs)

    def _spokes(self, attached: DataFrame, unattached: DataFrame) -> DataFrame:
        """Probe a sample of attached sets and return at most one match per key and unattached set."""
        probes = top_n_per_group(
            attached, ["key"], [F.xxhash64("set_id"), "set_id"], PROBES
        )
        joined = lookup_join(
            _suffix_join_columns(unattached, "b"),
            _suffix_join_columns(probes, "a"),
            "key",
        )
        candidates = materialize(joined.filter(self._reachable()))
        matches = candidates.join(
            self._matches(candidates.select(_PAIR_COLUMNS)),
            ["set_a", "set_b"],
            "left_semi",
        )
        return matches.dropDuplicates(["key", "set_b"])

    def _matches(self, candidates: DataFrame) -> DataFrame:
        """Return verified candidates, plus self-pairs for sets whose owners match each other."""
        pair_overlaps = _with_intersection_size(candidates.distinct(), self.members)
        duplicates = self.owners.filter(F.col("owner") != F.col("set_id"))
        self_pairs = duplicates.selectExpr(
            "set_id AS set_a",
            "set_id AS set_b",
            "size AS size_a",
            "size AS size_b",
            "common AS shared",
        )
        shared = F.col("shared")
        similarity = shared / (F.col("size_a") + F.col("size_b") - shared)
        all_pairs = pair_overlaps.unionByName(self_pairs.distinct())
        matches = all_pairs.filter(
            (shared >= self.min_shared) & (similarity >= self.min_similarity)
        )
        return matches.select("set_a", "set_b", shared, similarity.alias("similarity"))


def build_overlap_index(
    memberships: DataFrame, min_shared: int, min_similarity: float
) -> OverlapIndex:
    """Build an `OverlapIndex`. `memberships` must be deduplicated and is scanned several times."""
    member_counts = memberships.groupBy("member").agg(F.count("*").alias("holders"))
    shared_members = materialize(
        lookup_join(memberships, member_counts.filter("holders > 1"), "member")
    )
    owners = materialize(
        _group_equivalent_sets(memberships, shared_members, min_shared, min_similarity)
    )
    representatives = owners.filter(F.col("owner") == F.col("set_id"))
    members = materialize(_order_members(shared_members, representatives))
    return OverlapIndex(owners, members, min_shared, min_similarity)


def _group_equivalent_sets(
    memberships: DataFrame,
    shared_members: DataFrame,
    min_shared: int,
    min_similarity: float,
) -> DataFrame:
    """Return owners with enough shared members (`common`), along with their `size` and `set_id`.

    Each owner's shared members are identified by an order-independent 120-bit fingerprint.
    """
    digest = F.md5("member")
    digest_parts = [
        F.conv(F.substring(digest, start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    ]
    fingerprints = shared_members.groupBy("owner").agg(
        F.count("*").alias("common"),
        F.struct([F.bit_xor(part) for part in digest_parts]).alias("fingerprint"),
    )
    sizes = memberships.groupBy("owner").agg(F.count("*").alias("size"))
    shared_count = F.col("common")
    meets_thresholds = (shared_count >= min_shared) & (
        shared_count / F.col("size") >= min_similarity
    )
    eligible_sets = fingerprints.join(sizes, "owner").filter(meets_thresholds)
    representatives = eligible_sets.groupBy("size", "fingerprint").agg(
        F.min("owner").alias("set_id")
    )
    return lookup_join(eligible_sets, representatives, ["size", "fingerprint"]).drop(
        "fingerprint"
    )


def _order_members(shared_members: DataFrame, sets: DataFrame) -> DataFrame:
    """Rank each set's shared members rarest first; `remaining` counts this and all later members."""
    members = shared_members.join(sets, "owner").select(
        "member", "holders", "set_id", "size"
    )
    most_common_first = [F.desc("holders"), F.desc("member")]
    return with_running_totals(
        members, {"remaining": F.lit(1)}, ["set_id"], most_common_first
    )


def _suffix_join_columns(prefixes: DataFrame, suffix: str) -> DataFrame:
    suffixed_cols = [f"{name}_{suffix}" for name in ("set", "size", "remaining")]
    return prefixes.select(_CANDIDATE_COLUMNS).toDF("key", *suffixed_cols)


def _with_intersection_size(
    candidates: DataFrame, shared_members: DataFrame
) -> DataFrame:
    """Compute each pair's intersection size by looking up the smaller set's members in the larger."""
    members = shared_members.select("set_id", "member")
    probes = lookup_join(candidates, members.toDF("set_a", "member"), "set_a")
    intersection = probes.join(
        members.toDF("set_b", "member"), ["set_b", "member"], "left_semi"
    )
    return intersection.groupBy(candidates.columns).agg(F.count("*").alias("shared"))
