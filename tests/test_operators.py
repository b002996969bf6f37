"""Tests comparing the generic operators with brute-force results across many partitions."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from phraseshelf.operators import components, crawl, overlap, pages, ranking, ratings
from phraseshelf.operators.overlap import build_overlap_index
from phraseshelf.operators.typos import best_neighbors
from phraseshelf.sources.tables import SCHEMAS
from tests.awkward import START
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.inputs import body

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def lopsided():
    """Return sorted, skewed (group, position, value) rows with one hot key and one null key."""
    rng = Random(1)
    group_sizes = {None: 60, "a": 1, "hot": 400, "z": 3}
    return [
        (name, n, rng.randint(0, 5))
        for name, size in group_sizes.items()
        for n in range(size)
    ]


def test_running_total_continues_across_partitions(spark, lopsided):
    df = spark.createDataFrame(lopsided[::-1], "name STRING, position INT, value INT")
    result = ranking.with_running_totals(
        df, {"total": F.col("value")}, ["name"], ["position"]
    )
    groups = groupby(lopsided, key=lambda row: row[0])
    expected = [
        total for _, rows in groups for total in accumulate(row[2] for row in rows)
    ]
    assert [row[3] for row in collect_sorted_rows(result)] == expected


def test_previous_row_is_found_across_partitions(spark, lopsided):
    df = spark.createDataFrame(lopsided[::-1], "name STRING, position INT, value INT")
    result = ranking.with_previous_row(df, ["position"], ["name"], ["position"])
    actual = collect_sorted_rows(result.select("name", "position", "previous.position"))
    assert actual == [(name, n, n - 1 if n else None) for name, n, _ in lopsided]


def test_as_of_join_finds_effective_version_across_partitions(spark, lopsided):
    versions = [
        ("hot", 10, 1, "early"),
        ("hot", 350, 3, "winner"),
        ("hot", 350, 2, "loser"),
        ("hot", 390, 4, None),
        ("a", 1, 5, "too late"),
        ("other", 0, 6, "unasked"),
    ]

    def get_label_as_of(name, position):
        candidates = [
            version
            for version in versions
            if version[0] == name and version[1] <= position
        ]
        return max(candidates)[3] if candidates else None

    result = ranking.as_of_join(
        spark.createDataFrame(lopsided * 2, "name STRING, position INT, value INT"),
        spark.createDataFrame(
            versions * 2, "name STRING, since INT, number INT, label STRING"
        ),
        "name",
        "position",
    )
    assert collect_sorted_rows(result) == [
        (*row, get_label_as_of(*row[:2])) for row in lopsided for _ in range(2)
    ]


def test_merged_rating_counts_unrated_reader_rows_as_pairs(spark):
    volumes = [("A", 4.0), ("A", 2.0), ("B", 5.0), ("C", 1.0)]
    readers = [("A", 5.0), ("A", 0.0), ("B", None), ("B", -1.0), (None, 3.0)]
    dfs = [
        spark.createDataFrame(rows, ["isbn13", "rating"]) for rows in (volumes, readers)
    ]
    merged_df = ratings.merge(*dfs, ["isbn13"])
    assert collect_sorted_rows(merged_df) == [
        ("A", (4.5 + 4 + 3.5 + 2) / 4),
        ("B", 5.0),
        ("C", 1.0),
    ]


@pytest.mark.parametrize("portion", [components.EDGES_PER_PORTION, 40])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, configure, monkeypatch, portion
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(components, "EDGES_PER_PORTION", portion)
    chain = [f"c{n:04}" for n in range(600)]
    spokes = [f"s{n}" for n in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "é hub") for spoke in spokes),
        ("", ""),
        ("y", "x"),
    ]
    rows = [(list(nodes),) for nodes in [*edges, ("u", "v", "w"), ("lone",), ()]]
    links_df = spark.createDataFrame([*rows, *rows, (None,)], "nodes ARRAY<STRING>")
    result = components.connected_components(links_df)
    groups = [chain, [*spokes, "é hub"], [""], ["x", "y"], ["u", "v", "w"], ["lone"]]
    assert collect_sorted_rows(result) == sorted(
        (n, min(group), len(group)) for group in groups for n in group
    )


@pytest.mark.parametrize(
    ("min_shared", "min_similarity"), [(3, 0.5), (1, 0.2), (2, 0.8)]
)
def test_overlap_index_matches_brute_force_jaccard(
    spark, monkeypatch, min_shared, min_similarity
):
    rng = Random(2)
    sets = {
        f"o{n:03}": {"all", *(f"m{int(rng.expovariate(0.2))}" for _ in range(n % 14))}
        for n in range(160)
    }
    sets |= {f"p{n}": sets[f"o{n % 3 + 5:03}"] for n in range(9)}
    for n in range(40):
        sets[f"q{n}"] = sets[f"o{n % 2 + 5:03}"] | {
            f"own {n} {m}" for m in range(n % 5)
        }
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    memberships_df = spark.createDataFrame(rows, ["owner", "member"])
    all_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    expected = [
        pair
        for pair in all_pairs
        if pair[2] >= min_shared and pair[3] >= min_similarity
    ]
    overlap_index = build_overlap_index(memberships_df, min_shared, min_similarity)
    assert collect_sorted_rows(overlap_index.pairs()) == expected
    for size_threshold in (overlap.CROWD_SIZE, 2):
        monkeypatch.setattr(overlap, "CROWD_SIZE", size_threshold)
        links = [row.nodes for row in overlap_index.links().collect()]
        assert find_connected_components(links) == find_connected_components(
            pair[:2] for pair in expected
        )


def test_small_sets_of_frequent_members_generate_few_candidate_pairs(spark):
    rng = Random(7)
    sets = {f"o{n:05}": sorted(rng.sample(range(300), 4)) for n in range(20_000)}
    owners_by_triple = defaultdict(list)
    for owner, members in sets.items():
        for triple in combinations(members, 3):
            owners_by_triple[triple].append(owner)
    expected = {
        pair for owners in owners_by_triple.values() for pair in combinations(owners, 2)
    }
    rows = [
        (owner, str(member)) for owner, members in sets.items() for member in members
    ]
    overlap_index = build_overlap_index(
        spark.createDataFrame(rows, ["owner", "member"]), 3, 0.5
    )
    assert collect_sorted_rows(
        overlap_index.pairs().select("owner_a", "owner_b")
    ) == sorted(expected)
    assert overlap_index.candidates().count() < 200_000


def test_top_n_is_unchanged_above_window_group_limit_threshold(
    spark, configure, many_tasks
):
    df = spark.range(200).selectExpr("id % 3 AS name", "id")
    expected = ranking.top_n_per_group(df, ["name"], [F.desc("id")], 20).toArrow()
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    result = ranking.top_n_per_group(df, ["name"], [F.desc("id")], 20)
    assert_same_rows(result.toArrow(), expected)


def find_connected_components(links) -> set[frozenset]:
    groups = set()
    for link in map(frozenset, links):
        overlapping = {group for group in groups if group & link}
        groups = groups - overlapping | {link.union(*overlapping)}
    return groups


def test_near_duplicate_cluster_avoids_pairwise_links(spark):
    num_owners = 20_000

    def count_links(extra_members_sql: str) -> int:
        members_expr = f"explode(concat(split('abcdefgh', ''), array({extra_members_sql}))) AS member"
        memberships_df = spark.range(num_owners).selectExpr(
            "string(id) AS owner", members_expr
        )
        return build_overlap_index(memberships_df, 3, 0.5).links().count()

    assert count_links("string(id)") == num_owners + 1
    num_hub_links = num_owners - 1
    num_neighbor_links = num_owners - 2
    assert (
        count_links("string(id), string(id + 1)")
        == num_owners + num_hub_links + num_neighbor_links
    )


def test_cluster_mostly_dissimilar_to_its_hub_avoids_pairwise_links(spark):
    sets = Random(4).sample(list(combinations("abcdefghijklmnop", 10)), 5000)
    rows = [
        (f"o{n:04}", member) for n, members in enumerate(sets) for member in members
    ]
    links_df = build_overlap_index(
        spark.createDataFrame(rows, ["owner", "member"]), 3, 0.5
    ).links()
    # About 40% of the 12 million pairs meet the similarity threshold.
    assert links_df.count() < 100_000
    components_df = components.connected_components(links_df).select(
        "component", "component_size"
    )
    assert collect_sorted_rows(components_df.distinct()) == [("o0000", len(sets))]


def test_typo_neighbors_match_brute_force_edit_distance_one(spark):
    alphabet = "a \U0001f4d6"
    texts = [
        "".join(text)
        for length in range(6)
        for text in product(alphabet, repeat=length)
    ]
    Random(3).shuffle(texts)

    def generate_edits(text):
        splits = [(text[:n], text[n:]) for n in range(len(text) + 1)]
        insertions = ["", *alphabet]
        return {
            head + char + tail[n:]
            for head, tail in splits
            for char in insertions
            for n in (0, 1)
        }

    for queries, vocabulary in ((texts[:100], texts[100:]), (texts[100:], texts[:100])):
        dfs = [
            spark.createDataFrame(zip(side), "text STRING")
            for side in (queries, vocabulary)
        ]
        neighbors = {text: generate_edits(text) & set(vocabulary) for text in queries}
        expected = sorted(
            (text, min(matches), max(matches))
            for text, matches in neighbors.items()
            if matches
        )
        assert (
            collect_sorted_rows(best_neighbors(*dfs, "text", F.col("text"))) == expected
        )


def test_finds_id_gaps_too_large_to_enumerate(spark):
    fetches = [
        (1, "lost"),
        (3, None),
        (7, "lost"),
        (10**15, None),
        (10**15 + 2, "lost"),
    ]
    result = crawl.find_id_gaps(
        spark.createDataFrame(fetches, "book_id BIGINT, fetch_error STRING")
    )
    assert collect_sorted_rows(result) == [
        (1, 2, 1, 1),
        (4, 10**15 - 1, 1, 10**15 - 5),
        (10**15 + 1, 10**15 + 2, 1, 1),
    ]


def test_fetch_plan_covers_large_total_without_gaps_or_overlap(spark):
    searches_df = spark.createDataFrame([(1, "a b", START)], SCHEMAS["searches"])
    pages_df = spark.createDataFrame(
        [(1, 1, 0, START, body(total=800_001))], SCHEMAS["volume_pages"]
    )
    plan = pages.build_fetch_plan(searches_df, pages_df).collect()
    assert sorted(row.start_index for row in plan) == list(range(0, 800_001, 40))
    assert Counter(row.landed for row in plan) == {True: 1, False: 20_000}


def test_nonstandard_json_is_classified_as_malformed(spark):
    # Deliberately invalid JSON that only a lenient parser would accept.
    bodies = [
        '{"totalItems": 1,}',
        '{"x": NaN}',
        '{"x": "a\tb"}',
        '{"items":[{"x": tru}]}',
        "{}]}",
    ]
    rows = [(n, 1, 0, START, text) for n, text in enumerate(bodies)]
    classified_df = pages.classify_pages(
        spark.createDataFrame(rows, SCHEMAS["volume_pages"])
    )
    assert collect_sorted_rows(classified_df.select("page_status").distinct()) == [
        ("malformed",)
    ]
