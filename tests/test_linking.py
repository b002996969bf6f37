"""Tests for linking volumes to reader books, using synthetic cases and held-out identifiers."""

from random import Random

from pyspark.sql import functions as F

from phraseshelf.operators.linking import link_books
from phraseshelf.plans.matching import edition_groups, link_books_across_sources
from phraseshelf.sources.tables import read_tables
from tests.inputs import hit

RIVER = "9780306406157"
HILL = "9780804429573"
POEMS = "9780000000002"
OTHER_POEMS = "9780000000019"
LAKE = "9780000000026"
LAKE_REPRINT = "9780000000033"
UNKNOWN = "9780000000040"


def test_classifies_each_evidence_type(spark, tables, many_tasks):
    reader_rows = [
        ("The Long River (Waters, #1)", "0306406152", None, 4.0),
        ("THE LONG RIVER", None, "", 2.0),
        ("Over the Green Hill", None, HILL, 0.0),
        ("Collected Poems", None, POEMS, 3.0),
        ("Collected Poems", None, OTHER_POEMS, 3.0),
        ("A Quiet Lake", None, LAKE, 3.0),
        ("Never Numbered", None, None, 5.0),
        (None, None, None, 1.0),
        *((f"Collected Poems of Poet {n}", None, None, 3.0) for n in range(9)),
    ]
    expected = {
        ("The Long River", "978-0306406157"): ("identifier", RIVER),
        ("The Long Rivre", "9780306406150"): ("identifier", RIVER),
        (None, "0306406152"): ("identifier", RIVER),
        ("Thé long river!", "LIB:1"): ("title", RIVER),
        ("The Long River", "9780306496157"): ("title", RIVER),
        ("Over the Green Hill", RIVER): ("title", HILL),
        ("Never numbered", UNKNOWN): ("title", "title:never numbered"),
        ("Der lange Fluss", RIVER): ("retitled", RIVER),
        ("Der lange Fluss", None): ("known_alias", RIVER),
        ("Over the Gren Hill", None): ("similar_title", HILL),
        ("Collected Poems", POEMS): ("identifier", POEMS),
        ("Collected Poems", None): ("shared_title", None),
        ("Colected Poems", None): ("shared_title", None),
        ("A Quiet Lake", LAKE_REPRINT): ("other_edition", LAKE),
        ("Something Else", "LIB:2"): ("unknown", None),
        ("", ""): ("unknown", None),
    }
    hits = [
        hit("a b", isbn13, title)
        for title, isbn13 in [*expected, *expected, (None, None)]
    ]
    data_dir = tables(volume_hits=hits, reader_ratings=reader_rows)
    links = link_books_across_sources(spark, data_dir).collect()
    assert len(links) == len(expected)
    assert {(r.title, r.isbn13): (r.evidence, r.reader_book) for r in links} == expected
    assert {r.reader_rating for r in links if r.reader_book == RIVER} == {3.0}


def test_fuzzy_match_overrides_wrong_isbn_and_parentheses_disambiguate(spark, tables):
    titles = {
        RIVER: "The Long River",
        HILL: "Over the Green Hill",
        LAKE: "Dracula",
        POEMS: "Works (Vol. 1)",
        OTHER_POEMS: "Works (Vol. 2)",
        LAKE_REPRINT: "It",
    }
    expected = {
        ("Over the Gren Hill", RIVER): ("similar_title", HILL),
        ("Over the Gren Hill", None): ("similar_title", HILL),
        ("Over the Grene Hill", None): ("similar_title", HILL),
        ("Dracola", None): ("similar_title", LAKE),
        ("Dracula (Illustrated)", None): ("title", LAKE),
        ("If", None): ("unknown", None),
        ("Works (Vol. 2)", None): ("title", OTHER_POEMS),
        ("Works (Vol. 2)", POEMS): ("title", OTHER_POEMS),
        ("Wroks (Vol. 1)", None): ("similar_title", POEMS),
        ("Works (Vol. 3)", None): ("unknown", None),
        ("Works", None): ("shared_title", None),
        ("Works", POEMS): ("identifier", POEMS),
    }
    data_dir = tables(
        volume_hits=[hit("a b", isbn13, title) for title, isbn13 in expected],
        reader_ratings=[(title, None, isbn13, 4.0) for isbn13, title in titles.items()],
    )
    links = link_books_across_sources(spark, data_dir).collect()
    assert {(r.title, r.isbn13): (r.evidence, r.reader_book) for r in links} == expected


def test_precision_and_recall_with_corrupted_identifiers_and_titles(spark, sample_dir):
    (readers_df,), rng = read_tables(spark, sample_dir, "reader_ratings"), Random(1)
    readers_pdf = (
        readers_df.where(F.col("isbn13").rlike("^97[0-9]{11}$"))
        .dropna(subset="title")
        .toPandas()
    )
    books_pdf = readers_pdf.drop_duplicates("isbn13").drop_duplicates(
        "title", keep=False
    )

    def add_typo(title: str) -> str:
        """Corrupt the title with a random transposition, deletion or insertion."""
        pos = rng.randrange(max(len(title.partition(" (")[0]) - 1, 1))
        pair = title[pos : pos + 2]
        return (
            title[:pos]
            + rng.choice([pair[::-1], pair[1:], "x" + pair])
            + title[pos + 2 :]
        )

    ground_truth = {
        (
            add_typo(title),
            rng.choice([None, rng.choice(list(books_pdf.isbn13))]),
        ): isbn13
        for title, isbn13 in zip(books_pdf.title, books_pdf.isbn13)
    }
    hits_df = spark.createDataFrame(list(ground_truth), "title STRING, isbn13 STRING")
    matches = link_books(hits_df, readers_df).dropna(subset="reader_book").collect()
    num_correct = sum(
        row.reader_book == ground_truth[row.title, row.isbn13] for row in matches
    )
    assert num_correct / len(matches) > 0.9 and num_correct / len(ground_truth) > 0.85


def test_precision_and_recall_with_titles_only(spark, sample_dir):
    hits_df, readers_df = read_tables(
        spark, sample_dir, "volume_hits", "reader_ratings"
    )
    masked_df = hits_df.withColumn("isbn13", F.concat(F.lit("HIDDEN:"), "isbn13"))
    links_pdf = (
        link_books(masked_df, readers_df).toPandas().dropna(subset=["title", "isbn13"])
    )
    links_pdf["truth"] = links_pdf.isbn13.str.removeprefix("HIDDEN:")
    linkable_pdf = links_pdf[
        links_pdf.truth.isin(readers_df.toPandas().isbn13)
        & links_pdf.truth.str.isdigit()
    ]
    matched_pdf = linkable_pdf.dropna(subset="reader_book")
    assert len(matched_pdf) > 0.9 * len(linkable_pdf)
    exact_pdf, editions_pdf = (
        matched_pdf[(matched_pdf.evidence == "other_edition") == flag]
        for flag in (False, True)
    )
    assert (exact_pdf.reader_book == exact_pdf.truth).mean() > 0.98

    # Edition groups are an independent check: pages list many (not all) editions with their predecessor.
    group_by_isbn = (
        edition_groups(spark, sample_dir).toPandas().set_index("identifier").group_id
    )
    assert (
        editions_pdf.reader_book.map(group_by_isbn)
        == editions_pdf.truth.map(group_by_isbn)
    ).mean() > 0.7
