"""Tests for column expressions against hand-computed values and standard library results."""

from datetime import date, datetime
from html.parser import HTMLParser
from itertools import product

import pytest
from pyspark.sql import functions as F

from phraseshelf.functions import dates, fields, identifiers, text
from phraseshelf.functions.links import anchor_targets
from phraseshelf.sources.corpus_files import shard_code

CASES = {
    dates.year_in: {
        "c1961": 1961,
        "197?": None,
        "12345": 1234,
        "0999": 999,
        "": None,
        None: None,
    },
    dates.completed_date: {
        "1983": "1983-07-01",
        "1983-05": "1983-05-15",
        "1983-05-12": "1983-05-12",
        "c1961": "c1961-07-01",
        "1972-1974": "1972-1974-15",
    },
    dates.real_date: {
        "2000-02-29": date(2000, 2, 29),
        **dict.fromkeys(
            ["1900-02-29", "1983", " 1983-05-12", "1983-05-12\n", "0000-07-01"]
        ),
    },
    fields.plain_decimal: {
        "4": 4.0,
        "03.50": 3.5,
        **dict.fromkeys(["4.", ".5", "1e3", "4\n", "NaN"]),
    },
    fields.plain_integer: {
        "000000000007": 7,
        **dict.fromkeys(["2147483648", "+1", " 1", ""]),
    },
    fields.unquoted: {'"""Red"""': '"Red"', '"': '"', '""': "", 'a""b': 'a""b'},
    identifiers.normal_isbn: {
        "0-306-40615-2": "9780306406157",
        "080442957x": "9780804429573",
        "978 0306406150": "9780306406150",
        "LIB:77": None,
    },
    identifiers.has_right_check_digit: {
        **dict.fromkeys(
            ["0-306-40615-2", "080442957x", "080442957X", "9780306406157"], True
        ),
        **dict.fromkeys(["0306406153", "9780306406150", "LIB:77", None], False),
    },
    text.shard_of: {
        "The end": "th",
        **dict.fromkeys(["a", "a b", "éa", "Ka", ""], "other"),
    },
    text.title_key: {
        " The  END: 2! (Saga, #2)": "the end 2",
        "Été": "été",
        "(x)": "",
        "½ a": "a",
    },
    text.without_accents: {"Été": "Ete", "é": "e", "書": "書"},
    shard_code: {"x-20120701-ab.gz": "ab", "x-other.gz": "other", "x-ab_gz": "ab"},
}


def evaluate(spark, function, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("function", CASES)
def test_known_values(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_time_labels_truncate_and_ignore_session_timezone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2024, 3, 10, 2, 5, 9, 999_999)
    labels = {
        dates.minute_label: "2024-03-10 02:05",
        dates.millisecond_label: "20240310020509999",
    }
    for function, label in labels.items():
        assert evaluate(spark, function, [dst_gap_time], "TIMESTAMP_NTZ") == {
            dst_gap_time: label
        }


def parse_csv_reference(line):
    """Parse a CSV line character by character and return its fields, or None if it is malformed."""
    values, rest = [], line + ","
    while rest:
        if rest[0] != '"':
            value, rest = rest.split(",", 1)
            if '"' in value:
                return None
        else:
            value, rest = "", rest[1:]
            while rest and (rest[0] != '"' or rest.startswith('""')):
                width = 2 if rest[0] in '\\"' else 1
                value = value + rest[width - 1]
                rest = rest[width:]
            if not rest.startswith('",'):
                return None
            rest = rest[2:]
        values.append(value)
    return values


def test_csv_parsing_matches_reference_on_all_short_lines(spark):
    def parse_line(line):
        parsed_fields = F.transform(fields.split_csv_fields(line), fields.csv_text)
        return F.when(fields.is_csv_record(line, 2), parsed_fields)

    lines = [
        "".join(line) for length in range(8) for line in product('a,"\\', repeat=length)
    ]
    reference = {line: parse_csv_reference(line) or [] for line in lines}
    expected = {
        line: values if len(values) == 2 else None for line, values in reference.items()
    }
    assert evaluate(spark, parse_line, lines) == expected


class LinkParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.targets = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "a" and (target := dict(reversed(attrs)).get("href")):
            self.targets.append(target)


def test_link_extraction_matches_html_parser(spark):
    pages = [
        """<A\nHREF = 'one'><a href=two/ x><a x=y href="it's"/><a title="a"href="tight">""",
        """<img alt="<a href='in-value'>"><a title="<!--" href="after"><p>--></p>""",
        """<script>s = '<a href="script">'</script><style>/* <a href=css> */</style><a href=z>""",
        """<a data-href="no"><a hreflang="en" href="yes"><area href="map">
            <a href>1 < 2<a href=3>""",
        """<!-- <a href="hidden"> --><a href="first" href="second"><a href="cut""",
        "<a " + "x='y' " * 20_000 + "href=far>",
    ]
    assert evaluate(spark, anchor_targets, pages) == {
        page: LinkParser(page).targets for page in pages
    }
