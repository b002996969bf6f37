"""Small input tables covering edge cases. All data is synthetic; invalid values are intentional."""

from datetime import datetime, timedelta
from random import Random

from phraseshelf.sources.corpus_files import BASE_URL, EDITION
from tests.inputs import bigram, body, hit, item

_random = Random(7)
_pick = _random.choice

# This local time does not exist in New York because of the daylight saving time transition.
START = datetime(2024, 3, 10, 2, 30)

PHRASES = [
    "thalen voric",
    "Thalen voric",
    "thalen voric ",
    "",
    "é b",
    "\U0001f4d6 b",
    "～ b",
]
TITLES = [
    None,
    "",
    "Plain",
    "plain (Saga, #2)",
    ' "Q", \\ ',
    "tab\there",
    "two\r\nlines",
    "(x)",
]
CATEGORIES = [None, "", "Law", "LAW", " law", "Éire", "éire", "\U0001f4d6", "～"]
IDENTIFIERS = [
    *(None, "", "9780306406157", "0306406152", "0-306-40615-2", "978 0306406157"),
    *(
        "080442957X",
        "080442957x",
        "9780804429573",
        "LIB:77",
        "9780306406157\n",
        "٠١٢٣٤٥٦٧٨٩",
    ),
]
DATES = [
    *(
        None,
        "",
        "1983",
        "1983-05",
        "1983-05-12",
        "197?",
        "c1961",
        "1972-1974",
        "1999-02-30",
    ),
    *(
        "2000-02-29",
        "0000",
        "0999",
        " 1900",
        "19835",
        "1983-5-1",
        "1983-05-12\n",
        "١٩٨٣",
    ),
]
RATINGS = [None, 1.0, 3.5, 5.0]
BROKEN_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"totalItems": 1}]',
        "<html>502</html>",
        "{}",
    ),
    '{"totalItems": 1, "items": [{"volumeInfo": {"title": "Cut"}}',
    '{"totalItems": 1, "items": [{"volumeInfo": {"title": "Tail"}}]} <html>',
    '{"totalItems": 1}{"totalItems": 2}',
    '{"totalItems": 1}, {"totalItems": 2}',
    "{'totalItems': 1}",
    '{"totalItems": 3, "items": null}',
    '{"totalItems": 3, "items": [null, {}, {"volumeInfo": null}]}',
    body(
        {
            "volumeInfo": {
                "title": "T",
                "industryIdentifiers": [None, {"identifier": "Z"}],
            }
        }
    ),
    '{"items": [{"volumeInfo": {"title": "No total"}}]}',
    '{"error": {}}',
    '{"error": null, "totalItems": 0}',
    '{"error": {"code": 429}, "totalItems": 9, "items": [{"volumeInfo": {"title": "Both"}}]}',
]


def _make_item() -> dict:
    identifiers = _random.sample(IDENTIFIERS, _pick([0, 1, 1, 1, 1]))
    categories = _random.sample(CATEGORIES, _pick([0, 1, 1, 2]))
    return item(_pick(TITLES), identifiers, categories, _pick(RATINGS), _pick(DATES))


def _make_pages() -> list[tuple]:
    well_formed = [
        body(
            *(_make_item() for _ in range(size % 20)),
            total=total,
            indent=_pick([None, 1]),
        )
        for size, total in enumerate([None, -5, 0, 1, 40, 41, 130] * 8)
    ]
    id_chain = body(
        *(item("Chain", [f"E{n * 7 % 31}", f"E{(n + 1) * 7 % 31}"]) for n in range(25))
    )
    delays = [
        timedelta(seconds=seconds) for seconds in (-1, 0, 30, 60, 60.000001, 3600)
    ]
    return [
        (
            page_id,
            _random.randint(1, 16),
            _pick([0, 0, 40, 80]),
            START + _pick(delays),
            text,
        )
        for page_id, text in enumerate(
            [*BROKEN_BODIES, *well_formed, *well_formed[-5:], id_chain]
        )
    ]


def _hits() -> list[tuple]:
    random_rows = [
        tuple(map(_pick, (PHRASES, TITLES, IDENTIFIERS, CATEGORIES, RATINGS, DATES)))
        for _ in range(600)
    ]
    overlapping = [
        hit(f"slide {n}", f"S{book}") for n in range(12) for book in range(n, n + 4)
    ]
    identical = [hit(f"copy {n}", f"S{book}") for n in range(4) for book in range(3)]
    return [
        *random_rows,
        *random_rows[:40],
        *overlapping,
        *identical,
        hit("bookless", None),
    ]


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def _make_volume_lines() -> list[tuple]:
    layouts = {
        "rated": ["9780306406157", "Law", "1999-07-01", "4.5", "Title", "1999", "1990"],
        "dated": [
            "0306406152",
            "Law",
            "1999-07-01",
            "Name",
            "1999",
            "1990",
            "1999-07-01 12:00:00",
        ],
    }
    edge_values = [
        *(
            "",
            '""',
            '"',
            '"""Q"""',
            'a""b',
            '"1999"',
            "1999.0",
            "4.",
            "-1",
            " 4",
            "12345",
            "٤",
        ),
        *(
            "1999-02-29",
            "1999-7-1",
            "0000-07-01",
            "1999-07-01 24:00:00",
            "1999-07-01T12:00:00",
        ),
        *("\U0001f4d6" * length for length in (25, 26, 50, 51, 255, 256)),
    ]
    files = {"notes.txt": ["ignored"], "UPPER.RATED.TSV": ["ignored"]}
    for layout, fields in layouts.items():
        valid_line = "\t".join(fields)
        files[f"shape.{layout}.tsv"] = [
            valid_line,
            "",
            valid_line + "\t",
            "\t".join(fields[:-1]),
        ]
        files[f"wide.{layout}.tsv"] = [
            valid_line.replace("Law", f"C{n * n % 29}") for n in range(40)
        ]
        for index in range(len(fields)):
            for n, value in enumerate(edge_values):
                modified_line = "\t".join(
                    [*fields[:index], value, *fields[index + 1 :]]
                )
                files[f"field {index}+{n}.{layout}.tsv"] = [valid_line, modified_line]
    return _number_lines(files)


def _make_rating_lines() -> list[tuple]:
    lines = [
        *(
            "Plain,1,2,3.5",
            "Plain,1,2,3.5",
            "",
            ",,,",
            '"","","",""',
            " a , b , c , 4 ",
            "a,b,c",
        ),
        *(
            '"a, ""b""",1,2,4',
            r'"a \"b\" \\ \n",1,2,"4"',
            r"a\,1,2,4",
            r'"a\",1,2,4',
            "a,b,c,d,e",
        ),
        *(
            '"open,1,2,4',
            'mid"dle,1,2,4',
            '"a"b,1,2,4',
            '"""",1,2,4.',
            '""",1,2,4',
            "a,1,2,1e3",
        ),
        '"' + "long \\, " * 5000 + '",1,2,0',
    ]
    unrelated_names = ["merged.csv", "other.csv", "reviews.CSV", "reviews_1.csv.tmp"]
    unrelated_files = dict.fromkeys(unrelated_names, lines[:3])
    return _number_lines(
        {"reviews_1.csv": lines, "reviews.csv": lines[:2], **unrelated_files}
    )


def _make_rating_records() -> list[tuple]:
    records = [
        (
            record_id,
            _pick([-2, 0, 1, 2, 5, 6, 9, 20, 21, 22, 40]),
            START + timedelta(days=_random.randint(0, 3)),
            _pick([None, None, None, "timeout", ""]),
            _pick(TITLES),
            _pick(IDENTIFIERS),
            _pick([*IDENTIFIERS, "9781111111113"]),
            _pick(["eng", "eng", "eng", "eng", "ENG", "eng ", "en-US", None]),
            _pick(["3.87", "4", "0.0", "3,87", "n/a", "", "4.", " 4", None]),
        )
        for record_id in range(150)
    ]
    failures = [
        (200 + n, n, START, "timeout", *[None] * 5) for n in (-7, -5, 7, 8, 12, 14, 44)
    ]
    return [*records, *records[:10], *failures]


def _make_bigram_lines() -> list[tuple]:
    counts = ["1", "7", "0", "007", "2147483647", "2147483648", "", "-1", " 5", "5.0"]
    names = [f"corpus-{EDITION}-{code}.gz" for code in ("th", "ab", "a_")] + [
        "corpus-fre-th.gz"
    ]

    def make_lines() -> list[str]:
        phrases = [*PHRASES, '" \\', "ab new", "a", "KK"]
        columns = (phrases, ["2007", "2008", "2009", "year"], counts, counts)
        random_lines = ["\t".join(map(_pick, columns)) for _ in range(60)]
        malformed = [
            "",
            "\t",
            "no tabs 2008 1 1",
            "ab new\t2001\t1\t1\textra",
            "ab new\t2001\t1",
        ]
        return [*random_lines, *malformed]

    return [
        (n, *row)
        for n in (1, 2, 10)
        for row in _number_lines({name: make_lines() for name in names})
    ]


def _make_bigrams() -> list[tuple]:
    extra_phrases = [
        "a",
        "ab",
        "a  b",
        " a",
        "a b c",
        "thalen_NOUN voric",
        "a b_X",
        "a_x b",
        "É b",
        None,
    ]
    years = [None, *range(1960, 1975), *range(1979, 2009)]
    counts = [None, 0, -1, 1, 1, 2, 7, 7, 60, 900]
    random_rows = [
        bigram(*map(_pick, ([*PHRASES, *extra_phrases], years, counts, counts)))
        for _ in range(1200)
    ]
    tied_rows = [bigram(f"thalen w{n}", 1989 + n, 100) for n in range(20)]
    max_int_rows = [bigram("huge count", 1990, 2**31 - 1, 2**31 - 1)] * 3
    return [
        *random_rows,
        *random_rows[:50],
        *tied_rows,
        *max_int_rows,
        bigram("only zero", 2000, 0),
    ]


def _make_history() -> list[tuple]:
    phrases = [
        *PHRASES,
        "halen voric",
        "thalen vorric",
        "thalen w",
        "x b",
        "b",
        "only zero",
        "ba",
    ]
    entries = []
    for entry_id in range(500):
        day = _pick([0, 1, 6, 7, 7, 7, 7, 15, 15, 15])
        offset = timedelta(
            days=day, hours=_pick([0, 21.5]), microseconds=_pick([-1, 0, 999])
        )
        logged_at = START + offset
        arrived_at = logged_at + timedelta(
            seconds=_pick([0, 3600, 3600.000001, 250_000])
        )
        details = _pick(phrases), _pick(CATEGORIES), _pick(RATINGS)
        entries.append((entry_id, entry_id // 3, *details, logged_at, arrived_at))
    return [*entries, *entries[:30]]


def _make_index_pages() -> list[tuple]:
    url = f"{BASE_URL}corpus-{EDITION}"
    html = f"""<link href="{url}-li.gz"><!-- <a href="{url}-co.gz"> --><abbr href="{url}-br.gz">
        <a href="{url}-th.gz">th</a><A\nHREF = '{url}-th.gz'><a href={url}-no.gz class=x>
        <a data-href="{url}-da.gz"><a title="a > b href=x" href="{url}-ti.gz"><a name="top">
        <a href="{url}-ab_gz"><a href="{url}-a_.gz"><a href="{url}-AB.gz">
        <a href="{BASE_URL}{url}-tw.gz">
        <a href="{url}-fi.gz" href="{url}-se.gz"><a href=""><!-- <a href="{url}-op.gz">"""
    return [
        (1, "first", html),
        (2, "copy", html),
        (3, "lost", None),
        (4, "error", "<p>404"),
    ]


TABLES = {
    "searches": [
        (n, _pick(PHRASES[:4]), START + timedelta(hours=n // 12)) for n in range(2, 19)
    ],
    "volume_pages": _make_pages(),
    "volume_hits": _hits(),
    "volume_lines": _make_volume_lines(),
    "rating_records": _make_rating_records(),
    "rating_lines": _make_rating_lines(),
    "reader_ratings": [
        (
            _pick(TITLES),
            _pick(IDENTIFIERS),
            _pick(IDENTIFIERS[:7]),
            _pick([*RATINGS, 0.0, -1.0]),
        )
        for _ in range(40)
    ],
    "index_pages": _make_index_pages(),
    "bigram_lines": _make_bigram_lines(),
    "bigrams": _make_bigrams(),
    "search_history": _make_history(),
}
