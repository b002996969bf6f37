"""Builders for small input tables and files."""

import gzip
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phraseshelf.sources.tables import SCHEMAS, get_table_path


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Append the given rows to each table as a new Parquet part file."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        path = Path(get_table_path(str(data_dir), name))
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(data_dir)


def write_files(data_dir: Path, lines: Iterable[tuple[str, int, str]]) -> str:
    """Write (file name, line number, line) records to text files, compressing `.gz` files."""
    contents: dict[str, str] = {}
    for name, _, line in sorted(lines):
        contents[name] = contents.get(name, "") + line + "\n"
    for name, text in contents.items():
        path = data_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(data_dir)


def item(title=None, identifiers=(), categories=(), rating=None, date=None) -> dict:
    """Build one volume item for a search response page."""
    return {
        "volumeInfo": {
            "title": title,
            "industryIdentifiers": [
                {"type": "ANY", "identifier": identifier} for identifier in identifiers
            ],
            "categories": list(categories),
            "averageRating": rating,
            "publishedDate": date,
        }
    }


def body(*items, total: int | None = 1, indent: int | None = None) -> str:
    """Build the JSON body of a search response page."""
    return json.dumps(
        {"kind": "volumes", "totalItems": total, "items": items}, indent=indent
    )


def bigram(phrase, year, match_count, volume_count=1) -> tuple:
    """Build a corpus table row, deriving its shard from the phrase prefix."""
    prefix = (phrase or "")[:2]
    is_alpha_prefix = len(prefix) == 2 and prefix.isascii() and prefix.isalpha()
    return (
        phrase,
        year,
        match_count,
        volume_count,
        prefix.lower() if is_alpha_prefix else "other",
    )


def hit(
    phrase, isbn13, title="Title", category="Fiction", rating=4.0, date="1999"
) -> tuple:
    """Build a search result table row."""
    return phrase, title, isbn13, category, rating, date
