"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pagetide.plans.cross_check import load_cross_check_sql
from pagetide.sources.inputs import literal_rows

Document = tuple[int | None, str | None]

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tá", "ör", "vi", "ch", "an", "ul", "re")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\x00 nul \x00\x00 bytes\x00",
    "ÄÖ äö İi 😀😀 \u00a0no-break\u2028separator\x1cfile",
    "a " * 700,
    "x" * 5000,
)


def prose(draw: random.Random, words: int) -> str:
    """Generate ``words`` random words, of which a few are frequent and most are rare."""
    lengths = draw.choices((1, 2, 3, 4), (3, 2, 3, 2), k=words)
    return " ".join("".join(draw.choices(_SYLLABLES, k=length)) for length in lengths)


def apply_random_edits(draw: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = draw.randrange(len(words))
        words[pos : pos + draw.randint(0, 1)] = prose(draw, draw.randint(0, 1)).split()
        words = words or ["gone"]
    return " ".join(words)


def junk(draw: random.Random, words: int) -> str:
    """Generate low-quality text by inserting pipes, inserting hash signs or uppercasing."""
    text = prose(draw, words)
    return draw.choice(
        (text.replace(" ", " | "), text.replace(" ", "### "), text.upper())
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return literal_rows(spark, "doc_id bigint, text string", rows)


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_rows(spark, "doc_id bigint, quality int", rows)


def read_input_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet input table as row tuples."""
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def reference_sql_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run the library's named DuckDB reference query and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return (
            connection.sql(load_cross_check_sql(query_name))
            .to_arrow_table()
            .to_pylist()
        )
