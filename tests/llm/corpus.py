"""Small test corpora. All text is synthetic, including the insults and the deliberately malformed rows."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfwright.llm.exchange import parse_arrow_schema

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "aa": "the ing er an th st ou wh".split(),
    "bb": "ción ña ll que os rr do ué".split(),
}

# Output and intermediate column names used by operators, which may collide with a caller's input columns.
CONFLICTING_COLUMNS = "score predicted size weight row_key key line hash words part rank count digest ticket _work0 _range".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in one of two synthetic languages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null IDs and text, empty and blank text, duplicate rows and IDs, and very long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b"),
        (None, generate_text(1, 30)),
        (None, None),
        (9004, generate_text(2, 30)),
        (9004, generate_text(2, 30)),
        (9004, generate_text(3, 30)),
        (-9005, "ÉCOLE Straße İ 😀 \x00"),
        (9006, generate_text(4, 30_000)),
    ]


def arrow(rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA) -> pa.Table:
    """Build an Arrow table from the given rows, padding missing trailing fields with nulls."""
    arrow_schema = parse_arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Like :func:`arrow`, but return a DataFrame with at most two partitions and all conflicting columns added."""
    df = spark.createDataFrame(arrow(rows, schema), schema).coalesce(2)
    return df.selectExpr(
        "*", *[f"'mine' as {name}" for name in CONFLICTING_COLUMNS], "1 as `odd.name`"
    )


def write(data_dir: Path, **tables: pa.Table) -> str:
    """Write Parquet input tables for the named queries and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: Path | str, sql: str, *table_names: str) -> pa.Table:
    """Run SQL in DuckDB with a view for each of the named tables."""
    with duckdb.connect() as conn:
        for name in table_names:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(conn.sql(sql))


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
