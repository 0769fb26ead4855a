"""Schema conventions and helpers for document tables, shared by all operators.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable and duplicate rows are allowed.
Operators that add columns preserve all rows and columns, except that an output column replaces one of the same name.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result does not depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string, modulo ``num_folds``, equals ``fold``. Null IDs are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def row_key() -> Column:
    """Build a compact, non-null join key from ``doc_id`` and a hash of ``text``."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64(text_or_empty()).cast("string")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row_key``, ``doc_id`` and non-null ``text`` of each row."""
    return docs.select(
        row_key().alias("row_key"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the DataFrames."""
    existing = {name.lower() for df in dfs for name in df.columns}
    return next(
        name
        for suffix in range(len(existing) + 1)
        if (name := f"_work{suffix}") not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of a struct as columns."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``row_key``. Unmatched documents get nulls."""
    join_key = unused_column_name(docs, results)
    results = results.withColumnRenamed("row_key", join_key)
    return (
        docs.drop(*results.columns)
        .withColumn(join_key, row_key())
        .join(results, join_key, "left")
        .drop(join_key)
    )
