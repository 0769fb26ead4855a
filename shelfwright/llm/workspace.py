"""Intermediate tables for long jobs, written to the shared checkpoint directory and deleted as early as possible."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwright.sources.files import Folder
from shelfwright.sources.scratch import create_scratch_dir

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several off-heap copies, and by default can reach 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
}

# Rows may hold megabytes each. Small row groups, checked after every row, bound the memory of writers and readers.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class Stored:
    """A DataFrame materialized to a new Parquet directory. ``rows`` reads it back and survives executor loss.

    Upstream shuffle files are freed as soon as the table is written.
    """

    def __init__(self, frame: DataFrame):
        self._spark = frame.sparkSession
        self._folder = f"{create_scratch_dir(self._spark, 'table')}/rows"
        with _low_memory_write_conf(self._spark):
            frame.write.options(
                **_WIDE_ROW_OPTIONS, **_plain_binary_write_options(frame)
            ).parquet(self._folder)
        self.rows = self._spark.read.schema(frame.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete this table's directory. Otherwise it is cleaned up when the application ends."""
        sc = self._spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)

    def replaced_by(self, frame: DataFrame) -> "Stored":
        """Materialize a DataFrame derived from this table, then delete this table."""
        replacement = Stored(frame)
        self.discard()
        return replacement


class BucketedTable(Stored):
    """A table of up to ``parts`` rows, bucketed by ``part`` so that a cogroup shuffles only the other side.

    Bucketing metadata lives in Spark's catalog, so the directory is an external table until ``rows`` is resolved.
    """

    def __init__(self, frame: DataFrame, parts: int):
        self._spark = spark = frame.sparkSession
        self._folder = Folder(
            spark, f"{create_scratch_dir(spark, 'table')}/rows"
        ).address
        table_name = f"shelfwright_{uuid.uuid4().hex}"
        original_max_writers = spark.conf.get(_MAX_WRITERS_CONF_KEY)
        writer = frame.write.options(
            **_WIDE_ROW_OPTIONS, **_plain_binary_write_options(frame)
        ).bucketBy(_buckets(spark, parts), "part")
        try:
            # Allowing a second concurrent writer lets a single-bucket task stream its rows without sorting.
            spark.conf.set(_MAX_WRITERS_CONF_KEY, "2")
            with _low_memory_write_conf(spark):
                writer.saveAsTable(table_name, "parquet", path=self._folder)
            self.rows = spark.table(table_name)
        finally:
            spark.conf.set(_MAX_WRITERS_CONF_KEY, original_max_writers)
            spark.sql(f"drop table if exists {table_name}")


def by_bucket(frame: DataFrame, parts: int) -> DataFrame:
    """Repartition so that each task holds one bucket of a :class:`BucketedTable` with the same ``parts``."""
    return frame.repartition(_buckets(frame.sparkSession, parts), "part")


def _buckets(spark: SparkSession, parts: int) -> int:
    """Return the bucket count: one per partition, up to Spark's limit, so tasks stay small as the table grows."""
    return max(
        1, min(parts, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    )


def _plain_binary_write_options(frame: DataFrame) -> dict[str, str]:
    """Return Parquet options that disable statistics and dictionary encoding for binary columns.

    To write statistics, the writer retains each row group's min and max values until the file is closed. With one or
    two rows per group, that is the task's entire output. Compression is disabled when there is a ``payload`` column:
    it is already compressed, so a codec would only copy it to off-heap buffers.
    """
    binary_columns = [name for name, dtype in frame.dtypes if dtype == "binary"]
    option_keys = ("parquet.column.statistics.enabled", "parquet.enable.dictionary")
    options = {
        f"{key}#{name}": "false" for name in binary_columns for key in option_keys
    }
    return (
        {**options, "compression": "none"} if "payload" in binary_columns else options
    )


@contextmanager
def _low_memory_write_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _WRITE_CONF}
    try:
        for key, value in _WRITE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
