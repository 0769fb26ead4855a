"""SparkSession helpers and library-specific configuration."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BROADCAST_BYTES = "spark.shelfwright.broadcastBytes"
ROWS_PER_TASK = "spark.shelfwright.rowsPerTask"
BYTES_PER_TRIGGER = "spark.shelfwright.bytesPerTrigger"
MAX_CELL_CHARS = "spark.shelfwright.maxCellChars"

_DEFAULTS = {
    # Broadcast threshold, compared with a lookup table's measured, uncompressed size.
    BROADCAST_BYTES: 128 << 20,
    # Skew threshold: a join key with more rows than this is split across multiple tasks.
    ROWS_PER_TASK: 1_000_000,
    # Maximum input size per streaming micro-batch.
    BYTES_PER_TRIGGER: 256 << 30,
    # Maximum CSV cell length. Longer cells fail the read, so an unclosed quote cannot consume a large file.
    MAX_CELL_CHARS: 1 << 20,
}

# Spark settings tuned for wide, nested rows. They do not affect results.
RECOMMENDED_CONFIG = {
    # The JVM does not JIT-compile methods above this size, so Spark should split them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One refresh generates more classes than the default cache holds, and a stream needs them again every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def build_session(
    app_name: str, master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that limits micro-batch size regardless of the backlog."""
    return spark.readStream.option(
        "maxBytesPerTrigger", get_setting(spark, BYTES_PER_TRIGGER)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that a small step does not leave the cluster idle.

    Results are returned in input order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
