"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwright.errors import CatalogError
from shelfwright.functions.quoting import quote
from shelfwright.sources.files import Folder

Materializer = Callable[[DataFrame], DataFrame]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise CatalogError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = Folder(
            spark, Path(tempfile.gettempdir()).as_uri()
        ).create_temporary("shelfwright")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Folder(spark, _get_checkpoint_dir(spark)).create_temporary(prefix)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    _get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def spill(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame by writing it to Parquet and reading it back.

    This has more overhead than :func:`checkpoint`, but enables column pruning and gives the optimizer actual
    file sizes instead of an estimate inherited from the original plan.
    """
    location = f"{create_scratch_dir(frame.sparkSession, 'spill')}/rows"
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def materialize_with_metrics(
    frame: DataFrame, materializer: Materializer = checkpoint, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    materialized = materializer(
        frame.observe(
            observation,
            *[F.expr(f"{sql} as {quote(name)}") for name, sql in metrics.items()],
        )
    )
    return materialized, observation.get
