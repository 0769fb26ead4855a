"""Extract feed files from an archive table that stores one row per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.sources.scratch import create_scratch_dir

# Adding this offset and zero-padding maps signed 64-bit file IDs to directory names that sort in ID order.
_FILE_ID_OFFSET = 2**63


def extract_files(archive: DataFrame, kind: str) -> str:
    """Write the ``content`` of each row matching ``kind`` to a file, using paths that sort by ``file_id``.

    Files are written on the executors. Returns the scratch directory that contains them.
    """
    output_dir = f"{create_scratch_dir(archive.sparkSession, 'delivery')}/files"
    partition_sql = f"lpad(string(cast(file_id as decimal(20, 0)) + {_FILE_ID_OFFSET}), 20, '0') as delivery"
    files = archive.where(F.col("kind") == kind).selectExpr(partition_sql, "content")
    num_partitions = archive.sparkSession.sparkContext.defaultParallelism
    files.repartition(num_partitions, "delivery").write.partitionBy("delivery").text(
        output_dir
    )
    return output_dir


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace the ``file`` path with the ``file_id`` of the archive row that the file was extracted from."""
    partition_value_sql = "regexp_extract(file, r'/delivery=([0-9]+)/[^/]*$', 1)"
    file_id = F.expr(
        f"bigint(cast({partition_value_sql} as decimal(20, 0)) - {_FILE_ID_OFFSET})"
    )
    return df.withColumn("file", file_id).withColumnRenamed("file", "file_id")
