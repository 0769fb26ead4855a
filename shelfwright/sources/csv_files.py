"""Read CSV files with differing headers and multiline cells.

Cells are comma-separated. A cell that starts with a double quote may contain commas, line breaks and doubled
quotes. Quotes elsewhere are literal, and backslashes are always literal. Records end with LF or CRLF, and empty
lines are skipped. Values are not trimmed or cast.

Spark's CSV reader parses each file in a single task. It would apply one header to all files, so cells are read by
position, and a first pass finds the positions of the requested columns in each file's header. Only that pass's
output, one row per file, is shuffled.
"""

import csv
import io
import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfwright.errors import NoInputFilesError, MissingColumnsError
from shelfwright.functions.quoting import literal, quote
from shelfwright.operators.lookup import MeasuredFrame, lookup, materialize_with_stats
from shelfwright.session import MAX_CELL_CHARS, get_setting
from shelfwright.sources.scratch import checkpoint

log = logging.getLogger(__name__)

ColumnRequirement = Literal["in no file", "in some file", "in every file"]
Location = str | list[str]

# With LF as the only line separator, Spark preserves line breaks inside quotes. The CR of a CRLF then remains at the
# end of a record's last cell, unless that cell is quoted.
_CSV_OPTIONS = {
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "recursiveFileLookup": True,
}
_RECORD_SCHEMA = "file string, place long, cells array<string>"
_EXTRA_COLUMNS = 8


def read_csv(
    spark: SparkSession,
    location: Location,
    columns: Sequence[str],
    required: ColumnRequirement = "in no file",
    allow_no_files: bool = False,
    parse_once: bool = False,
) -> DataFrame:
    """Return one row per data record, with ``file``, a 1-based ``record_no`` and the requested ``columns``.

    Columns are resolved against each file's header. Blank and missing cells are read as ''. Other columns and extra
    cells are dropped. An unclosed quote is logged, and fails the read if its cell exceeds the session's length limit.

    Args:
        spark: The Spark session.
        location: A file, directory or glob pattern, or a list of these.
        columns: The column names to read.
        required: Which files must contain each column; otherwise MissingColumnsError is raised.
        allow_no_files: Whether to accept input in which no file has a header, even if columns are required.
        parse_once: Whether to checkpoint the parsed records. Otherwise each use of the result parses the files again.
    """
    quoted_cr_files = _find_files_with_quoted_cr(spark, location)
    max_columns = len(columns) + _EXTRA_COLUMNS
    while True:
        records = _records(spark, location, max_columns, quoted_cr_files)
        if parse_once:
            records = checkpoint(records)
        layouts = _scan_file_layouts(records, columns, max_columns)
        if not layouts.metrics["wider"]:
            break
        max_columns *= 4
    if not layouts.metrics["rows"] and required != "in no file" and not allow_no_files:
        raise NoInputFilesError(location, columns)
    missing_counts = {
        column: layouts.metrics[f"lacking_{index}"]
        for index, column in enumerate(columns)
    }
    _check_headers(missing_counts, layouts.metrics["rows"], required)

    # Row IDs (`place`) depend on how Spark partitions the files, which is the same in both passes unless settings change.
    error_sql = "raise_error('the files or the settings for reading them changed after the first pass')"
    record_no_sql = f"if(place between header_place and last_place, place - header_place, {error_sql}) as record_no"
    column_exprs = [
        f"coalesce(get(cells, position_{index}), '') as {quote(name)}"
        for index, name in enumerate(columns)
    ]
    return (
        lookup(records, layouts, "file")
        .where("place != header_place")
        .selectExpr("file", record_no_sql, *column_exprs)
    )


def read_text_lines(reader: DataFrameReader, location: Location) -> DataFrame:
    """Read each line as ``text``, with its ``file`` path and the byte offset of its input ``split``."""
    lines = reader.options(lineSep="\n", recursiveFileLookup=True).text(location)
    return lines.selectExpr(
        "_metadata.file_path as file",
        "_metadata.file_block_start as split",
        "value as text",
    )


def with_line_number(records: DataFrame) -> DataFrame:
    """Replace ``file`` and ``record_no`` with a ``line_no`` struct that sorts by file path, then by record number."""
    return records.withColumn("line_no", F.expr("struct(file, record_no)")).drop(
        "file", "record_no"
    )


def _check_headers(
    missing_counts: Mapping[str, int], file_count: int, required: ColumnRequirement
) -> None:
    """Raise or warn about missing columns, given the number of files missing each column."""
    missing_columns = {
        column: count for column, count in missing_counts.items() if count
    }
    if required == "in every file" and missing_columns:
        raise MissingColumnsError(missing_columns)
    if required == "in some file" and file_count in missing_columns.values():
        raise MissingColumnsError(
            column for column, count in missing_columns.items() if count == file_count
        )
    if missing_columns:
        log.warning(
            "of %d files, some lack columns, which are read as blank: %s",
            file_count,
            missing_columns,
        )


def _find_files_with_quoted_cr(spark: SparkSession, location: Location) -> list[str]:
    """The rare files in which a quoted cell may end with a CR of its own. Also logs files with an unpaired quote."""
    quote_count_sql = """octet_length(text) - octet_length(replace(text, '"'))"""
    flagged_files = (
        read_text_lines(spark.read, location)
        .where("""contains(text, '"')""")
        .groupBy("file")
        .agg(
            F.expr(r"""bool_or(contains(text, '\r"')) as quoted_cr"""),
            F.expr(f"sum({quote_count_sql}) % 2 = 1 as unpaired"),
        )
        .where("quoted_cr or unpaired")
        .collect()
    )
    if unpaired_files := sorted(row.file for row in flagged_files if row.unpaired):
        log.warning(
            "%d files have an unpaired quote, which may swallow records: %s",
            len(unpaired_files),
            unpaired_files,
        )
    return [row.file for row in flagged_files if row.quoted_cr]


def _records(
    spark: SparkSession,
    location: Location,
    max_columns: int,
    quoted_cr_files: list[str],
) -> DataFrame:
    """Parse the first ``max_columns`` cells of each record, including headers.

    Each row has a ``file`` path, a ``cells`` array and a row ID, ``place``, that is consecutive within the file.

    A trailing CR in a cell is treated as part of the line ending. In ``quoted_cr_files`` it may have been quoted,
    which Spark's reader does not report, so each of those files is read whole and parsed with Python's ``csv`` module.
    """
    names = [f"cell_{index}" for index in range(max_columns)]
    max_cell_chars = get_setting(spark, MAX_CELL_CHARS)
    reader = spark.read.schema(", ".join(f"{name} string" for name in names))
    cells_sql = ", ".join(
        rf"if(endswith({name}, '\r'), left({name}, length({name}) - 1), {name})"
        for name in names
    )
    records = (
        reader.csv(location, **_CSV_OPTIONS, maxCharsPerColumn=max_cell_chars)
        .where(~F.col("_metadata.file_path").isin(quoted_cr_files))
        .where(r"not cell_0 <=> '\r'")
        .selectExpr(
            "_metadata.file_path as file",
            "monotonically_increasing_id() as place",
            f"array({cells_sql}) as cells",
        )
    )
    if not quoted_cr_files:
        return records

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(max_cell_chars)
        for file_row in (row for batch in batches for row in batch.to_pylist()):
            lines = io.StringIO(file_row["text"].removeprefix("\ufeff"), newline="")
            if rows := [record[:max_columns] for record in csv.reader(lines) if record]:
                yield pa.record_batch(
                    {
                        "file": [file_row["file"]] * len(rows),
                        "place": range(len(rows)),
                        "cells": rows,
                    }
                )

    raw_files = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    raw_files = raw_files.selectExpr(
        "_metadata.file_path as file", "make_valid_utf8(value) as text"
    )
    return records.unionByName(
        raw_files.where(F.col("file").isin(quoted_cr_files)).mapInArrow(
            parse_files, _RECORD_SCHEMA
        )
    )


def _scan_file_layouts(
    records: DataFrame, columns: Sequence[str], max_columns: int
) -> MeasuredFrame:
    """Return the row IDs of each file's header and last record, and each column's position (-1 if missing)."""
    name_literals = ", ".join(map(literal, columns))
    # Any record could be the header. Only compute positions for records that contain a requested column name.
    position_aggs = [
        F.expr(
            f"min_by(if(naming, int(array_position(cells, {literal(name)})), 0), place) - 1 as position_{index}"
        )
        for index, name in enumerate(columns)
    ]
    trailing_cells_sql = (
        f"slice(cells, {max_columns - _EXTRA_COLUMNS // 2}, {max_columns})"
    )
    layouts = (
        records.selectExpr(
            "*", f"exists(cells, cell -> cell in ({name_literals})) as naming"
        )
        .groupBy("file")
        .agg(
            F.expr("min(place) as header_place"),
            F.expr("max(place) as last_place"),
            F.expr(
                f"min_by(array_max({trailing_cells_sql}) is not null, place) as fills_width"
            ),
            *position_aggs,
        )
    )
    position_columns = [f"position_{index}" for index in range(len(columns))]
    missing_aggs = {
        f"lacking_{index}": f"count_if({column} < 0)"
        for index, column in enumerate(position_columns)
    }
    return materialize_with_stats(
        layouts,
        wider=f"count_if(fills_width and least(0, {', '.join(position_columns)}) < 0)",
        **missing_aggs,
    )
