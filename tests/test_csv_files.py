"""Tests for the CSV reader. All edge-case and malformed inputs are synthetic."""

import csv
import io
import random

import pytest

from shelfwright.errors import MissingColumnsError
from shelfwright.session import MAX_CELL_CHARS
from shelfwright.sources.csv_files import read_csv, read_text_lines
from tests.support import settings, to_sorted_tuples

COLUMNS = ("a", "b", "c")


def random_csv_text(rng, num_records):
    def random_cell():
        fragments = [
            "x",
            " ",
            '"',
            ",",
            "\n",
            "\r\n",
            "\r",
            "\\",
            "#",
            "é",
            "\n\n" + "long " * 30,
        ]
        text = "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5])))
        if set(text) & set(",\r\n") or text.startswith('"') or rng.random() < 0.2:
            return '"' + text.replace('"', '""') + '"'
        return text

    lines = [",".join(rng.sample([*COLUMNS, '"un\nused"'], 4))]
    lines += [
        ",".join(random_cell() for _ in range(rng.randint(1, 5)))
        for _ in range(num_records)
    ]
    return "".join(
        rng.choice(["\n", "\r\n", "\n\r\n"]) + line for line in lines
    ) + rng.choice(["", "\n"])


def parse_with_python(text):
    header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    rows = [dict(zip(header, cells)) for cells in records]
    return [
        (record_no, *(row.get(name, "") for name in COLUMNS))
        for record_no, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    "split_bytes", [128 << 20, 97], ids=["whole files", "tiny splits"]
)
def test_matches_python_csv_regardless_of_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(5)
    contents = {
        f"{index}.csv": random_csv_text(rng, num_records)
        for index, num_records in enumerate([0, 1, 3, 8, 8, 20, 150])
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        was_split = (
            not read_text_lines(spark.read, str(tmp_path)).where("split > 0").isEmpty()
        )
        actual = to_sorted_tuples(
            read_csv(spark, str(tmp_path), COLUMNS),
            "substring_index(file, '/', -1)",
            "record_no",
            *COLUMNS,
        )

    assert was_split == (split_bytes == 97)
    assert actual == [
        (name, *record)
        for name, text in contents.items()
        for record in parse_with_python(text)
    ]


def test_native_reader_matches_python_csv_when_no_quoted_cell_ends_in_cr(
    spark, tmp_path
):
    rng = random.Random(6)
    contents = {
        f"{index:02}.csv": random_csv_text(rng, 40).replace('\r"', '\r."')
        for index in range(40)
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())

    actual = to_sorted_tuples(
        read_csv(spark, str(tmp_path), COLUMNS),
        "substring_index(file, '/', -1)",
        "record_no",
        *COLUMNS,
    )

    assert actual == [
        (name, *record)
        for name, text in contents.items()
        for record in parse_with_python(text)
    ]


def test_parse_once_returns_same_records_without_rescanning_files(
    spark, tmp_path, either_join
):
    rng = random.Random(7)
    contents = {
        f"{index}.csv": random_csv_text(rng, num_records)
        for index, num_records in enumerate([0, 1, 8, 60])
    }
    contents["wide.csv"] = "other," * 50 + "b\n" + ("," * 50 + "far\n") * 2
    for name, text in {**contents, "empty.csv": ""}.items():
        (tmp_path / name).write_bytes(text.encode())

    records_df = read_csv(spark, str(tmp_path), COLUMNS, parse_once=True)

    actual = to_sorted_tuples(
        records_df, "substring_index(file, '/', -1)", "record_no", *COLUMNS
    )
    assert actual == [
        (name, *record)
        for name, text in contents.items()
        for record in parse_with_python(text)
    ]
    assert not records_df.inputFiles()


def test_preserves_raw_cell_values(spark, tmp_path):
    long_text = 'line "quoted"\r\n' * 20_000
    escaped = long_text.replace('"', '""')
    (tmp_path / "one.csv").write_bytes(
        f'\ufeff"a",b,c\nNA,null,007\n5" heel, x ,c:\\\n"{escaped}"'.encode()
    )

    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path / "one.csv"), COLUMNS), "record_no", *COLUMNS
    ) == [
        (1, "NA", "null", "007"),
        (2, '5" heel', " x ", "c:\\"),
        (3, long_text, "", ""),
    ]


def test_missing_column_is_blank_unless_required(spark, tmp_path):
    (tmp_path / "one.csv").write_text("c,A,b\n1,2,3\n")
    assert to_sorted_tuples(read_csv(spark, str(tmp_path), COLUMNS), *COLUMNS) == [
        ("", "3", "1")
    ]
    with pytest.raises(MissingColumnsError, match="'a'"):
        read_csv(spark, str(tmp_path), COLUMNS, required="in some file")

    (tmp_path / "two.csv").write_text("a,b,c\n")
    assert read_csv(spark, str(tmp_path), COLUMNS, required="in some file").count() == 1
    with pytest.raises(MissingColumnsError, match="'a'"):
        read_csv(spark, str(tmp_path), COLUMNS, required="in every file")


def test_empty_directory_raises_missing_columns_error(spark, tmp_path):
    with pytest.raises(MissingColumnsError):
        read_csv(spark, str(tmp_path), COLUMNS, required="in every file")


def test_reads_standard_csv_without_shuffle(spark, tmp_path):
    (tmp_path / "crlf.csv").write_bytes(b'\r\nc,a\r\n"two\r\nlines",x\r\n\r\ny,"z"\r\n')
    (tmp_path / "wide.csv").write_text("other," * 50 + "b\n" + "," * 50 + "far\n")

    records_df = read_csv(spark, str(tmp_path), COLUMNS)

    expected = [(1, "", "far", ""), (1, "x", "", "two\r\nlines"), (2, "z", "", "y")]
    assert to_sorted_tuples(records_df, "record_no", *COLUMNS) == expected
    plan = records_df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan csv" in plan and "hashpartitioning" not in plan


def test_unclosed_quote_raises_instead_of_consuming_rest_of_file(
    spark, tmp_path, caplog
):
    (tmp_path / "cut.csv").write_text('a,b,c\n"open,2,3\n' + "1,2,3\n" * 2_000)

    with settings(spark, {MAX_CELL_CHARS: "1000"}), pytest.raises(
        Exception, match="cut.csv"
    ):
        read_csv(spark, str(tmp_path), COLUMNS)
    assert "unpaired quote" in caplog.text
