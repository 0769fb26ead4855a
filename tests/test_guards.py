"""Tests for the safeguards that reject jobs that could corrupt a live catalog."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from shelfwright.errors import NoInputFilesError
from shelfwright.plans.refresh import LENIENT, refresh_from_files
from shelfwright.streaming.queries import stream_catalog_refresh
from tests.support import (
    bootstrap_store,
    frame,
    make_stored_row,
)


def make_single_record_df(spark):
    return frame(
        spark, "product_json", [{"payload": '{"id": "9", "title": "by hand"}'}]
    )


def test_missing_input_files_delist_nothing_even_when_bad_rows_are_allowed(
    spark, tmp_path
):
    store = bootstrap_store(spark, tmp_path, [make_stored_row(1)])
    (tmp_path / "products").mkdir()
    (tmp_path / "tree.csv").write_text("code,name,super_category\n10,Women,1\n")
    paths = str(tmp_path / "products"), str(tmp_path / "tree.csv"), store.location

    with pytest.raises(NoInputFilesError):
        refresh_from_files(spark, *paths, safeguards=LENIENT)
    assert store.latest().number == 1

    assert (
        refresh_from_files(
            spark, *paths, safeguards=replace(LENIENT, allow_no_files=True)
        ).notes["delisted"]
        == 1
    )
