"""Tests for array serialization and record exchange between partitions."""

import cProfile
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwright.llm.exchange import (
    PARTITION_SCHEMA,
    Exchange,
    map_partitions,
    pack_arrays,
    unpack_arrays,
)
from shelfwright.llm.workspace import Stored
from tests.support import to_sorted_tuples


def test_pack_arrays_round_trips_exactly():
    arrays = [
        np.array([], np.int64),
        np.zeros((0, 3), np.float32),
        np.array([-1, 0, 5]),
        np.array([0, 2**63, 2**64 - 1], np.uint64),
        np.array([[0.5, -np.inf], [np.nan, -0.0]]),
        np.array([False, True, True]),
        np.arange(70_000, dtype=np.int32)[::7],
    ]
    for original, unpacked in zip(
        arrays, unpack_arrays(pack_arrays(*arrays)), strict=True
    ):
        assert (unpacked.dtype, unpacked.shape, unpacked.tobytes()) == (
            original.dtype,
            original.shape,
            original.tobytes(),
        )


@pytest.mark.parametrize("fan_out", [512, 3], ids=["direct", "relayed twice"])
def test_totals_are_returned_in_request_order(spark, fan_out):
    def make_keys(partition_id):
        return np.random.default_rng(partition_id).integers(0, 9, 5 * partition_id)

    def build_requests(row):
        return (
            make_keys(row.part) % 5,
            make_keys(row.part),
            np.ones(5 * row.part, np.int64),
        )

    def read_responses(row, shuffle_input):
        return [(row.part, shuffle_input.answers_to(make_keys(row.part) % 5)[0])]

    exchange = Exchange(11, fan_out)
    partitions_df = spark.range(11, numPartitions=2).toDF("part")
    responses_df = map_partitions(
        read_responses,
        "part long, totals array<long>",
        partitions_df,
        exchange.totals(exchange.send(build_requests, partitions_df)),
    )

    totals = np.bincount(
        np.concatenate([make_keys(partition_id) for partition_id in range(11)])
    )
    assert to_sorted_tuples(responses_df) == [
        (partition_id, totals[make_keys(partition_id)].tolist())
        for partition_id in range(11)
    ]


def get_payloads_by_destination(num_partitions, source_partition, records):
    """Send records from one partition and return the payloads keyed by destination partition."""
    state_df = mock.Mock()
    Exchange(num_partitions).send(lambda _: records, state_df)
    map_fn, _ = state_df.mapInArrow.call_args.args
    messages = pa.Table.from_batches(
        map_fn([pa.record_batch({"part": [source_partition]})])
    )
    return dict(zip(messages["part"].to_pylist(), messages["payload"].to_pylist()))


@pytest.mark.parametrize("size", [0, 5, 200_000])
def test_send_groups_records_by_destination_and_preserves_order(spark, size):
    rng = np.random.default_rng(size)
    destinations = rng.choice([0, 1, 2, 4, 8], size)
    columns = [
        np.arange(size),
        rng.integers(-9, 9, size),
        rng.random((size, 3)),
        np.zeros((size, 0)),
        destinations > 1,
    ]

    payloads = get_payloads_by_destination(9, 3, [destinations, *columns])

    assert list(payloads) == sorted({3, *destinations.tolist()})
    for destination, payload in payloads.items():
        for column, unpacked in zip(columns, unpack_arrays(payload)[3:], strict=True):
            np.testing.assert_array_equal(
                unpacked, column[destinations == destination], strict=True
            )


def test_function_calls_per_destination_are_bounded(spark):
    columns = np.random.default_rng(1).integers(0, 100, (5, 10_000))

    def count_calls(num_partitions):
        with cProfile.Profile() as profile:
            assert (
                len(
                    get_payloads_by_destination(
                        num_partitions,
                        0,
                        [np.arange(10_000) % num_partitions, *columns],
                    )
                )
                == num_partitions
            )
        return sum(entry.callcount for entry in profile.getstats())

    assert count_calls(500) - count_calls(100) < 400 * 90


def test_map_partitions_limits_output_batch_size(spark):
    rows = [(i, bytes([i]) * 100_000) for i in range(100)]
    state_df = mock.Mock()

    map_partitions(lambda _: rows, PARTITION_SCHEMA, state_df)
    map_fn, _ = state_df.mapInArrow.call_args.args
    batches = list(map_fn([pa.record_batch({"part": [0]})]))

    assert max(batch.nbytes for batch in batches) < 1 << 19
    assert [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ] == rows


def test_payloads_are_stored_without_statistics_dictionary_or_compression(spark):
    rows = [(i, pack_arrays(np.arange(9))) for i in range(20)]

    stored_df = Stored(spark.createDataFrame(rows, PARTITION_SCHEMA).coalesce(1)).rows

    row_group = pq.read_metadata(urlparse(stored_df.inputFiles()[0]).path).row_group(0)
    part_column = row_group.column(0)
    payload_column = row_group.column(1)
    assert (
        payload_column.is_stats_set,
        payload_column.has_dictionary_page,
        payload_column.compression,
    ) == (False, False, "UNCOMPRESSED")
    assert part_column.statistics.max == 19
    assert to_sorted_tuples(stored_df) == rows
