"""Joins between blocks of NumPy columns, for jobs that shuffle one record per token, shingle or edge.

Using one Spark row per record takes several times the record's size and dominates the job's runtime. So, as in MLlib's
matrix factorisation, data is stored in numbered logical partitions of bounded size, one row each. A step maps each
partition to records destined for other partitions, and records with the same destination are packed into one
compressed row (a shuffle block). Spark shuffles these blocks and cogroups them with the partitions for the next step.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from math import prod
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwright.llm.arrays import factorize, narrowed, run_starts, sum_by_group

PARTITION_SCHEMA = "part long, payload binary"
_SHUFFLE_BLOCK_SCHEMA = "part long, origin long, payload binary"
# The JVM reads batches into off-heap buffers that it retains for reuse, so keep output batches small.
_BATCH_BYTES = 256 << 10
# Shuffle blocks shrink as the partition count grows, so pack them together in chunks of about this many bytes.
_PACK_CHUNK_SIZE = 2 << 20

# One row of a partition state table, with one attribute per column.
PartitionState = SimpleNamespace


class ShuffleInput(NamedTuple):
    """The records received by a partition, ordered by sender and then by the order in which they were sent."""

    part: int
    senders: np.ndarray
    columns: list[np.ndarray]

    def answers_to(self, destinations: np.ndarray) -> list[np.ndarray]:
        """Return the columns in request order, assuming one response per request sent to ``destinations``."""
        response_indices = np.empty(len(destinations), np.int64)
        response_indices[_stable_argsort(destinations)] = np.arange(len(destinations))
        return [column[response_indices] for column in self.columns]


@dataclass(frozen=True)
class Exchange:
    """Shuffles records among partitions with IDs in ``[0, parts)``.

    In a direct all-to-all shuffle, blocks would shrink to single records as the partition count grows. So each
    partition writes at most ``fan_out`` blocks, and with more partitions than that, records pass through relays:
    one extra shuffle for each additional factor of ``fan_out``. A relay's fan-in equals each sender's fan-out,
    so it holds about as many records as one partition sends, regardless of the partition count.
    """

    parts: int
    fan_out: int = 512

    @property
    def hops(self) -> int:
        """The number of shuffles that each record passes through."""
        return next(hops for hops in count(1) if self.fan_out**hops >= self.parts)

    def send(
        self,
        step: Callable,
        state: DataFrame | None = None,
        mail: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``step`` on each partition, as in :func:`map_partitions`, and shuffle its output.

        The step returns an array of destination partition IDs followed by the record columns. Every sending
        partition also receives a shuffle block, even if it contains no records.
        """
        radix = next(radix for radix in count(1) if radix**self.hops >= self.parts)
        strides = [radix**hop for hop in reversed(range(self.hops))]

        def emit_blocks(*inputs: PartitionState | ShuffleInput) -> Iterator[tuple]:
            destinations, *columns = step(*inputs)
            sender = np.array([inputs[0].part])
            records = [
                narrowed(destinations),
                narrowed(sender).repeat(len(destinations)),
                *columns,
            ]
            return _build_shuffle_blocks(inputs[0].part, strides[0], sender, records)

        blocks = map_partitions(emit_blocks, _SHUFFLE_BLOCK_SCHEMA, state, mail)
        for stride in strides[1:]:
            blocks = _reshuffle_blocks(blocks, radix, stride)
        return blocks

    def totals(self, requests: DataFrame) -> DataFrame:
        """Sum the value columns by key and respond to each request with the totals for its key."""

        def sum_by_key(shuffle_input: ShuffleInput) -> tuple[np.ndarray, ...]:
            keys, *values = shuffle_input.columns
            group_ids = factorize(keys)[1]
            return shuffle_input.senders, *(
                sum_by_group(group_ids, column)[group_ids] for column in values
            )

        return self.send(sum_by_key, mail=requests)


def map_partitions(
    step: Callable,
    schema: str,
    state: DataFrame | None = None,
    mail: DataFrame | None = None,
) -> DataFrame:
    """Apply ``step`` to each logical partition and return the tuples it yields as a DataFrame.

    The step receives the partition's row of ``state``, its :class:`ShuffleInput` from the shuffle blocks in ``mail``,
    or both. When both are given, partitions missing from either are skipped.
    """
    arrow_schema = parse_arrow_schema(schema)

    def map_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from _iter_record_batches(
                    step(_get_partition_state(batch, row_index)), arrow_schema
                )

    def map_shuffle_input(blocks: pa.Table) -> pa.Table:
        return _to_arrow_table(step(_read_shuffle_input(blocks)), arrow_schema)

    def map_cogroup(state_rows: pa.Table, blocks: pa.Table) -> pa.Table:
        return _to_arrow_table(
            (
                step(_get_partition_state(state_rows, 0), _read_shuffle_input(blocks))
                if len(state_rows) and len(blocks)
                else []
            ),
            arrow_schema,
        )

    if mail is None:
        return state.mapInArrow(map_state, schema)
    if state is None:
        return mail.groupBy("part").applyInArrow(map_shuffle_input, schema)
    # Re-alias the columns so Spark does not report an ambiguous self-join when both inputs derive from one table.
    aliased = state.select([F.col(name).alias(name) for name in state.columns])
    return (
        aliased.groupBy("part")
        .cogroup(mail.groupBy("part"))
        .applyInArrow(map_cogroup, schema)
    )


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress numeric arrays, delta-encoding ascending integers and splitting values into byte planes."""
    encoded = (
        next(_split_byte_planes(array, [0, len(np.atleast_1d(array))]))
        for array in arrays
    )
    return _compress_arrays(zstandard.ZstdCompressor(level=1), encoded)


def unpack_arrays(payload: bytes) -> list[np.ndarray]:
    """Decompress arrays serialized by :func:`pack_arrays`."""
    return _decompress_arrays(zstandard.ZstdDecompressor(), payload)


def _split_byte_planes(
    array: np.ndarray, bounds: list[int]
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Yield the header and byte planes for each row range between consecutive bounds."""
    values = np.ascontiguousarray(array).reshape(-1).view(f"u{array.itemsize}")
    dtype = array.dtype.str
    row_shape = array.shape[1:]
    row_size = prod(array.shape[1:])
    starts = [
        start * row_size for start, end in pairwise(bounds) if start < end and row_size
    ]
    decreases = np.zeros(len(values), bool)
    np.less(values[1:], values[:-1], out=decreases[1:])
    decreases[starts] = False
    delta_bases = {} if decreases.any() else dict(zip(starts, values[starts].tolist()))
    if delta_bases:
        values = np.ediff1d(values, to_begin=values[:1])
        values[starts] = 0
    byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = [
        values.view(np.uint8)[byte_index :: array.itemsize].copy()
        for byte_index in range(byte_width)
    ]
    for start, end in pairwise(bounds):
        segment = slice(start * row_size, end * row_size)
        delta_base = delta_bases.get(segment.start) if start < end else None
        yield [
            dtype,
            (end - start, *row_shape)[: array.ndim],
            delta_base,
            byte_width,
        ], [plane[segment] for plane in planes]


def _compress_arrays(
    compressor: zstandard.ZstdCompressor,
    arrays: Iterable[tuple[list, list[np.ndarray]]],
) -> bytes:
    stream = compressor.compressobj()
    headers = []
    chunks = []
    for header, planes in arrays:
        headers.append(header)
        for plane in planes:
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([json.dumps(headers).encode(), b"\n", *chunks, stream.flush()])


def _decompress_arrays(
    decompressor: zstandard.ZstdDecompressor, payload: bytes
) -> list[np.ndarray]:
    body_offset = payload.index(b"\n") + 1
    stream = decompressor.stream_reader(memoryview(payload)[body_offset:])
    arrays = []
    for dtype, shape, delta_base, byte_width in json.loads(payload[:body_offset]):
        array = np.zeros(shape, dtype)
        byte_view = array.reshape(-1).view(np.uint8)
        for byte_index in range(byte_width):
            byte_view[byte_index :: array.itemsize] = np.frombuffer(
                stream.read(array.size), np.uint8
            )
        if delta_base is not None:
            values = byte_view.view(f"u{array.itemsize}")
            if byte_width:
                values[0] = delta_base
                values.cumsum(out=values)
            else:
                values.fill(delta_base)
        arrays.append(array)
    return arrays


def _build_shuffle_blocks(
    origin: int,
    stride: int,
    required_partitions: np.ndarray,
    records: Sequence[np.ndarray],
) -> Iterator[tuple]:
    """Yield one block per range of ``stride`` destinations that has records or includes a required partition."""
    # Sorted destination IDs compress to almost nothing.
    order = _stable_argsort(records[0])
    required_partitions = np.sort(required_partitions)
    destinations = records[0][order]
    starts = np.flatnonzero(run_starts(destinations))
    nonempty_targets = destinations[starts] // np.int64(stride)
    targets = np.union1d(nonempty_targets, required_partitions // stride)
    bounds = np.append(starts, len(order))[
        np.append(np.searchsorted(nonempty_targets, targets), -1)
    ]
    encoded_required = _split_byte_planes(
        required_partitions,
        [
            *np.searchsorted(required_partitions // stride, targets).tolist(),
            len(required_partitions),
        ],
    )
    chunk_ids = (
        bounds[:-1] * sum(column[:1].nbytes for column in records) // _PACK_CHUNK_SIZE
    )
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in pairwise([*np.flatnonzero(run_starts(chunk_ids)), len(targets)]):
        rows, chunk_bounds = (
            order[bounds[start] : bounds[end]],
            (bounds[start : end + 1] - bounds[start]).tolist(),
        )
        columns = [_split_byte_planes(column[rows], chunk_bounds) for column in records]
        for target, *arrays in zip(
            targets[start:end].tolist(), encoded_required, *columns
        ):
            yield target, origin, _compress_arrays(compressor, arrays)


def _reshuffle_blocks(blocks: DataFrame, fan_in: int, stride: int) -> DataFrame:
    """Merge each destination range's blocks from ``fan_in`` adjacent origins, then split them into smaller ranges."""
    arrow_schema = parse_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)

    def merge_and_split(group: pa.Table) -> pa.Table:
        required_partitions, *records = _unpack_shuffle_blocks(group)
        return _to_arrow_table(
            _build_shuffle_blocks(
                group["relay"][0].as_py(), stride, required_partitions, records
            ),
            arrow_schema,
        )

    grouped = blocks.withColumn("relay", F.expr(f"origin div {fan_in}")).groupBy(
        "part", "relay"
    )
    return grouped.applyInArrow(merge_and_split, _SHUFFLE_BLOCK_SCHEMA)


def _unpack_shuffle_blocks(blocks: pa.Table) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    payloads = blocks["payload"]
    origin_order = np.argsort(blocks["origin"].to_numpy(), kind="stable").tolist()
    column_chunks = list(
        zip(
            *(
                _decompress_arrays(decompressor, payloads[row].as_py())
                for row in origin_order
            )
        )
    )
    return [np.concatenate(column_chunks.pop(0)) for _ in range(len(column_chunks))]


def _read_shuffle_input(blocks: pa.Table) -> ShuffleInput:
    _, _, senders, *columns = _unpack_shuffle_blocks(blocks)
    if (senders[1:] < senders[:-1]).any():
        order = _stable_argsort(senders)
        senders, columns = senders[order], [column[order] for column in columns]
    return ShuffleInput(blocks["part"][0].as_py(), senders.astype(np.int64), columns)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting first so NumPy can use radix sort, which is several times faster."""
    offsets = values - values.min() if len(values) else values
    return np.argsort(narrowed(offsets), kind="stable")


def _get_partition_state(
    rows: pa.Table | pa.RecordBatch, row_index: int
) -> PartitionState:
    return PartitionState(**rows.slice(row_index, 1).to_pylist()[0])


def _to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(_iter_record_batches(rows, schema), schema)


def _iter_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in batches whose binary and array data exceeds ``_BATCH_BYTES`` by at most one row.

    Arrow's unused memory is released before each partition, as it would otherwise be unavailable to NumPy.
    """
    pa.default_memory_pool().release_unused()
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += sum(
            memoryview(value).nbytes
            for value in row
            if isinstance(value, bytes | np.ndarray)
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield _to_record_batch(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield _to_record_batch(buffered_rows, schema)


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
        schema=schema,
    )
