"""Tokenize a corpus once and store it as numbered blocks of about a million words."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.exchange import pack_arrays
from shelfwright.llm.tokens import hash_strings, chunk_slices, split_words
from shelfwright.llm.workspace import Stored

BLOCK_BYTES = 8 << 20


class TokenBlock(NamedTuple):
    """A dictionary-encoded block: distinct word ``hashes``, ``words`` as indexes into them, and text ``lengths``."""

    hashes: np.ndarray
    words: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class TokenBlocks:
    """A table of ``count`` rows, each with a block id ``part``, a packed :class:`TokenBlock` and its ``documents``."""

    table: Stored
    rows: DataFrame
    count: int

    @classmethod
    def of(cls, texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> "TokenBlocks":
        """Tokenize the non-null ``text`` column on ASCII whitespace, lowercasing A-Z.

        The other columns are collected into ``documents``, an array of structs. A text never spans blocks.
        """
        metadata_schema = texts.drop("text").schema

        def tokenize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, batch in enumerate(_rebatch(batches, block_bytes)):
                documents = pa.ListArray.from_arrays(
                    [0, len(batch)], batch.drop_columns("text").to_struct_array()
                )
                yield pa.record_batch(
                    {
                        "number": [block_index],
                        "documents": documents,
                        "payload": [_encode(batch["text"])],
                    }
                )

        blocks_df = texts.mapInArrow(
            tokenize_batches,
            f"number long, documents array<{metadata_schema.simpleString()}>, payload binary",
        )
        table = Stored(blocks_df.withColumn("task", F.spark_partition_id()))
        # One row per input task with its block offset: the number of blocks produced by preceding tasks.
        offset_expr = "sum(count) over (order by task) - count as earlier"
        offsets_df = Stored(
            table.rows.groupBy("task").count().selectExpr("task", offset_expr)
        ).rows
        joined_df = table.rows.join(F.broadcast(offsets_df), "task")
        return cls(
            table,
            joined_df.selectExpr("earlier + number as part", "documents", "payload"),
            table.rows.count(),
        )


def _rebatch(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split large batches and coalesce small ones so that each block is close to ``block_bytes``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered["text"].nbytes for buffered in buffer) >= 0.85 * block_bytes:
            combined, buffer = pa.concat_batches(buffer), []
            yield from (
                combined[chunk] for chunk in chunk_slices(combined["text"], block_bytes)
            )
    if buffer:
        yield pa.concat_batches(buffer)


def _encode(texts: pa.Array) -> bytes:
    """Encode texts as a packed :class:`TokenBlock`. Frequent words get small indexes for better compression."""
    words = split_words(pc.ascii_lower(texts))
    frequency_order = np.argsort(-np.bincount(words.indexes))
    ranks = np.argsort(frequency_order).astype(np.int32)
    return pack_arrays(
        *TokenBlock(
            hash_strings(words.distinct)[frequency_order],
            ranks[words.indexes],
            words.lengths,
        )
    )
