"""Corpus vocabulary with word counts and integer ids, stored in a sharded table that is never collected."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    find,
    factorize,
    narrowed,
    take_or_default,
    hash_to_bucket,
    sum_by_group,
)
from shelfwright.llm.exchange import (
    PARTITION_SCHEMA,
    Exchange,
    ShuffleInput,
    PartitionState,
    map_partitions,
    pack_arrays,
    unpack_arrays,
)
from shelfwright.llm.token_blocks import TokenBlocks, TokenBlock
from shelfwright.llm.workspace import BucketedTable, Stored, by_bucket

# ``BOUNDARY`` is the end-of-text token, and also pads the context before a text's first word.
# ``NO_WORD`` never occurs in a text. It is a placeholder for representing a context as an n-gram.
UNKNOWN, BOUNDARY, NO_WORD, _FIRST_WORD = range(4)


class EncodedBlock(NamedTuple):
    """Texts of the given ``lengths``, whose ``tokens`` index the block's ``ids`` and their corpus-wide ``counts``.

    The first index is reserved for ``BOUNDARY`` and the last for ``NO_WORD``.
    """

    ids: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return n-grams as columns of indexes: the current token, the previous token, and so on."""
        columns = [self.tokens]
        starts = np.cumsum(self.lengths) - self.lengths
        while len(columns) < order:
            columns.append(np.roll(columns[-1], 1))
            columns[-1][starts] = 0
        return columns

    def only(self, mask: np.ndarray) -> "EncodedBlock":
        """Filter the block to the texts selected by a boolean mask."""
        return self._replace(
            tokens=self.tokens[mask.repeat(self.lengths)], lengths=self.lengths[mask]
        )


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``shards`` partitions, each with sorted 64-bit word hashes, their ids and their counts."""

    table: DataFrame
    shards: int
    texts: int

    @classmethod
    def count(cls, blocks: TokenBlocks) -> "Vocabulary":
        """Count words in the documents flagged ``trains``, pre-aggregating each block before the shuffle."""
        num_shards = blocks.count

        def count_block_words(block: PartitionState) -> tuple[np.ndarray, ...]:
            tokens = TokenBlock(*unpack_arrays(block.payload))
            counts = np.bincount(tokens.words[np.repeat(block.trains, tokens.lengths)])
            hashes = tokens.hashes[np.flatnonzero(counts)]
            return hash_to_bucket(hashes, num_shards), hashes, counts[counts > 0]

        def merge_counts(inbox: ShuffleInput) -> Iterator[tuple]:
            hashes, partial_counts = inbox.columns
            unique_indexes, group_ids = factorize(hashes)
            counts = sum_by_group(group_ids, partial_counts)
            # Frequent words get small ids for better compression.
            ranks = np.argsort(np.argsort(-counts, kind="stable"))
            yield inbox.part, pack_arrays(
                hashes[unique_indexes],
                _FIRST_WORD + ranks * num_shards + inbox.part,
                counts,
            )

        block_counts_df = Exchange(num_shards).send(
            count_block_words, blocks.rows.select("part", "payload", "documents.trains")
        )
        num_texts = (
            blocks.table.rows.selectExpr("explode(documents.trains) as trains")
            .where("trains")
            .count()
        )
        return cls(
            Stored(
                map_partitions(merge_counts, PARTITION_SCHEMA, mail=block_counts_df)
            ).rows,
            num_shards,
            num_texts,
        )

    def words(self) -> DataFrame:
        """Return the ``id`` and ``count`` of each known token, including the boundary token."""
        arrays_df = map_partitions(
            lambda shard: [unpack_arrays(shard.payload)[1:]],
            "id array<long>, count array<long>",
            self.table,
        )
        boundary_df = self.table.sparkSession.range(
            BOUNDARY, BOUNDARY + 1, numPartitions=1
        )
        counts_df = arrays_df.selectExpr("inline(arrays_zip(id, count))").union(
            boundary_df.withColumn("count", F.lit(self.texts))
        )
        return counts_df.where("count > 0")

    def encode(self, blocks: TokenBlocks) -> Stored:
        """Map words to vocabulary ids and store each :class:`EncodedBlock` with its ``doc_id`` and ``trains``."""
        exchange = Exchange(max(self.shards, blocks.count))
        num_shards = self.shards
        num_texts = self.texts

        def emit_lookup_requests(block: PartitionState) -> tuple[np.ndarray, ...]:
            # A dummy request at the boundary index ensures that a block with no words still gets a response.
            hashes = np.append(
                np.uint64(0), TokenBlock(*unpack_arrays(block.payload)).hashes
            )
            return hash_to_bucket(hashes, num_shards), np.arange(len(hashes)), hashes

        def lookup_words(
            shard: PartitionState, inbox: ShuffleInput
        ) -> tuple[np.ndarray, ...]:
            hashes, ids, counts = unpack_arrays(shard.payload)
            indexes, requested_hashes = inbox.columns
            positions = find(hashes, requested_hashes)
            return (
                inbox.senders,
                indexes,
                take_or_default(ids, positions, UNKNOWN),
                take_or_default(counts, positions, 0),
            )

        def drop_hashes(block: PartitionState) -> Iterator[tuple]:
            # Hashes do not compress and are not needed once the lookup requests have been sent.
            tokens = TokenBlock(*unpack_arrays(block.payload))
            yield block.part, pack_arrays(
                tokens.words, tokens.lengths
            ), block.doc_id, block.trains

        def build_encoded_block(
            block: PartitionState, inbox: ShuffleInput
        ) -> Iterator[tuple]:
            order = np.argsort(inbox.columns[0])
            ids, counts = (column[order] for column in inbox.columns[1:])
            ids[0], counts[0] = BOUNDARY, num_texts
            words, lengths = unpack_arrays(block.payload)
            tokens = np.insert(words + 1, np.cumsum(lengths), 0)
            ids = narrowed(np.append(ids, NO_WORD))
            counts = narrowed(np.append(counts, 0))
            yield block.part, pack_arrays(
                *EncodedBlock(ids, counts, tokens, lengths + 1)
            ), block.doc_id, block.trains

        # Materializing the responses frees the requests' shuffle files before the blocks are shuffled.
        responses = Stored(
            exchange.send(
                lookup_words,
                self.table,
                exchange.send(emit_lookup_requests, blocks.rows.drop("documents")),
            )
        )
        blocks_df = blocks.rows.select(
            "part", "payload", "documents.doc_id", "documents.trains"
        )
        schema = f"{PARTITION_SCHEMA}, doc_id array<long>, trains array<boolean>"
        blocks_df = by_bucket(
            map_partitions(drop_hashes, schema, blocks_df), blocks.count
        )
        encoded = BucketedTable(
            map_partitions(
                build_encoded_block,
                schema,
                blocks_df,
                by_bucket(responses.rows, blocks.count),
            ),
            blocks.count,
        )
        responses.discard()
        return encoded
