"""Build each document's word shingle set, pruned to the elements that can affect the similarity join."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from shelfwright.llm.arrays import (
    chain_hash,
    narrowed,
    run_ids_from_lengths,
    places,
    run_starts,
    splitmix64,
)
from shelfwright.llm.documents import select_keyed_texts
from shelfwright.llm.exchange import (
    Exchange,
    ShuffleInput,
    PartitionState,
    map_partitions,
    unpack_arrays,
)
from shelfwright.llm.token_blocks import TokenBlocks, TokenBlock
from shelfwright.llm.workspace import Stored

# Shingles are counted by the upper 48 bits of their hash. Collisions inflate counts, adding work but losing no matches.
_DROPPED_BITS = np.uint64(16)
# Hashing allocates several input-sized arrays, so each block is hashed in chunks of about this many words.
_WORDS_PER_CHUNK = 1 << 16
_SHINGLE_SET_SCHEMA = "row_key string, doc_id long, size long, digest binary, elements binary, rarest array<long>"


def build_shingle_sets(
    docs: DataFrame, words: int, percent: int, block_bytes: int
) -> Stored:
    """Compute shingle document frequencies and use them to prune each row's shingle set.

    Every row has a ``row_key``, ``doc_id`` and set ``size``. A row that shares less than ``percent`` of its shingles
    with the whole corpus cannot match any single row, so its remaining columns are null. Other rows include their
    shared ``elements`` as 64-bit hashes, and the ``rarest`` of these as a prefix filter: any two matching sets have
    at least one in common. Rows with the same ``digest`` match each other and the same other rows. They are exact
    duplicates, or differ only in a few unique shingles, such as a timestamp. Only the first row per digest in each
    block stores the elements.
    """
    blocks = TokenBlocks.of(select_keyed_texts(docs), block_bytes)
    exchange = Exchange(blocks.count)
    requests = exchange.send(
        partial(_emit_block_counts, words, exchange), blocks.rows.drop("documents")
    )
    # Materializing the small responses frees the requests' shuffle files before the blocks are shuffled.
    counts = Stored(exchange.totals(requests))
    shingle_sets = blocks.table.replaced_by(
        map_partitions(
            partial(_build_set_rows, words, percent),
            _SHINGLE_SET_SCHEMA,
            blocks.rows,
            counts.rows,
        )
    )
    counts.discard()
    return shingle_sets


def _hash_block_shingles(
    block: PartitionState, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated :func:`_hash_shingles` output for a block and the end offset of each text."""
    tokens = TokenBlock(*unpack_arrays(block.payload))
    offsets = np.append(0, np.cumsum(tokens.lengths))
    chunk_starts = np.flatnonzero(run_starts(offsets[:-1] // _WORDS_PER_CHUNK))
    shingle_sets = []
    for start, end in pairwise([*chunk_starts.tolist(), len(tokens.lengths)]):
        chunk = TokenBlock(
            tokens.hashes,
            tokens.words[offsets[start] : offsets[end]],
            tokens.lengths[start:end],
        )
        shingle_sets += _hash_shingles(chunk, words)
    return np.concatenate(shingle_sets), np.cumsum(
        [len(shingles) for shingles in shingle_sets]
    )


def _hash_shingles(tokens: TokenBlock, words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle yields one shingle."""
    # Zero padding after each text completes the shingle of a short text and stops shingles from spanning texts.
    padded = np.zeros(len(tokens.words) + (len(tokens.lengths) + 1) * words, np.uint64)
    starts = np.cumsum(tokens.lengths + words) - tokens.lengths - words
    padded[starts[run_ids_from_lengths(tokens.lengths)] + places(tokens.lengths)] = (
        tokens.hashes[tokens.words]
    )
    hashes = padded[:-words]
    for offset in range(1, words):
        hashes = chain_hash(hashes, padded[offset : offset - words])
    hashes = splitmix64(hashes)
    ends = starts + np.maximum(tokens.lengths - words + 1, tokens.lengths > 0)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [text_hashes[run_starts(text_hashes)] for text_hashes in sorted_hashes]


def _emit_block_counts(
    words: int, exchange: Exchange, block: PartitionState
) -> tuple[np.ndarray, ...]:
    """Emit a block's shingle counts, range-partitioned by key so responses keep the requests' ascending order."""
    keys, _ = _hash_block_shingles(block, words)
    keys >>= _DROPPED_BITS
    keys.sort()
    starts = np.flatnonzero(np.append(run_starts(keys), True))
    keys = keys[starts[:-1]]
    shards = narrowed(
        keys
        // (
            (~np.uint64(0) >> _DROPPED_BITS) // np.uint64(exchange.parts) + np.uint64(1)
        )
    )
    return shards, keys, narrowed(np.diff(starts))


def _lookup_document_frequencies(
    shingles: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each shingle's document frequency, given the totals per distinct key in ascending key order."""
    order = np.argsort(shingles)
    starts = np.flatnonzero(
        np.append(run_starts(shingles[order] >> _DROPPED_BITS), True)
    )
    doc_freqs = np.empty(len(shingles), totals.dtype)
    doc_freqs[order] = totals.repeat(np.diff(starts))
    return doc_freqs


def _build_set_rows(
    words: int, percent: int, block: PartitionState, inbox: ShuffleInput
) -> Iterator[tuple]:
    shingles, ends = _hash_block_shingles(block, words)
    doc_freqs = _lookup_document_frequencies(shingles, narrowed(inbox.columns[0]))
    seen_digests = set()
    for document, elements, counts in zip(
        block.documents, np.split(shingles, ends), np.split(doc_freqs, ends)
    ):
        size = len(elements)
        num_shared = np.count_nonzero(counts > 1)
        base_fields = document["row_key"], document["doc_id"], size
        min_overlap = -(-percent * size // 100)
        if not size or num_shared < min_overlap:
            yield *base_fields, None, None, None
            continue
        shared_elements = elements[counts > 1]
        shared_meets_threshold = 100 * num_shared >= percent * (2 * size - num_shared)
        digest = xxhash.xxh3_128_digest(
            shared_elements if shared_meets_threshold else elements, seed=size
        )
        if digest in seen_digests:
            yield *base_fields, digest, None, None
        else:
            seen_digests.add(digest)
            rarest = elements[
                np.argsort(counts, kind="stable")[
                    size - num_shared : size - min_overlap + 1
                ]
            ]
            yield *base_fields, digest, shared_elements.tobytes(), rarest.view(np.int64)
