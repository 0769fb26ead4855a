"""Convert Arrow text batches to NumPy arrays inside tasks, without creating a Python object per token."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.llm.arrays import run_starts


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: concatenated ``indexes`` into the ``distinct`` words, and each text's word count."""

    distinct: pa.Array
    indexes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(non_empty).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
        minlength=len(texts),
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert each string to a ``bytes`` object."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and the byte length of each."""
    return np.frombuffer(b"".join(as_bytes(strings)), np.uint8), pc.binary_length(
        strings
    ).to_numpy().astype(np.int64)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_ngrams(
    characters: np.ndarray, sizes: range, bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the ``bits``-bit hashes of all n-grams of that size, in position order."""
    # An odd multiplier near 2**32 divided by the golden ratio, which mixes well into the high bits.
    multiplier = np.uint32(0x9E3779B1)
    hashes = (characters + np.uint32(1)) * multiplier
    for size in range(1, sizes[-1] + 1):
        if size > 1:
            hashes = (
                (hashes ^ (hashes >> np.uint32(15)))[:-1] + characters[size - 1 :]
            ) * multiplier
        if size in sizes:
            yield size, hashes >> np.uint32(32 - bits)


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield roughly equal slices of a batch, each at most ``chunk_bytes`` plus one text. Texts are never split.

    Releases unused Arrow pool memory afterwards, which would otherwise be unavailable to NumPy for the lifetime
    of the worker.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = max(1, int(sizes.sum()))
    chunk_ids = (
        (np.cumsum(sizes) - sizes) * -(-total_bytes // chunk_bytes) // total_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(chunk_ids)).tolist(), len(texts)]
    ):
        yield slice(start, end)
    pa.default_memory_pool().release_unused()


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply an Arrow function to a string column in chunks of about ``chunk_bytes``, treating nulls as empty."""

    @F.arrow_udf(result_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[chunk]) for chunk in chunk_slices(batch, chunk_bytes)]
        )

    return apply(F.coalesce(F.make_valid_utf8(texts.cast("string")), F.lit("")))
