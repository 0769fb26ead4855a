"""Tests for factorization and key lookup, checked against plain NumPy and dictionaries."""

import numpy as np
import pytest

from shelfwright.llm.arrays import find, factorize

INTEGER_DTYPES = [np.int8, np.int32, np.int64, np.uint64]


def make_keys_with_duplicates(dtype, size):
    rng = np.random.default_rng(size)
    limits = np.iinfo(dtype)
    boundary_values = np.array([limits.min, limits.max - 1, limits.max], dtype)
    return rng.choice(
        np.append(boundary_values, rng.integers(limits.min, limits.max, size, dtype)),
        size,
    )


@pytest.mark.parametrize("kind", INTEGER_DTYPES)
def test_factorize_assigns_codes_in_key_order(kind):
    for size in (0, 1, 127, 128, 256, 70_000):
        keys = make_keys_with_duplicates(kind, size)
        unique_keys, expected_codes = np.unique(keys, return_inverse=True)

        unique_indices, codes = factorize(keys)

        np.testing.assert_array_equal(keys[unique_indices], unique_keys, strict=True)
        np.testing.assert_array_equal(codes, expected_codes, strict=True)


@pytest.mark.parametrize("kind", INTEGER_DTYPES)
def test_find_handles_query_keys_in_any_order(kind):
    keys = make_keys_with_duplicates(kind, 500)
    unique_keys = np.unique(keys)
    sorted_keys = np.sort(keys)
    for stored_keys in (
        unique_keys,
        unique_keys[5:-5:2],
        unique_keys[:1],
        unique_keys[:0],
    ):
        index_by_key = {key: index for index, key in enumerate(stored_keys.tolist())}
        for query_keys in (
            keys,
            sorted_keys,
            sorted_keys[::-1],
            np.roll(sorted_keys, 99),
            sorted_keys[200:220],
            keys[:0],
        ):
            assert find(stored_keys, query_keys).tolist() == [
                index_by_key.get(key, -1) for key in query_keys.tolist()
            ]
