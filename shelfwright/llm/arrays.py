"""NumPy helpers shared by the tasks of several operators."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed 64-bit hash of each integer, using SplitMix64 with its published constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def chain_hash(prefix_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the hash of its prefix with its last element."""
    return splitmix64(prefix_hashes) + values.astype(np.uint64, copy=False)


def hash_to_bucket(values: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash each integer to a bucket in ``[0, num_buckets)``, uniformly and deterministically."""
    return (splitmix64(values) >> np.uint64(1)).view(np.int64) % num_buckets


def run_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the run ID of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort integer keys, ignoring their lowest bits if a key and its index do not fit in 64 bits."""
    packed = _sort_with_index(keys, _excess_bits(keys))
    packed &= (1 << len(keys).bit_length()) - 1
    return packed.view(np.int64)


def sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the :func:`run_starts` mask of the sorted keys."""
    if keys.dtype.kind == "f" or _excess_bits(keys):
        order = np.argsort(keys)
        return order, run_starts(keys[order])
    packed = _sort_with_index(keys, 0)
    index_bits = len(keys).bit_length()
    starts = run_starts(packed >> index_bits)
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64), starts


def assign_run_ids(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each key's run ID in a compact dtype, given the output of :func:`sorted_runs`."""
    sorted_ids = starts.astype(np.min_scalar_type(-1 - len(starts)))
    sorted_ids[:1] = 0
    run_ids = np.empty_like(sorted_ids)
    run_ids[order] = np.cumsum(sorted_ids, out=sorted_ids)
    return run_ids


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, in key order, and the group ID of every element."""
    order, starts = sorted_runs(keys)
    return order.compress(starts), assign_run_ids(order, starts).astype(np.int64)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    """Sum values by group ID, returning int64 for integer or boolean input and float64 for floats."""
    return np.bincount(group_ids, values, min_groups).astype(
        np.float64 if values.dtype.kind == "f" else np.int64
    )


def find(ascending: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` key in the sorted, unique array ``ascending``, or -1 if absent."""
    indices = np.full(len(wanted), -1)
    if len(ascending) and len(wanted):
        # Searching in roughly sorted order improves CPU cache locality, which outweighs the cost of the sort.
        needs_sort = 4 * np.count_nonzero(wanted[1:] < wanted[:-1]) > np.count_nonzero(
            wanted[1:] != wanted[:-1]
        )
        order = approximate_argsort(wanted) if needs_sort else slice(None)
        queries = wanted[order]
        low, high = np.searchsorted(ascending[:-1], [queries.min(), queries.max()])
        positions = np.searchsorted(ascending[low:high], queries)
        positions += low
        positions[ascending[positions] != queries] = -1
        indices[order] = positions
    return indices


def take_or_default(
    values: np.ndarray, indices: np.ndarray, default: float
) -> np.ndarray:
    """Return the values at the indices from :func:`find`, using ``default`` where the index is -1."""
    dtype = np.result_type(values, np.asarray(default))
    if not len(values):
        return np.full(indices.shape, default, dtype)
    result = values[indices].astype(dtype, copy=False)
    result[indices < 0] = default
    return result


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest signed dtype that holds them."""
    return values.astype(np.min_scalar_type(-1 - int(values.max(initial=0))))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _excess_bits(keys: np.ndarray) -> int:
    """Return how many bits beyond 64 are needed to pack the integer key range together with an index."""
    span = int(keys.max(initial=0)) - int(keys.min(initial=0))
    return max(0, span.bit_length() + len(keys).bit_length() - 64)


def _sort_with_index(keys: np.ndarray, ignored_bits: int) -> np.ndarray:
    """Pack each key and its index into one integer and sort them, which is several times faster than an argsort."""
    packed = keys.astype(np.uint64)
    if min_key := keys.min(initial=0):
        packed -= min_key.astype(np.uint64)
    if ignored_bits:
        packed >>= ignored_bits
    packed <<= len(keys).bit_length()
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    packed.sort()
    return packed
