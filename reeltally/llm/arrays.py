"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket hashes by their upper 32 bits, preserving sort order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def sliding_uint64_view(buffer: bytes) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray((len(buffer) - 7,), "<u8", buffer, strides=(1,))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query hashes found in sorted ``keys`` and their first match positions."""
    # Most queries miss, so prefilter with a low-bit lookup table, which is faster than binary search.
    low_bits_mask = (1 << min(len(keys).bit_length() + 6, 24)) - 1
    present = np.zeros(low_bits_mask + 1, bool)
    present[keys & low_bits_mask] = True
    candidates = np.flatnonzero(present[queries & low_bits_mask])
    positions = np.searchsorted(keys, queries[candidates]).clip(max=len(keys) - 1)
    is_match = keys[positions] == queries[candidates]
    return candidates[is_match], positions[is_match]


def build_struct_lists(
    parent_indices: np.ndarray, n_lists: int, **fields
) -> pa.ListArray:
    """Build an Arrow array of struct lists from field values sorted by parent list index."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, values)
