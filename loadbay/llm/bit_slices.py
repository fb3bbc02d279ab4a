"""Bit-sliced Hamming search: each machine word stores the same bit of 64 fingerprints."""

import numpy as np

LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)

# Number of query fingerprints compared against their candidate blocks per batch.
_QUERY_BATCH_SIZE = 2048


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit i of `planes[b, w]` is bit b of fingerprint `64 * w + i`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)


def find_hamming_matches(
    planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare `queries[k]` with the 64 fingerprints in `blocks[k]`; return k and lane per match.

    The 64 Hamming distances are accumulated in parallel in bit-sliced counters, initialised to
    overflow once a distance exceeds `radius`. A carry-save adder consumes two planes at a time,
    and a block is pruned once all of its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(queries)), np.uint64)
    counters[[i for i in range(counter_bits) if bias >> i & 1]] = _ALL_LANES
    overflow = np.zeros(len(queries), np.uint64)
    pair_ids = np.arange(len(queries))
    for bit in range(0, 64, 2):
        diff_lo, diff_hi = (
            planes[b][blocks] ^ -(queries >> b & 1) for b in (bit, bit + 1)
        )
        partial_sum = diff_lo ^ diff_hi
        carry = diff_lo & diff_hi | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            carry, counter[:] = counter & carry, counter ^ carry
        overflow |= carry
        if bit % 8 == 6:
            active = overflow != _ALL_LANES
            counters = counters[:, active]
            overflow = overflow[active]
            pair_ids = pair_ids[active]
            queries, blocks = queries[active], blocks[active]
    matches, lanes = np.nonzero(_unpack_bits(~overflow))
    return pair_ids[matches], lanes


def find_component_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component.

    Fingerprint i is compared with those up to `bucket_ends[i]`, and pairs within `radius` form
    edges. Edges are merged incrementally to avoid materialising every pair of a dense cluster.
    """
    planes = to_bit_planes(fingerprints)
    n_fingerprints = len(fingerprints)
    roots = np.arange(n_fingerprints)
    for start in range(0, n_fingerprints, _QUERY_BATCH_SIZE):
        query_ids = np.arange(start, min(start + _QUERY_BATCH_SIZE, n_fingerprints))
        n_blocks = (bucket_ends[query_ids] - 1) // LANES - query_ids // LANES + 1
        query_ids = np.repeat(query_ids, n_blocks)
        blocks = (
            query_ids // LANES
            + np.arange(len(query_ids))
            - np.repeat(n_blocks.cumsum() - n_blocks, n_blocks)
        )
        pair_ids, lanes = find_hamming_matches(
            planes, fingerprints[query_ids], blocks, radius
        )
        left = query_ids[pair_ids]
        right = blocks[pair_ids] * LANES + lanes
        valid = (left < right) & (right < bucket_ends[left])
        roots = _union_components(roots, left[valid], right[valid])
    return roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
