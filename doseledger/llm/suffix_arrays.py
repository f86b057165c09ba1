"""Suffix array construction by induced sorting, and the permuted longest common prefix (LCP) array, for one shard.

Uses SA-IS (Nong, Zhang and Chan, 2009) and irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from doseledger.llm.batches import run_starts

_STRETCH_BITS = 14


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of the byte array ``data``, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_lcp_array(data: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """For each position, return the LCP length of its suffix and its predecessor in the suffix array ``suffix_order``.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining (irreducible) positions need a byte comparison.
    """
    positions = np.arange(len(data))
    predecessor = np.empty_like(positions)
    predecessor[suffix_order] = np.append(len(data), suffix_order[:-1])[: len(data)]
    irreducible = np.flatnonzero(
        (positions == 0)
        | (predecessor == 0)
        | (np.roll(data, 1) != data[predecessor - 1])
    )
    match_ends = np.zeros_like(positions)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def byte_words(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded, little-endian 64-bit word at each byte offset from 0 to ``len(data)`` inclusive."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array with SA-IS. ``symbols`` must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    runs = run_starts(symbols)
    is_s_run = np.append(np.diff(symbols[runs]) > 0, True)
    is_s_type = np.repeat(is_s_run, np.diff(runs, append=len(symbols)))
    is_lms = is_s_type & ~np.append(True, is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    by_first_symbol = (
        np.sort(symbols[lms_positions].astype(np.int64) << 32 | lms_positions)
        & 0xFFFFFFFF
    )
    by_substring = _induced_sort(symbols, is_s_type, by_first_symbol)
    sorted_lms = by_substring.compress(is_lms[by_substring])
    lms_ranks = _rank_lms_substrings(symbols, lms_positions, sorted_lms)
    if lms_ranks.max() + 1 < len(lms_ranks):
        sorted_lms = lms_positions[_sort_suffixes(lms_ranks)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each leftmost S-type (LMS) substring, in text order. Equal substrings share a rank."""
    by_position = np.empty(len(symbols), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1])
    lengths = by_position[sorted_lms]
    equals_next = lengths[:-1] == lengths[1:]
    pairs, offset = np.flatnonzero(equals_next), 0
    while len(pairs):
        equals_next[pairs] = is_match = (
            symbols[sorted_lms[pairs] + offset]
            == symbols[sorted_lms[pairs + 1] + offset]
        )
        pairs = pairs.compress(is_match & (lengths[pairs] > offset))
        offset += 1
    by_position[sorted_lms] = np.append(0, np.cumsum(~equals_next))
    return by_position[lms_positions]


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffix order from the LMS suffixes in a forward pass, then the S-type order in a backward pass."""
    max_symbol = int(symbols.max())
    bucket_sizes = np.bincount(
        2 * symbols + is_s_type, minlength=2 * max_symbol + 2
    ).reshape(-1, 2)
    prev_l_bucket = np.append(np.int32(-1), (symbols[:-1] + 1) * ~is_s_type[:-1] - 1)
    prev_s_bucket = np.append(
        np.int32(-1), (max_symbol + 1 - symbols[:-1]) * is_s_type[:-1] - 1
    )
    l_ascending = _induce_pass(
        lms_positions, symbols[lms_positions], bucket_sizes[:, 0], prev_l_bucket
    )
    seeds = l_ascending.compress(prev_s_bucket[l_ascending] >= 0)[::-1]
    s_descending = _induce_pass(
        seeds, max_symbol - symbols[seeds], bucket_sizes[:0:-1, 1], prev_s_bucket
    )

    suffix_order = np.empty(len(symbols), np.int64)
    is_l_slot = _first_part_mask(bucket_sizes)
    suffix_order[is_l_slot] = l_ascending
    suffix_order[~is_l_slot] = np.append(len(symbols) - 1, s_descending[::-1])
    return suffix_order


def _first_part_mask(bucket_sizes: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects the first part of each two-part bucket."""
    return np.repeat(np.tile([True, False], len(bucket_sizes)), bucket_sizes.ravel())


def _induce_pass(
    seeds: np.ndarray,
    seed_buckets: np.ndarray,
    free_counts: np.ndarray,
    prev_bucket: np.ndarray,
) -> np.ndarray:
    """Scan the buckets in order, inserting each suffix's predecessor in the next free slot of ``prev_bucket``, if any.

    All slots before the first empty one are final, so each such block is processed in one vectorised step.
    """
    bucket_sizes = np.column_stack(
        [free_counts, np.bincount(seed_buckets, minlength=len(free_counts))]
    )
    bucket_heads = (np.cumsum(bucket_sizes) - bucket_sizes.ravel())[::2].copy()
    is_induced = _first_part_mask(bucket_sizes)
    slots = np.full(len(is_induced), -1, np.int64)
    slots[~is_induced] = seeds
    offsets = np.arange(2**_STRETCH_BITS)
    cursor = num_filled = 0
    while cursor < len(slots):
        block = slots[cursor : cursor + min(2 * num_filled + 256, len(offsets))]
        first_empty = block.argmin()
        num_filled = int(first_empty) if block[first_empty] < 0 else len(block)
        cursor += num_filled
        buckets = prev_bucket[block[:num_filled]].astype(np.int64)
        sort_keys = buckets << _STRETCH_BITS | offsets[:num_filled]
        sort_keys.sort()
        sort_keys = sort_keys[sort_keys.searchsorted(0) :]
        buckets = sort_keys >> _STRETCH_BITS
        ranks = offsets[: len(sort_keys)]
        target_slots = np.maximum.accumulate(bucket_heads[buckets] - ranks) + ranks
        slots[target_slots] = block[sort_keys & (len(offsets) - 1)] - 1
        bucket_heads[buckets] = target_slots + 1
    return slots[is_induced]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    words = byte_words(data)
    max_lengths = len(data) - np.maximum(left, right)
    match_lengths = np.zeros(len(left), np.int64)
    pairs, offset = np.arange(len(left)), 0
    while len(pairs):
        diff_bits = words[left[pairs] + offset] ^ words[right[pairs] + offset]
        match_lengths[pairs] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        )
        offset += 8
        pairs = pairs.compress((diff_bits == 0) & (max_lengths[pairs] > offset))
    return np.minimum(match_lengths, max_lengths)
