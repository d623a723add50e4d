"""Prefix-free parsing and suffix array construction (Boucher et al., 2019).

A trigger is a substring of length `trigger_bytes` with a low rolling hash, and a phrase extends
through the next trigger. No phrase suffix is then a prefix of another, so text suffixes can be
sorted by the remainder of their phrases, with ties broken by the following suffixes of the parse.
Repetitive text has few distinct phrases, which keeps the sort small.

Only the first `match_bytes` of a suffix, called its window, are compared. A window without a
trigger is split at its minimum hash instead. In both cases the split depends only on the window's
bytes, so equal windows are split identically and sort next to each other.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gistmill.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)

_HASH_BASE = 0x9E3779B1
_PACKED_BYTES = 7


@dataclass(frozen=True)
class ParseConfig:
    """Window length, trigger length and mean distance between triggers, in bytes."""

    match_bytes: int = 100
    trigger_bytes: int = 32
    spacing: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.trigger_bytes <= self.match_bytes or self.spacing < 2:
            raise ValueError(
                "A trigger must fit in a window, and the spacing be at least 2"
            )


@dataclass(frozen=True)
class Phrases:
    """Phrases parsed from a batch of texts. Offsets are relative to the start of the first text.

    Attributes:
        text: index of the text containing each phrase.
        start: start offset of the phrase.
        n_windows: number of consecutive windows from `start` that share the phrase's trigger.
        trigger: start offset of that trigger.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    trigger: np.ndarray


def parse(data: np.ndarray, offsets: np.ndarray, config: ParseConfig) -> Phrases:
    """Parse texts into phrases, assigning each window to exactly one phrase."""
    # All triggers get the same rank, so the first one in each window is selected.
    rank = np.maximum(
        _rolling_hashes(data, config.trigger_bytes), 2**32 // config.spacing
    )
    minima = rank.astype(np.uint64) << 32 | np.arange(len(rank), dtype=np.uint64)
    covered = 1
    n_candidates = config.match_bytes - config.trigger_bytes + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    is_start = run_start_mask(minima)
    is_start[offsets[offsets < len(minima)]] = True
    starts = np.flatnonzero(is_start)
    text_idx = offsets.searchsorted(starts, "right") - 1
    ends = np.append(starts, len(minima))[1:]
    n_windows = (
        np.minimum(ends, offsets[text_idx + 1] - config.match_bytes + 1) - starts
    )
    triggers = minima[starts].astype(np.uint32).astype(np.int64)
    return Phrases(
        *(column[n_windows > 0] for column in (text_idx, starts, n_windows, triggers))
    )


def trigger_hashes(
    data: np.ndarray, triggers: np.ndarray, config: ParseConfig
) -> np.ndarray:
    """Return a 64-bit hash of the trigger at each offset."""
    hashes = np.zeros(len(triggers), np.uint64)
    for column in _padded_rows(data, triggers, config.trigger_bytes).view(np.uint64).T:
        hashes = mix64(hashes + column)
    return hashes.view(np.int64)


def substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Extract substrings by start offset and size. The ranges may overlap."""
    width = int(sizes.max(initial=1))
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return binary_array(
        rows[np.arange(width) < sizes[:, None]], sizes_to_offsets(sizes)
    )


def build_window_suffix_array(
    segments: pa.Array, trigger_offsets: np.ndarray, config: ParseConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of all windows in the given text segments.

    Each segment holds the windows of one phrase, and `trigger_offsets` locates its trigger within
    the segment. Windows are indexed consecutively across segments. Return the sorted window indices
    and a mask marking each window that differs from the previous one.
    """
    data, offsets = flatten_bytes(segments)
    starts, sizes = offsets[:-1], np.diff(offsets)
    n_windows = sizes - config.match_bytes + 1
    segment_idx = parent_indices(n_windows)
    shift = concat_ranges(0, n_windows)

    phrases = substrings(
        data, starts, trigger_offsets + config.trigger_bytes
    ).dictionary_encode()
    dict_data, dict_offsets = flatten_bytes(phrases.dictionary)
    dict_positions = dict_offsets[phrases.indices.to_numpy()][segment_idx] + shift
    phrase_rank = suffix_ranks(dict_data, dict_offsets)[dict_positions]
    parse_ranks, parse_lcp = _rank_trigger_suffixes(
        data, starts + trigger_offsets, sizes - trigger_offsets
    )

    order = np.argsort(phrase_rank * len(segments) + parse_ranks[segment_idx])
    differs = run_start_mask(phrase_rank[order])
    segment_idx = segment_idx[order]
    tied = np.flatnonzero(~differs)
    lower = parse_ranks[segment_idx[tied - 1]]
    upper = parse_ranks[segment_idx[tied]]
    lcp = _range_minima(parse_lcp, lower, upper)
    differs[tied] = (
        trigger_offsets[segment_idx[tied]] - shift[order[tied]] + lcp
        < config.match_bytes
    )
    return order, differs


def suffix_ranks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the strings' inverse suffix array by prefix doubling. Equal suffixes share a rank."""
    suffix_len = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    keys = np.zeros(len(data), np.int64)
    symbols = np.pad(data + np.int16(1), (0, _PACKED_BYTES))
    for i in range(_PACKED_BYTES):
        keys <<= 9
        keys |= symbols[i : i + len(data)] * (suffix_len > i)

    ranks = np.zeros(len(data), np.int64)
    suffixes = slots = np.arange(len(data))
    depth = _PACKED_BYTES
    while len(suffixes):
        order = np.argsort(keys)
        suffixes, groups = suffixes[order], np.flatnonzero(run_start_mask(keys[order]))
        sizes = np.diff(groups, append=len(suffixes))
        ranks[suffixes] = np.repeat(slots[groups], sizes)
        is_unresolved = (sizes > 1) & (
            np.maximum.reduceat(suffix_len[suffixes], groups) > depth
        )
        suffixes, slots = (
            values[np.repeat(is_unresolved, sizes)] for values in (suffixes, slots)
        )
        next_ranks = np.where(
            suffix_len[suffixes] > depth, ranks.take(suffixes + depth, mode="clip"), -1
        )
        keys = ranks[suffixes] * (len(data) + 1) + next_ranks
        depth = 2 * depth
    return ranks


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each `width`-byte substring from the hashes of its halves."""
    if width == 1:
        return mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32).take(data)
    n_right = 1 if width % 2 else width // 2
    left = _rolling_hashes(data, width - n_right)
    right = left if width % 2 == 0 else _rolling_hashes(data, 1)
    return (
        left[:-n_right] * np.uint32(pow(_HASH_BASE, n_right, 2**32))
        + right[width - n_right :]
    )


def _padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Return substrings as matrix rows, zero-padded to a multiple of eight bytes."""
    width = -(-int(np.max(sizes)) // 8) * 8
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return rows * (np.arange(width) < np.reshape(sizes, (-1, 1)))


def _rank_trigger_suffixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks and longest common prefix (LCP) array of suffixes that start at triggers.

    The suffixes are truncated within a few phrases, so they are compared by bytes, not phrase IDs.
    """
    rows = _padded_rows(data, starts, sizes)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
    rows = rows[order]
    mismatch = np.pad(rows[1:] != rows[:-1], ((0, 0), (0, 1)), constant_values=True)
    return np.argsort(order), mismatch.argmax(axis=1)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each `values[start:end]`, using a sparse table built level by level."""
    minima = np.empty(len(starts), values.dtype)
    levels = np.frexp(ends - starts)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        mask, width = levels == level, 1 << level
        minima[mask] = np.minimum(values[starts[mask]], values[ends[mask] - width])
        values = np.minimum(values[:-width], values[width:])
    return minima
