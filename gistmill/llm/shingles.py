"""Word shingling, similarity sketches, and exact Jaccard matching within a bounded set of texts.

Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the
shingle width yields one shingle containing all its words, and a text without words yields none.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gistmill.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
    split_words,
)

_EMPTY = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated, and the count per text."""
    vocabulary, word_ids_by_position, sizes = _shingle_words(texts, width)
    word_hashes = map(
        xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()
    )
    hash_lookup = np.array([0, *word_hashes], np.uint64)
    hashes = np.zeros(sizes.sum(), np.uint64)
    for word_ids in word_ids_by_position:
        hashes = mix64(hashes + hash_lookup[word_ids])
    return _distinct(hashes, sizes)


def similarity_sketches(
    hashes: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute the fast similarity sketch of each set (Dahlgaard, Knudsen and Thorup, FOCS 2017).

    Each round assigns every element a bin and a value, and each bin keeps the minimum value from
    the earliest round that filled it. The first `n_bins` rounds choose bins by hash. The next
    `n_bins` assign all elements to each bin in turn, so no bin stays empty. The probability that
    two sketches match in a bin equals their sets' Jaccard similarity, and the number of matching
    bins obeys Chernoff bounds. A set is skipped once its sketch is full, which takes a single round
    for large sets.
    """
    sketches = np.full((len(sizes), n_bins), _EMPTY)
    seeds = mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    active_sets = np.flatnonzero(sizes)
    row_offsets = np.repeat(active_sets * n_bins, sizes[active_sets])
    for round_idx, seed in enumerate(seeds):
        if not len(active_sets):
            break
        round_hashes = mix64(hashes ^ seed)
        hashed_bins = ((round_hashes & 0xFFFFFFFF) * n_bins >> 32).view(np.int64)
        bins = hashed_bins if round_idx < n_bins else round_idx - n_bins
        values = round_hashes >> 64 - _FRACTION_BITS | round_idx << _FRACTION_BITS
        np.minimum.at(sketches.ravel(), row_offsets + bins, values)
        has_empty_bin = sketches[active_sets].max(axis=1) == _EMPTY
        if not has_empty_bin.all():
            keep = np.repeat(has_empty_bin, sizes[active_sets])
            active_sets = active_sets[has_empty_bin]
            hashes = hashes[keep]
            row_offsets = row_offsets[keep]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH key for each band of each sketch, seeded with the band index."""
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for bins in np.hsplit(sketches, sketches.shape[1] // n_bands):
        keys = mix64(keys ^ bins)
    return keys.view(np.int64)


def find_similar_pairs(
    texts: pa.Array, groups: np.ndarray, width: int, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of text index pairs that connects all groups with similar texts.

    Jaccard similarity is exact, computed on full sets of shingle IDs rather than hashes. Texts in
    the same group are treated as connected and never compared. Each step of the graph traversal
    compares one text with all unvisited texts, so near-identical texts are found in a single step.
    """
    shingles, sizes = _shingle_ids(texts, width)
    shingles, text_idx = _prune_candidates(shingles, sizes, groups, threshold)
    offsets = text_idx.searchsorted(np.arange(len(texts) + 1))
    is_unvisited = np.diff(offsets) > 0
    unvisited_shingles, unvisited_idx = shingles, text_idx
    in_current = np.zeros(shingles.max(initial=0) + 1, bool)

    def visit_groups(text_indices: np.ndarray) -> list[int]:
        nonlocal unvisited_shingles, unvisited_idx
        visited = np.flatnonzero(is_unvisited & np.isin(groups, groups[text_indices]))
        is_unvisited[visited] = False
        unvisited_shingles, unvisited_idx = (
            unvisited_shingles[is_unvisited[unvisited_idx]],
            unvisited_idx[is_unvisited[unvisited_idx]],
        )
        return visited.tolist()

    _, group_idx, group_sizes = np.unique(
        groups, return_inverse=True, return_counts=True
    )
    for start in np.argsort(group_sizes[group_idx], kind="stable"):
        stack = visit_groups(start) if is_unvisited[start] else []
        while stack and len(unvisited_idx):
            current = stack.pop()
            current_shingles = shingles[offsets[current] : offsets[current + 1]]
            in_current[current_shingles] = True
            n_shared = np.bincount(
                unvisited_idx[in_current[unvisited_shingles]], minlength=len(texts)
            )
            in_current[current_shingles] = False
            similar = np.flatnonzero(
                _meets_threshold(n_shared, sizes[current] + sizes - n_shared, threshold)
            )
            if len(similar):
                representatives = similar[
                    np.unique(groups[similar], return_index=True)[1]
                ]
                yield from ((current, other) for other in representatives.tolist())
                stack += visit_groups(similar)


def _prune_candidates(
    shingles: np.ndarray, sizes: np.ndarray, groups: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Iteratively drop shingles unique to one group and texts that cannot meet the threshold."""
    text_idx = parent_indices(sizes)
    reference_group = np.empty(shingles.max(initial=0) + 1, groups.dtype)
    while True:
        reference_group[shingles] = groups[text_idx]
        is_shared = np.zeros(len(reference_group), bool)
        is_shared[shingles[reference_group[shingles] != groups[text_idx]]] = True
        shingles, text_idx = (
            shingles[is_shared[shingles]],
            text_idx[is_shared[shingles]],
        )
        keep = _meets_threshold(
            np.bincount(text_idx, minlength=len(sizes)), sizes, threshold
        )[text_idx]
        if keep.all():
            return shingles, text_idx
        shingles = shingles[keep]
        text_idx = text_idx[keep]


def _meets_threshold(
    count: np.ndarray, total: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return count * threshold.denominator >= total * threshold.numerator


def _shingle_ids(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, word_ids_by_position, sizes = _shingle_words(texts, width)
    ids = next(word_ids_by_position)
    for word_ids in word_ids_by_position:
        pairs = pa.array(ids.astype(np.int64) * (len(vocabulary) + 1) + word_ids)
        ids = np.array(pairs.dictionary_encode().indices)
    return _distinct(ids, sizes)


def _shingle_words(
    texts: pa.Array, width: int
) -> tuple[pa.Array, Iterator[np.ndarray], np.ndarray]:
    """Return the vocabulary, one array of word IDs per shingle position (1-based, with 0 for
    padding), and the shingle count per text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    n_words = np.diff(offsets)
    padded = np.insert(
        encoded.indices.to_numpy() + 1, np.repeat(offsets[1:], width - 1), 0
    )
    sizes = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(sizes_to_offsets(n_words + width - 1)[:-1], sizes)
    return (
        encoded.dictionary,
        (padded[starts + position] for position in range(width)),
        sizes,
    )


def _distinct(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
        values[start:end].sort()
    text_idx = parent_indices(sizes)
    is_run_start = run_start_mask(text_idx, values)
    return values[is_run_start], np.bincount(
        text_idx[is_run_start], minlength=len(sizes)
    )
