"""Split texts into short sentences of normalized words, undoing simple word obfuscation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gistmill.llm.arrays import (
    binary_array,
    align_to_utf8_boundaries,
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_words,
)

# Longer words and sentences are split into chunks of roughly these sizes.
WORD_BYTES = 48
SENTENCE_WORDS = 32


def split_sentences(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the normalized words, word offsets per sentence, and sentence offsets per text.

    Words are lowercased and stripped of non-alphanumeric characters. Spaced l e t t e r s are
    merged, and consecutive duplicate words are dropped. A sentence ends at a line break or after a
    period, exclamation mark or question mark. A text without words has one empty sentence.
    """
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    data, word_offsets, line_offsets = _find_word_boundaries(lines.flatten())
    punctuation_ends = (
        np.flatnonzero(np.isin(data[word_offsets[1:] - 1], list(b".!?"))) + 1
    )
    text_offsets = line_offsets[lines.offsets.to_numpy()]
    inner_ends = _inner_sentence_boundaries(
        text_offsets, np.concatenate([line_offsets, punctuation_ends])
    )
    sentence_offsets = np.sort(np.concatenate([text_offsets, inner_ends]))

    encoded = binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pN]+", ""
    )
    is_run_start = run_start_mask(
        encoded.indices.to_numpy(), parent_indices(np.diff(sentence_offsets))
    )
    return (
        pa.DictionaryArray.from_arrays(
            encoded.indices.filter(is_run_start), normalized
        ),
        sizes_to_offsets(is_run_start)[sentence_offsets],
        inner_ends.searchsorted(text_offsets) + np.arange(len(text_offsets)),
    )


def _find_word_boundaries(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated word bytes, byte offsets per word, and word offsets per line."""
    tokens, line_offsets = split_words(lines)
    data, offsets = flatten_bytes(tokens)
    sizes = np.diff(offsets)
    is_merged = np.concatenate([[False], (sizes[1:] == 1) & (sizes[:-1] == 1), [False]])
    is_merged[line_offsets] = False
    n_chunks = np.where(is_merged[: len(sizes)], 0, np.maximum(sizes // WORD_BYTES, 1))
    starts = np.repeat(offsets[:-1], n_chunks) + WORD_BYTES * concat_ranges(0, n_chunks)
    return (
        data,
        np.append(align_to_utf8_boundaries(data, starts), len(data)),
        sizes_to_offsets(n_chunks)[line_offsets],
    )


def _inner_sentence_boundaries(
    text_offsets: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the sentence boundaries inside texts, adding split points for long sentences."""
    inner_ends = np.setdiff1d(ends, text_offsets)
    boundaries = np.sort(np.concatenate([text_offsets, inner_ends]))
    n_splits = np.maximum(np.diff(boundaries) - 1, 0) // SENTENCE_WORDS
    splits = np.repeat(boundaries[:-1], n_splits) + SENTENCE_WORDS * concat_ranges(
        1, n_splits
    )
    return np.sort(np.concatenate([inner_ends, splits]))
