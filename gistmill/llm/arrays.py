"""NumPy and Arrow helpers for vectorized text processing within a task.

Variable-length sequences are stored as a flat array of values plus `offsets`, where sequence
`i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this size to bound per-task memory usage.
CHUNK_BYTES = 2 << 20

CACHE_BYTES = 48 << 20


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split an array of texts or lists into chunks of at most `max_bytes`.

    An element larger than the limit gets its own slice.
    """
    if pa.types.is_list(texts.type):
        offsets = 8 * sizes_to_offsets(texts.value_lengths().fill_null(0).to_numpy())
    else:
        offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each flattened value, given the sequence sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and rows where any key differs from the previous row."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def align_to_utf8_boundaries(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Move each byte offset back to the start of its UTF-8 character."""
    for _ in range(3):
        byte_offsets = byte_offsets - (data[byte_offsets] >> 6 == 0b10)
    return byte_offsets


def flatten_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened values and offsets. Null lists count as empty and null values become NaN."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), offsets - np.flatnonzero(~is_word).searchsorted(
        offsets
    )


class WordCache:
    """Caches the per-word results of an expensive vectorized function, computing only misses."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = self._results = None

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        return self.of_distinct(encoded.dictionary).take(encoded.indices)

    def of_distinct(self, words: pa.Array) -> pa.Array:
        if self._words is None:
            self._words, self._results = words[:0], self._compute(words[:0])
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        results = self._results.take(cache_indices)
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._words, self._results = words, results
        return results
