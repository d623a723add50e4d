"""The gap-weighted subsequence kernel between words (Lodhi et al., JMLR 2002), and its Nyström map.

Two words are similar if they share character subsequences, which need not be contiguous, so
`idixot` and `idot` are both close to `idiot`.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from gistmill.llm.arrays import parent_indices, concat_ranges, run_start_mask, mix64

# Each subsequence is bit-packed as its word index, hash and number of skipped characters.
MAX_WORDS = 1 << 12
_CODE_BITS, _GAP_BITS = 47, 4

# Number of leading hash bits used to index the landmark subsequences.
_INDEX_BITS = 18


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity of two words' weighted subsequence counts, raised to the power `degree`.

    Attributes:
        length: subsequence length in characters, including word boundary padding.
        decay: factor applied to an occurrence's weight for each skipped character.
        max_gap: maximum skipped characters per occurrence, keeping the cost linear in word length.
    """

    length: int = 4
    decay: float = 0.6
    max_gap: int = 3
    degree: int = 3

    def embed(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embed up to `MAX_WORDS` words as sparse unit vectors: `(word, subsequence, weight)`."""
        padded = [f"{' ' * (self.length - 2)}{word} " for word in words]
        sizes = np.array([len(word) for word in padded], int)
        symbols = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        word_idx = parent_indices(sizes)
        n_remaining = np.repeat(sizes, sizes) - concat_ranges(1, sizes)
        hashes = [
            mix64(symbols + (pos << 32)).view(np.int64) for pos in range(self.length)
        ]

        packed = []
        for gap in range(self.max_gap + 1):
            last = self.length - 1 + gap
            starts = np.flatnonzero(n_remaining >= last)
            endpoint_hashes = hashes[0][starts] + hashes[-1][starts + last]
            word_bits = word_idx[starts] << _CODE_BITS
            for steps in combinations(range(1, last), self.length - 2):
                inner_hashes = (
                    column[starts + step] for column, step in zip(hashes[1:], steps)
                )
                packed.append(
                    (
                        word_bits
                        | sum(inner_hashes, endpoint_hashes) & (1 << _CODE_BITS) - 1
                    )
                    << _GAP_BITS
                    | gap
                )
        packed = np.sort(np.concatenate(packed))
        keys = packed >> _GAP_BITS
        gaps = packed & (1 << _GAP_BITS) - 1
        is_run_start = run_start_mask(keys)
        weights = np.bincount(
            is_run_start.cumsum() - 1, (self.decay ** np.arange(1 << _GAP_BITS))[gaps]
        )
        word_idx = keys[is_run_start] >> _CODE_BITS
        codes = keys[is_run_start] & (1 << _CODE_BITS) - 1
        return (
            word_idx,
            codes,
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )


class Landmarks:
    """Landmark words that approximate the kernel's feature space (Williams and Seeger, 2001)."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]) -> None:
        if not 0 < len(words) <= MAX_WORDS:
            raise ValueError(f"There must be 1 to {MAX_WORDS} landmarks")
        self.kernel, self.words = kernel, words
        landmark_idx, codes, weights = kernel.embed(words)
        order = np.argsort(codes, kind="stable")
        self._landmark = landmark_idx[order]
        self._codes = codes[order]
        self._weights = weights[order]
        buckets = self._codes >> _CODE_BITS - _INDEX_BITS
        self._firsts = np.int32(buckets.searchsorted(np.arange((1 << _INDEX_BITS) + 1)))

    def similarities(self, words: list[str]) -> np.ndarray:
        """Compute the kernel matrix between up to `MAX_WORDS` words and the landmarks."""
        word_idx, codes, weights = self.kernel.embed(words)
        buckets = codes >> _CODE_BITS - _INDEX_BITS
        n_landmarks = len(self.words)
        sizes = self._firsts[buckets + 1] - self._firsts[buckets]
        hits = np.flatnonzero(sizes > 0)
        query_pos = hits.repeat(sizes[hits])
        landmark_pos = concat_ranges(self._firsts[buckets[hits]], sizes[hits])
        products = (
            weights[query_pos]
            * self._weights[landmark_pos]
            * (codes[query_pos] == self._codes[landmark_pos])
        )
        flat_idx = (word_idx * n_landmarks)[query_pos] + self._landmark[landmark_pos]
        cosines = np.bincount(flat_idx, products, len(words) * n_landmarks).reshape(
            -1, n_landmarks
        )
        return math.prod([cosines] * (self.kernel.degree - 1), start=cosines)

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping `similarities` to features whose dot products approximate
        the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.words))
        keep = eigenvalues > 1e-6
        return eigenvectors[:, keep] / np.sqrt(eigenvalues[keep])
