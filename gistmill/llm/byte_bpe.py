"""Byte-level BPE pre-tokenization, merging and decoding, as defined by a tokenizer file."""

import heapq
import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from gistmill.llm.arrays import (
    binary_array,
    align_to_utf8_boundaries,
    flatten_bytes,
    flatten_values,
    run_start_mask,
)

LETTER, DIGIT, SIGN, BLANK = range(4)

_SPACE = ord(" ")
_CONTRACTION = re.compile(b"'(?:s|t|re|ve|m|ll|d)")

# Bytes that map to their own code point in a vocabulary. The others map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteBpe:
    """A byte-level BPE tokenizer loaded from the JSON format of the `tokenizers` library.

    Raises:
        ValueError: if the definition specifies anything other than plain byte-level BPE.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        escaped = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(escaped, 0x100)
        )

        self._byte_ids = [
            vocabulary[chr(code)] for code in sorted(byte_decoder, key=byte_decoder.get)
        ]
        self._merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocabulary[left], vocabulary[right]] = (
                rank,
                vocabulary[left + right],
            )
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        id_to_bytes = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocabulary.items()
        }
        id_to_bytes |= {i: token for token, i in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self._ascii_kinds = bytes(
            _classify_character(chr(byte)) for byte in range(128)
        ).ljust(256)
        self._wide_kinds: dict[str, int] = {}

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning the words as bytes and each text's offset into them.

        A word is a run of letters, digits or other symbols, with its leading space; or a run of
        whitespace, an English contraction or an added token. Words cover the entire text, and
        merges never cross word boundaries.
        """
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes()
        added_token_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in self._added_pattern.finditer(raw, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(added_token_spans, int)] = True

        char_classes = self._kinds(raw)
        is_whitespace = char_classes == BLANK
        is_start = np.append(run_start_mask(char_classes), True)
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        is_start[1:-1] &= ~(is_last_whitespace & (data[:-1] == _SPACE))
        is_start[align_to_utf8_boundaries(data, np.flatnonzero(is_last_whitespace))] = (
            True
        )
        is_start |= is_boundary

        contraction_spans = [
            (start, end)
            for start, end in (match.span() for match in _CONTRACTION.finditer(raw))
            if is_start[start] and not is_boundary[start + 1 : end].any()
        ]
        for start, end in contraction_spans + added_token_spans:
            is_start[start + 1 : end], is_start[end] = False, True
        starts = np.flatnonzero(is_start)
        return binary_array(data, starts), starts.searchsorted(offsets)

    def merge(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        if word in self._added:
            return [self._added[word]]
        merges = self._merges
        ids = [*map(self._byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if merges.get((ids[pos], ids[right_pos])) is merge:
                ids[pos], ids[right_pos] = merge[1], None
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                if left_merge := merges.get((ids[prev_pos[pos]], ids[pos])):
                    heapq.heappush(heap, (left_merge, prev_pos[pos]))
                if right_merge := merges.get((ids[pos], ids[next_pos[pos]])):
                    heapq.heappush(heap, (right_merge, pos))
        return [token for token in ids if token is not None]

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self.merge, words.to_pylist()), pa.list_(pa.int32()), size=len(words)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids, offsets = flatten_values(id_lists)
        empty_id = len(self._spellings) - 1
        ids = np.where((ids >= 0) & (ids < empty_id), ids, empty_id).astype(np.int32)
        data, starts = flatten_bytes(self._spellings.take(ids))
        return [
            str(data[a:b], "utf-8", "replace") for a, b in pairwise(starts[offsets])
        ]

    def _kinds(self, raw: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(raw, np.uint8)
        char_classes = np.frombuffer(raw.translate(self._ascii_kinds), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
        characters = (
            binary_array(data[non_ascii], offsets).cast(pa.string()).dictionary_encode()
        )
        distinct = characters.dictionary.to_pylist()
        self._wide_kinds |= {
            c: _classify_character(c) for c in distinct if c not in self._wide_kinds
        }
        distinct_classes = np.array([self._wide_kinds[c] for c in distinct], np.uint8)
        char_classes[non_ascii] = np.repeat(
            distinct_classes[characters.indices.to_numpy()], np.diff(offsets)
        )
        return char_classes


def _classify_character(character: str) -> int:
    """Classify a character by probing `tokenizers`, since Unicode tables differ by version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", DIGIT: "1", SIGN: "!"}
    return next(
        (
            char_class
            for char_class, s in samples.items()
            if len(split(s + character)) == 1
        ),
        BLANK,
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("Not a plain byte-level BPE tokenizer")
