"""Encode texts with the `tokenizers` library, caching the token ids of each distinct word."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gistmill.llm.arrays import (
    WordCache,
    binary_array,
    flatten_bytes,
    flatten_values,
    list_array,
    sizes_to_offsets,
    split_words,
)

# Normalizers that need no context across whitespace, and pre-tokenizers that drop whitespace and
# split letters from punctuation.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]

_WORDS_PER_CALL = 1000


def read_tokenizer_json(path: str | os.PathLike) -> str:
    """Read a tokenizer's JSON definition with truncation and padding disabled."""
    spec = json.loads(Path(path).read_text("utf-8"))
    return json.dumps(spec | {"truncation": None, "padding": None})


class WordEncoder:
    """Encodes texts to the same ids as `tokenizers`, without adding special tokens.

    If the tokenizer is known to encode whitespace-separated words independently, a text's ids are
    concatenated from cached per-word ids. Otherwise, each text is encoded in full.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._cache = (
            WordCache(self._encode_words)
            if _supports_word_level_encoding(spec)
            else None
        )
        self._ignores_case = {"type": "Lowercase"} in _get_stage_steps(
            spec["normalizer"], "normalizers"
        )
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty."""
        if self._cache is None:
            strings = texts.fill_null("").to_pylist()
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings
            ]
            return flatten_values(pa.array(ids, pa.list_(pa.int32())))
        words, offsets = self._plain_words(texts)
        ids, word_offsets = flatten_values(self._cache(words))
        return ids, word_offsets[offsets]

    def _plain_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, normalizing two common variants to reduce cache misses.

        A trailing period or comma becomes a separate word, and an initial capital is lowercased if
        the tokenizer ignores case. Both rules apply only around ASCII letters.
        """
        words, offsets = split_words(texts)
        data, byte_offsets = flatten_bytes(words)
        candidates = np.flatnonzero(np.diff(byte_offsets) > 1)
        first = byte_offsets[candidates]
        last = byte_offsets[candidates + 1] - 1
        if self._ignores_case:
            data = data.copy()
            data[first[_is_letter(data[first]) & _is_letter(data[first + 1])]] |= 0x20
        split_mask = ((data[last] == ord(".")) | (data[last] == ord(","))) & _is_letter(
            data[last - 1]
        )
        byte_offsets = np.insert(
            byte_offsets, candidates[split_mask] + 1, last[split_mask]
        )
        offsets = offsets + candidates[split_mask].searchsorted(offsets)
        return binary_array(data, byte_offsets).view(pa.string()), offsets

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, sizes = [], np.zeros(len(words), int)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(sizes, start + np.array(encoded.word_ids, int), 1)
        return list_array(
            np.array(ids, np.min_scalar_type(self.largest_id)), sizes_to_offsets(sizes)
        )


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def _supports_word_level_encoding(spec: dict) -> bool:
    normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
    pre_tokenizers = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and any(step in _WORD_SPLITTERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            re.fullmatch(r"<\S*>|\[\S*]", token["content"])
            for token in spec["added_tokens"]
        )
        and not spec["model"].get("dropout")
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
