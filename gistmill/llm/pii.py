"""Detect PII with regular expressions and a skip-chain conditional random field (CRF).

Regexes detect PII with a fixed format. The CRF (Sutton and McCallum, 2004) detects PII that depends
on context: names, street addresses, phone numbers without a country code, and secrets. Besides the
linear chain of adjacent tokens, it has a skip edge from each mention of a token to the next,
regardless of distance, case and punctuation. Loopy belief propagation lets `Dr. Okafor` in the
first line label a bare `Okafor's` in the last. Evidence decays with every hop along a chain, so a
mention labelled confidently from local context also has a direct skip edge to each of its repeats.

Every token is a node of the CRF, regardless of case or script.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.llm.arrays import parent_indices, run_start_mask, split_words
from gistmill.llm.crf import Graph, RandomField
from gistmill.llm.frames import apply_arrow_udf, extend
from gistmill.llm.pii_examples import Example, Span, generate_synthetic_example
from gistmill.llm.pii_patterns import find_pattern_spans

SAMPLE_DOCS = 1000
EXAMPLE_CHARS = 400
CLEAR_PROBABILITY = 0.95

# Feature templates: each token attribute is read at these offsets from the current token.
TEMPLATES = {
    "word": (-3, -2, -1, 0, 1, 2),
    "shape": (-2, -1, 0, 1, 2),
    "size": (0, 1),
}

# The last feature is a style bigram (previous and current token), since a name's tokens share a
# style. A style is a bitmask of which of these patterns match the word shape.
_STYLE_PATTERNS = ("A", "a", "x", "0", "[^Aax0]$")
_N_STYLES = 2 ** len(_STYLE_PATTERNS)

_SHAPE_SIGNS = {
    r"\pM": "",
    r"\p{Ll}+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"[\p{Lo}\p{Lm}]+": "x",
    r"\pN+": "0",
}
# This range covers the common alphabets. The shape regexes handle lowercase letters outside it.
_ALPHABETS = pa.scalar("".join(map(chr, range(0x2000))))
_SMALL_LETTERS = pc.replace_substring_regex(_ALPHABETS, r"\P{Ll}+", "").as_py()
_TOKEN = re.compile(r"[^\x20\x09-\x0D=]+")
_MIN_ATTRIBUTE_COUNT = 3
_CERTAINTY = 100
_SPANS_SCHEMA = "spans array<struct<kind string, start int, end int>>"


@dataclass(frozen=True)
class PiiModel:
    """A PII tagger: its `kinds` (labels from 1), vocabulary of token `attributes` and CRF `field`.

    `local` is a model without edges that scores each mention from its context window alone.
    """

    kinds: Sequence[str]
    attributes: pa.Array
    field: RandomField
    local: RandomField

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> PiiModel:
        """Train on texts annotated with `(kind, start, end)` spans."""
        kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
        tokens = _Tokens(pa.array([text for text, _ in examples], pa.string()))
        attributes = tokens.common_attributes()
        labels = np.array(
            [label for example in examples for label in _token_labels(*example, kinds)],
            int,
        )
        n_features = (
            sum(map(len, TEMPLATES.values())) * (len(attributes) + 2) + _N_STYLES**2
        )
        graph = tokens.graph(attributes)
        shape = (len(kinds) + 1, n_features)
        field = RandomField.fit(graph, labels, shape)
        confident_labels = _keep_most_confident_labels(
            field, graph, labels, tokens.chains
        )
        local = RandomField.fit(Graph(graph.features, []), confident_labels, shape)
        return cls(kinds, attributes, field, local)

    @classmethod
    def bootstrap(cls, docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> PiiModel:
        """Train without annotations, on synthetic mentions in passages of `sample_docs` texts."""
        passages = docs.select(
            F.substring("text", 1, EXAMPLE_CHARS).alias("passage")
        ).dropna()
        sample = (
            passages.orderBy(F.xxhash64("passage"), "passage")
            .limit(sample_docs)
            .collect()
        )
        texts = list(dict.fromkeys(row["passage"] for row in sample)) or [""]
        return cls.fit(
            [
                generate_synthetic_example(texts[i % len(texts)], i)
                for i in range(sample_docs)
            ]
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's regex spans, followed by the CRF spans that do not overlap them."""
        tokens = _Tokens(texts)
        graph = tokens.graph(self.attributes)
        labels = self.field.marginals(graph, self._scores(graph, tokens.chains)).argmax(
            axis=0
        )
        labels_by_text = np.split(labels, tokens.offsets[1:-1])
        return list(
            map(self._text_spans, texts.fill_null("").to_pylist(), labels_by_text)
        )

    def _scores(self, graph: Graph, chains: np.ndarray) -> np.ndarray:
        """Return each token's unary CRF scores plus the evidence from its skip chain."""
        # Both models use the same features, so their weights are looked up together.
        weights = np.vstack([self.field.node_weights, self.local.node_weights])
        scores, local_scores = np.split(
            replace(self.field, node_weights=weights).scores(graph), 2
        )
        local_probs = self.local.marginals(Graph(graph.features, []), local_scores)
        # Messages are accumulated with `ufunc.at`, so reuse the dtype object of the edge weights.
        totals = np.empty(scores.shape, self.field.edge_weights.dtype)
        return np.add(scores, self._evidence(local_probs, chains), out=totals)

    def _evidence(self, local_probs: np.ndarray, chains: np.ndarray) -> np.ndarray:
        """Score each token using the highest `local` probabilities in its skip chain."""
        # `ufunc.at` is fast only if both operands share a dtype object; unpickling makes a new one.
        max_probs = np.zeros(
            (len(self.kinds), chains.max(initial=-1) + 1), local_probs.dtype
        )
        for row, kind_probs in zip(max_probs, local_probs[1:]):
            np.maximum.at(row, chains, kind_probs)
        skip_weights = self.field.edge_weights[1]
        chain_scores = (
            (skip_weights + skip_weights.T)[:, 1:] / 2 @ (max_probs > CLEAR_PROBABILITY)
        )
        # Penalize low-confidence chains so that repeated weak evidence cannot produce a label.
        chain_scores[1:] += np.log(np.minimum(2 * max_probs, 1))
        evidence = chain_scores.take(chains, axis=1)
        # Boost high-confidence mentions so that many uninformative repeats cannot override them.
        evidence[1:][local_probs[1:] > CLEAR_PROBABILITY] += _CERTAINTY
        return evidence

    def _text_spans(self, text: str, labels: np.ndarray) -> list[Span]:
        pattern_spans = list(find_pattern_spans(text))
        crf_spans = []
        if labels.any():
            is_matched = np.zeros(len(text), bool)
            for _, start, end in pattern_spans:
                is_matched[start:end] = True
            token_spans = np.array([token.span() for token in _TOKEN.finditer(text)])
            labels = labels * ~np.logical_or.reduceat(is_matched, token_spans[:, 0])
            run_starts = np.flatnonzero(run_start_mask(labels))
            for first, last in zip(run_starts, [*run_starts[1:] - 1, -1]):
                if labels[first]:
                    start, end = _trim_span(
                        text, token_spans[first, 0], token_spans[last, 1]
                    )
                    if start < end:
                        crf_spans.append(
                            (self.kinds[labels[first] - 1], int(start), int(end))
                        )
        return pattern_spans + sorted(crf_spans)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `spans`: the `kind`, `start` and exclusive `end`, in characters, of all detected PII.

    Spans are ordered by kind (`PATTERN_KINDS` first, then the model's) and then by start offset.
    Null text has no spans. Each row is processed independently, regardless of its id.
    """
    return extend(
        docs, apply_arrow_udf(lambda texts: [model.spans(texts)], _SPANS_SCHEMA, "text")
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Like `find_pii`, but also add `redacted`: the text with each span replaced by `[KIND]`."""

    def redact(texts: pa.Array) -> list:
        spans = model.spans(texts)
        return [spans, list(map(_redact_text, texts.to_pylist(), spans))]

    return extend(
        docs, apply_arrow_udf(redact, f"{_SPANS_SCHEMA}, redacted string", "text")
    )


class _Tokens:
    """A batch of texts, tokenized on ASCII whitespace and equals signs."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.offsets = split_words(pc.replace_substring(texts, "=", " "))
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self._distinct = encoded.dictionary
        self._text = parent_indices(np.diff(self.offsets))

        shapes = _shapes(self._distinct)
        self._styles = _styles(shapes)[self.codes]
        n_chars, n_runs = (
            _log_bucket_counts(pc.utf8_length(v)) for v in (self._distinct, shapes)
        )
        self.attributes = [
            pc.utf8_lower(self._distinct),
            pc.utf8_slice_codeunits(shapes, 0, 6),
            pa.array(100 * n_chars + n_runs).cast(pa.string()),
        ]

        chain_keys = self._text << 32 | self._spellings()
        order = np.argsort(chain_keys, kind="stable")
        is_first = run_start_mask(chain_keys[order])
        repeats = np.flatnonzero(~is_first)
        self._skips = order[repeats - 1], order[repeats]
        self.chains = np.empty_like(order)
        self.chains[order] = np.cumsum(is_first) - 1

    def common_attributes(self) -> pa.Array:
        """Return attributes seen in several texts, to avoid memorizing a name repeated in one."""
        values = pa.concat_arrays(
            [values.take(self.codes) for values in self.attributes]
        )
        occurrences = pa.table(
            {"value": values, "text": np.tile(self._text, len(self.attributes))}
        )
        doc_freqs = occurrences.group_by("value", use_threads=False).aggregate(
            [("text", "count_distinct")]
        )
        common = doc_freqs.filter(
            pc.field("text_count_distinct") >= _MIN_ATTRIBUTE_COUNT
        )
        return common["value"].combine_chunks()

    def graph(self, vocabulary: pa.Array) -> Graph:
        unknown_id = len(vocabulary)
        pad_id = len(vocabulary) + 1
        # Pad each text on both sides so that no feature window crosses into another text.
        padding = max(
            abs(distance) for distances in TEMPLATES.values() for distance in distances
        )
        positions = np.arange(len(self.codes)) + padding * (self._text + 1)
        padded_ids = np.full(len(positions) + padding * len(self.offsets), pad_id)
        features = np.empty(
            (sum(map(len, TEMPLATES.values())) + 1, len(positions)), int
        )
        window_starts, slot = positions - padding, 0
        for values, distances in zip(self.attributes, TEMPLATES.values()):
            padded_ids[positions] = (
                pc.index_in(values, vocabulary)
                .fill_null(unknown_id)
                .to_numpy()[self.codes]
            )
            for distance in distances:
                neighbours = padded_ids[padding + distance :]
                np.add(
                    neighbours[window_starts], slot * (pad_id + 1), out=features[slot]
                )
                slot += 1

        edge_starts = np.flatnonzero(np.diff(self._text) == 0)
        style_bigrams = np.add(self._styles, slot * (pad_id + 1), out=features[slot])
        style_bigrams[edge_starts + 1] += _N_STYLES * self._styles[edge_starts]
        return Graph(features.T, [(edge_starts, edge_starts + 1), self._skips])

    def _spellings(self) -> np.ndarray:
        """Return an id for each token, ignoring case, punctuation and any possessive suffix."""
        normalized = pc.replace_substring_regex(
            self.attributes[0], r"['’]s\b|[^\pL\pM\pN]", ""
        )
        spellings = pc.if_else(pc.equal(normalized, ""), self._distinct, normalized)
        return spellings.dictionary_encode().indices.to_numpy()[self.codes]


def _shapes(words: pa.Array) -> pa.Array:
    """Compute word shapes, running the expensive `_SHAPE_SIGNS` regexes only once per outline."""
    encoded = _outlines(words).dictionary_encode()
    shapes = encoded.dictionary
    for pattern, symbol in _SHAPE_SIGNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    return shapes.take(encoded.indices)


def _outlines(words: pa.Array) -> pa.Array:
    """Collapse the lowercase run after each initial to `a`: `Oa,` has the shape of `Okafor,`."""
    initials = pc.utf8_slice_codeunits(words, 0, 1)
    tails = pc.utf8_replace_slice(words, 0, 1, "")
    suffixes = pc.utf8_ltrim(tails, _SMALL_LETTERS)
    placeholders = pc.if_else(pc.equal(suffixes, tails), "", "a").cast(words.type)
    return pc.binary_join_element_wise(initials, suffixes, placeholders)


def _styles(shapes: pa.Array) -> np.ndarray:
    encoded = shapes.dictionary_encode()
    matches = (
        pc.match_substring_regex(encoded.dictionary, pattern)
        for pattern in _STYLE_PATTERNS
    )
    styles = sum(
        2**bit * match.to_numpy(zero_copy_only=False)
        for bit, match in enumerate(matches)
    )
    return styles[encoded.indices.to_numpy()]


def _log_bucket_counts(counts: pa.Array) -> np.ndarray:
    return (2 * np.log2(np.clip(counts.to_numpy(), 1, 32))).astype(int)


def _token_labels(text: str, spans: Sequence[Span], kinds: list[str]) -> Iterator[int]:
    for token_start, token_end in map(re.Match.span, _TOKEN.finditer(text)):
        overlapping_kinds = (
            kind
            for kind, start, end in spans
            if start < token_end and token_start < end
        )
        yield next((kinds.index(kind) + 1 for kind in overlapping_kinds), 0)


def _keep_most_confident_labels(
    field: RandomField, graph: Graph, labels: np.ndarray, chains: np.ndarray
) -> np.ndarray:
    """Keep each label only on the mention in its skip chain with the strongest local evidence."""
    linear_probs = field.marginals(Graph(graph.features, graph.edges[:1]))
    order = np.lexsort(
        (linear_probs[0] / linear_probs[labels, np.arange(len(labels))], labels, chains)
    )
    best_indices = order[run_start_mask(chains[order], labels[order])]
    confident_labels = np.zeros_like(labels)
    confident_labels[best_indices] = labels[best_indices]
    return confident_labels


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim punctuation around a span, keeping an opening parenthesis that is closed inside it."""
    trimmed = text[start:end].rstrip(string.punctuation)
    leading_chars = (
        string.punctuation.replace("(", "") if ")" in trimmed else string.punctuation
    )
    return start + len(trimmed) - len(trimmed.lstrip(leading_chars)), start + len(
        trimmed
    )


def _redact_text(text: str | None, spans: Sequence[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join([*parts, text[cursor:]])
