"""A sentence boundary model trained on abstracts with editor-annotated sentences.

A *candidate* is a word that ends in a period, an exclamation mark or a question mark. Its
*context* is that punctuation, what follows the word and whether the word starts a title. The model
estimates the boundary probability per context, then uses it as the prior for a smoothed per-word
estimate. Training is one aggregation, and only words that override their context's prediction are
stored, so the model stays small regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.expressions import let
from gistmill.functions.markers import (
    CLOSE_SECTION,
    CLOSE_SENTENCE,
    CLOSE_TITLE,
    MARKER_NAME,
    OPEN_SECTION,
    OPEN_SENTENCE,
    OPEN_TITLE,
)
from gistmill.functions.sentences import CLOSING_PUNCTUATION, ends_sentence
from gistmill.functions.text import collapse_spaces
from gistmill.functions.tokenizer import tokenize_sentence_lines
from gistmill.operators.joins import lookup_join
from gistmill.operators.word_tables import with_lookup_map
from gistmill.settings import SENTENCE_MODEL_TABLE
from gistmill.storage.location import Address, resolve_location
from gistmill.storage.publishing import publishing

# Pseudo-count given to the context prior when smoothing each word's estimate.
PRIOR_WEIGHT = 0.9

_MODEL_SCHEMA = "context string, stem string, is_end boolean"
_FINAL_MARK = rf"(\.\.\.|[.!?]){CLOSING_PUNCTUATION}"
_SENTENCE_BOUNDARY = f" {CLOSE_SENTENCE} {OPEN_SENTENCE}"


def extract_boundary_candidates(
    articles: DataFrame, text: str, *key_cols: str
) -> DataFrame:
    """Return one row per candidate, with `key_cols`, `word_idx`, `word`, `is_end` and features.

    Markers in `text` are treated as whitespace. The label `is_end` is true if `</s>` comes next.
    The features `stem` and `context` ignore sentence markers, so they match on unlabeled text.
    """
    n_spans = F.size("units")
    span_windows = F.arrays_zip(
        F.col("units").alias("before"),
        F.slice("units", 2, n_spans).alias("unit"),
        F.slice("units", 3, n_spans).alias("after"),
    )
    prev_span, span, next_span = (
        F.col(f"around.{name}") for name in ("before", "unit", "after")
    )
    word = _extract_word(span)
    return (
        articles.select(*key_cols, _split_word_spans(F.col(text)).alias("units"))
        .select(*key_cols, F.posexplode(span_windows).alias("word_idx", "around"))
        .filter(_is_candidate(word))
        .select(
            *key_cols,
            "word_idx",
            word.alias("word"),
            span.rlike(rf"\A[^ \t]*+[ \t]{CLOSE_SENTENCE}").alias("is_end"),
            _stem(word).alias("stem"),
            _context_key(word, prev_span, span, next_span).alias("context"),
        )
    )


@dataclass(frozen=True)
class SentenceModel:
    """A sentence boundary classifier backed by a lookup table.

    `decisions` has one default row per context (null `stem`) and one row per word-level override.
    """

    decisions: DataFrame

    @classmethod
    def fit(cls, candidates: DataFrame) -> SentenceModel:
        """Fit the model on the output of `extract_boundary_candidates`."""
        stem_counts = candidates.groupBy("context", "stem").agg(
            F.count("*").alias("n"), F.count_if("is_end").alias("n_ends")
        )
        priors = stem_counts.groupBy("context").agg(
            (F.sum("n_ends") / F.sum("n")).alias("prior")
        )
        default_is_end = F.col("prior") >= 0.5
        posterior = (F.col("n_ends") + PRIOR_WEIGHT * F.col("prior")) / (
            F.col("n") + PRIOR_WEIGHT
        )
        overrides = (
            stem_counts.join(F.broadcast(priors), "context")
            .filter((posterior >= 0.5) != default_is_end)
            .select("context", "stem", (~default_is_end).alias("is_end"))
        )
        defaults = priors.select("context", default_is_end.alias("is_end"))
        return cls(overrides.unionByName(defaults, allowMissingColumns=True))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: Address) -> SentenceModel:
        """Load a model written to `model_dir` by `save`."""
        table_path = resolve_location(model_dir) / SENTENCE_MODEL_TABLE
        return cls(spark.read.schema(_MODEL_SCHEMA).parquet(table_path.literal_uri))

    def save(self, model_dir: Address) -> None:
        """Save the model to `model_dir`, overwriting any existing model."""
        with publishing(model_dir) as staging_dir:
            self.decisions.write.parquet((staging_dir / SENTENCE_MODEL_TABLE).uri)

    def predict(self, candidates: DataFrame) -> DataFrame:
        """Replace the features with `predicted_end`, using `ends_sentence` for unseen contexts."""
        is_default = F.col("stem").isNull()
        is_end = F.col("is_end")
        join_key = F.concat_ws(" ", "context", "stem").alias("case")
        defaults = self.decisions.filter(is_default).select(
            "context", is_end.alias("usual")
        )
        overrides = self.decisions.filter(~is_default).select(
            join_key, is_end.alias("special")
        )
        key_cols = [
            name for name in candidates.columns if name not in ("stem", "context")
        ]
        keyed_df = candidates.join(F.broadcast(defaults), "context", "left").select(
            *key_cols, "usual", join_key, F.xxhash64(*key_cols).alias("row_hash")
        )
        joined_df = lookup_join(
            keyed_df, overrides, "case", spread_by="row_hash", how="left"
        )
        prediction = F.coalesce("special", "usual", ends_sentence(F.col("word")))
        return joined_df.select(*key_cols, prediction.alias("predicted_end"))

    def process_articles(
        self, articles: DataFrame, keep_sentences: bool = True
    ) -> DataFrame:
        """Tokenize marked articles, using this model to predict which periods end a sentence.

        Adds `processed_abstract` and `processed_full_text`, which differ from the rule-based output
        only at periods. If `keep_sentences` is false, the abstract's sentence markers are also
        regenerated. A small model is applied within each row, so the texts are not shuffled.
        """
        texts = {name: F.col(name) for name in ("abstract", "full_text")}
        if not keep_sentences:
            texts["abstract"] = F.replace(
                "abstract", F.lit(_SENTENCE_BOUNDARY), F.lit(" ")
            )
        lookup_keys = F.flatten(
            F.array_compact(F.array(*map(_decision_keys, texts.values())))
        )
        lookup_df = self.decisions.select(F.concat_ws(" ", "context", "stem"), "is_end")

        lines = {
            name: _insert_sentence_breaks(text, F.col("decisions"))
            for name, text in texts.items()
        }
        if not keep_sentences:
            boundary_pattern = f"(?<=\n) (?!{CLOSE_SENTENCE})"
            lines["abstract"] = F.regexp_replace(
                lines["abstract"], boundary_pattern, _SENTENCE_BOUNDARY
            )
        processed_cols = {
            f"processed_{n}": tokenize_sentence_lines(text) for n, text in lines.items()
        }
        enriched_df = with_lookup_map(articles, "decisions", lookup_keys, lookup_df)
        return enriched_df.withColumns(processed_cols).drop("decisions")


def _split_word_spans(text: Column) -> Column:
    """Split text into spans, each a word with its trailing spaces and markers.

    The first span holds everything before the first word. A tab is inserted wherever a marker has
    no adjacent space, so the spans can be rejoined with their original spacing.
    """
    normalized = F.concat(F.lit(" "), collapse_spaces(text))
    padded = F.regexp_replace(normalized, f"<{MARKER_NAME}>", "\t$0\t")
    for search, replacement in (("\t\t", "\t"), ("\t ", " "), (" \t", " ")):
        padded = F.replace(padded, F.lit(search), F.lit(replacement))
    return F.split(
        F.regexp_replace(padded, rf"[ \t](?!<{MARKER_NAME}>|\z)", "$0\n"), "\n"
    )


def _extract_word(span: Column) -> Column:
    return F.substring_index(F.substring_index(span, " ", 1), "\t", 1)


def _is_candidate(word: Column) -> Column:
    return word.rlike(rf"[.!?]{CLOSING_PUNCTUATION}\z")


def _map_candidates(spans: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Map each candidate span to `func(word, context)` and every other span to null."""

    def map_span(span: Column, index: Column) -> Column:
        word = _extract_word(span)
        prev_span = F.get(spans, index - 1)
        next_span = F.get(spans, index + 1)
        context = _context_key(word, prev_span, span, next_span)
        return F.when(_is_candidate(word), let(context, partial(func, word)))

    return F.transform(spans, map_span)


def _decision_keys(text: Column) -> Column:
    """Return all decision keys that `_insert_sentence_breaks` may look up."""

    def build_keys(word: Column, context: Column) -> Column:
        return F.array(context, F.concat_ws(" ", context, _stem(word)))

    return F.flatten(
        F.array_compact(
            let(
                _split_word_spans(text),
                lambda spans: _map_candidates(spans, build_keys),
            )
        )
    )


def _insert_sentence_breaks(text: Column, decisions: Column) -> Column:
    """Insert a newline after each word that ends a sentence."""

    def predict_end(word: Column, context: Column) -> Column:
        override = decisions[F.concat_ws(" ", context, _stem(word))]
        return F.coalesce(override, decisions[context], ends_sentence(word))

    def insert_break(span: Column, is_end: Column) -> Column:
        return F.when(is_end, F.regexp_replace(span, r"\A[^ \t]*", "$0\n")).otherwise(
            span
        )

    segments = let(
        _split_word_spans(text),
        lambda spans: F.zip_with(
            spans, _map_candidates(spans, predict_end), insert_break
        ),
    )
    return F.replace(F.array_join(segments, ""), F.lit("\t"))


def _stem(word: Column) -> Column:
    """Lowercase the word, strip surrounding punctuation and replace each digit run with `0`."""
    stripped = F.regexp_replace(word, rf"\A[^\p{{L}}\p{{N}}]++|{_FINAL_MARK}\z", "")
    return F.regexp_replace(F.lower(stripped), "[0-9]+", "0")


def _context_key(
    word: Column, prev_span: Column, span: Column, next_span: Column
) -> Column:
    """Build a candidate's context key.

    Its cardinality is at most 72 (4 punctuation marks x 9 next-token types x 2 positions), so
    per-context tables are small enough to broadcast.
    """

    def next_starts_with(unicode_category: str) -> Column:
        return next_span.rlike(rf"\A[^\p{{L}}\p{{N}} \t]*+\p{{{unicode_category}}}")

    next_token_type = (
        F.when(span.contains(CLOSE_SECTION), "section-end")
        .when(span.contains(CLOSE_TITLE), "title-end")
        .when(span.contains(OPEN_TITLE), "title")
        .when(span.contains(OPEN_SECTION), "section")
        .when(next_span.isNull(), "nothing")
        .when(next_starts_with("Lu"), "capital")
        .when(next_span.rlike(r"\A[a-z]"), "small")
        .when(next_starts_with("N"), "number")
        .otherwise("other")
    )
    position = F.when(prev_span.contains(OPEN_TITLE), "title-start").otherwise("inside")
    return F.concat_ws(
        " ", F.regexp_extract(word, rf"{_FINAL_MARK}\z", 1), next_token_type, position
    )
