"""Detect benchmark passages in training documents by winnowing, using only DataFrame operations.

The fingerprint of a window of words is the minimum hash of its k-grams (Schleimer, Wilkerson and
Aiken, SIGMOD 2003). Adjacent windows usually share a fingerprint, so a document has few of them.
Identical windows have identical fingerprints, so joining documents to benchmark items on the
fingerprint has no false negatives. Each match (a seed) is then expanded into its candidate windows,
which are verified by exact comparison.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.expressions import let
from gistmill.llm.expressions import ascii_lower, ngram_hashes, sliding_reduce
from gistmill.llm.frames import (
    ROW_KEY,
    enrich_with_results,
    find,
    join_results,
    exclude_by_row_key,
)
from gistmill.operators.joins import lookup_join
from gistmill.storage.workspace import materialize

# Words are delimited by non-alphanumeric ASCII characters. These are listed individually because
# Java's regex engine uses a lookup table for single characters but tests each range separately.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"

WINDOW_WORDS = 13
GRAM_WORDS = 6
MIN_HIT_RATIO = 0.05


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    min_hit_ratio: float = MIN_HIT_RATIO,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter.
    ASCII case and punctuation are ignored. A document word counts as a hit if it falls within an
    occurrence of a window. `gram_words` affects only performance. The new columns are:

    - `n_words`, `n_hit`;
    - `hit_spans`: runs of consecutive hits, as zero-based word offsets `start` and exclusive `end`;
    - `item_ids`: the sorted, distinct ids of the matched items;
    - `contaminated`: whether there are hits and they make up at least `min_hit_ratio` of the words.

    Null text has no words, so it never matches on either side. Each document row is evaluated on
    its own text, even if its id is null or duplicated. An item with a null id still matches but is
    omitted from `item_ids`.
    """
    hits_df = _find_hits(docs, benchmark, window_words, gram_words)

    def build_report(result: Column) -> Column:
        return F.struct(
            _word_count().alias("n_words"),
            F.coalesce(result["n_hit"], F.lit(0)).alias("n_hit"),
            F.coalesce(result["hit_spans"], F.array()).alias("hit_spans"),
            F.coalesce(result["item_ids"], F.array()).alias("item_ids"),
            F.coalesce(result["hit_share"] >= min_hit_ratio, F.lit(False)).alias(
                "contaminated"
            ),
        )

    return enrich_with_results(docs, hits_df, build_report)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    min_hit_ratio: float = MIN_HIT_RATIO,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, without adding columns."""
    hits_df = _find_hits(docs, benchmark, window_words, gram_words)
    return exclude_by_row_key(docs, hits_df.filter(F.col("hit_share") >= min_hit_ratio))


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return a work table with one row for each document that has a hit."""
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and grams need at least one word")

    def compute_hits(texts_df: DataFrame) -> DataFrame:
        windows_df = materialize(
            _build_benchmark_windows(benchmark, window_words, gram_words),
            "item-windows",
        )
        seeds_df = materialize(_find_seeds(texts_df, windows_df, gram_words), "seeds")
        items_df = windows_df.select("window", "item_id").distinct()
        return _aggregate_hits(
            lookup_join(_extend_seeds(texts_df, seeds_df), items_df, "window", "doc_id")
        )

    return find(docs, compute_hits, "benchmark-hits")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return every `window` of each item, with its `length` and the `fingerprint` of its prefix.

    `reach` is the prefix length in words: the full window, or a power of two for short items.
    Documents are winnowed once per distinct `reach`, so only a few passes are needed however much
    the item lengths vary.
    """
    items_df = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    starts_df = items_df.withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    )
    windows_df = starts_df.select(
        "item_id", F.slice("words", "start", window_words).alias("words")
    )

    def fingerprint_prefix(reach: int) -> Column:
        fingerprint = _window_fingerprints(F.col("words"), reach, gram_words)[0]
        fields = F.struct(F.lit(reach).alias("reach"), fingerprint.alias("fingerprint"))
        return F.when(F.size("words") >= reach, fields)

    prefix_lengths = [
        2**power for power in reversed(range((window_words - 1).bit_length()))
    ]
    return windows_df.select(
        "item_id",
        F.concat_ws(" ", "words").alias("window"),
        F.size("words").alias("length"),
        F.inline(
            F.array(
                F.coalesce(*map(fingerprint_prefix, [window_words, *prefix_lengths]))
            )
        ),
    )


def _find_seeds(
    texts_df: DataFrame, windows_df: DataFrame, gram_words: int
) -> DataFrame:
    """Find each document's runs of window starts whose fingerprint matches a benchmark item."""
    prefix_lengths = [
        row["reach"] for row in windows_df.select("reach").distinct().collect()
    ]

    def winnow(words: Column) -> Column:
        runs = (
            let(
                _window_fingerprints(words, reach, gram_words),
                partial(_run_length_encode, reach),
            )
            for reach in prefix_lengths or [1]
        )
        return F.concat(*runs)

    lookup_df = windows_df.groupBy(F.xxhash64("reach", "fingerprint").alias("key")).agg(
        F.sort_array(F.collect_set("length")).alias("lengths")
    )
    runs_df = texts_df.select(*ROW_KEY, F.inline(let(_words(), winnow)))
    matched_df = lookup_join(runs_df, lookup_df, "key", "doc_id")
    seed = F.struct("first", "last", "lengths")
    return matched_df.groupBy(*ROW_KEY).agg(F.collect_set(seed).alias("seeds"))


def _window_fingerprints(words: Column, reach: int, gram_words: int) -> Column:
    """Return the minimum k-gram hash in each sliding window of `reach` words."""
    k = min(gram_words, reach)
    return sliding_reduce(ngram_hashes(words, k), reach - k + 1, F.least)


def _run_length_encode(reach: int, fingerprints: Column) -> Column:
    """Return one entry for each run of consecutive windows with the same fingerprint."""

    def build_run(run_starts: Column, first: Column, i: Column) -> Column:
        last = F.coalesce(F.get(run_starts, i + 1), F.size(fingerprints)) - 1
        key = F.xxhash64(F.lit(reach), fingerprints[first])
        return F.struct(key.alias("key"), first.alias("first"), last.alias("last"))

    def mark_run_start(value: Column, i: Column) -> Column:
        return F.when(~value.eqNullSafe(F.get(fingerprints, i - 1)), i)

    boundaries = F.array_compact(F.transform(fingerprints, mark_run_start))
    return let(
        boundaries,
        lambda run_starts: F.transform(run_starts, partial(build_run, run_starts)),
    )


def _extend_seeds(texts_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Expand each document's seeds into one row per candidate `window`."""

    def build_window(words: Column, start: Column, length: Column) -> Column:
        positions = F.sequence(start, F.least(start + length, F.size(words)) - 1)
        return F.struct(
            F.concat_ws(" ", F.transform(positions, lambda i: words[i])).alias(
                "window"
            ),
            positions.alias("places"),
            F.size(words).alias("n_words"),
        )

    def extend_seed(words: Column, seed: Column) -> Column:
        def build_windows_at(start: Column) -> Column:
            return F.transform(seed["lengths"], partial(build_window, words, start))

        return F.flatten(
            F.transform(F.sequence(seed["first"], seed["last"]), build_windows_at)
        )

    def extend_all(words: Column) -> Column:
        return F.flatten(F.transform("seeds", partial(extend_seed, words)))

    return join_results(texts_df, seeds_df).select(
        *ROW_KEY, F.inline(let(_words(), extend_all))
    )


def _aggregate_hits(matches_df: DataFrame) -> DataFrame:
    doc_hits_df = matches_df.groupBy(*ROW_KEY, "n_words").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("places")))).alias(
            "places"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    positions = F.col("places")

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return doc_hits_df.select(
        *ROW_KEY,
        F.size(positions).cast("bigint").alias("n_hit"),
        (F.size(positions) / F.col("n_words")).alias("hit_share"),
        F.zip_with(find_boundaries(-1), find_boundaries(1), build_span).alias(
            "hit_spans"
        ),
        "item_ids",
    )


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD), 0
    )


def _word_count() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
