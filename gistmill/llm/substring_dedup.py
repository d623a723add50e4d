"""Exact substring deduplication using a suffix array built by prefix-free parsing.

The full suffix array is never materialized. Identical windows have identical triggers, so phrases
are partitioned by trigger and each task sorts only its own windows (see `prefix_free`). Within each
sorted run of identical windows, every occurrence except the earliest is a duplicate.

1. Parse the texts and count triggers across the corpus. A phrase with a unique trigger cannot
   contain a duplicate window and is filtered out, which eliminates most text in typical corpora.
2. Shuffle the remaining phrases with their window bytes. Identical phrases are deduplicated before
   and after the shuffle, and those with a hot trigger are distributed per window to reduce skew.
3. Aggregate the duplicates into spans per document, join them back to the texts and remove them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.llm.arrays import (
    binary_array,
    iter_chunk_slices,
    flatten_bytes,
    flatten_values,
    list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from gistmill.llm.frames import (
    ROW_KEY,
    apply_arrow_udf,
    enrich_with_results,
    find,
    join_results,
)
from gistmill.llm.prefix_free import (
    ParseConfig,
    parse,
    substrings,
    trigger_hashes,
    build_window_suffix_array,
)
from gistmill.storage.workspace import materialize

# Phrases with the same trigger are sorted together unless the trigger count exceeds this threshold.
HOT_TRIGGER_COUNT = 10_000

_PARSE_BYTES = 1 << 20
_SORT_BYTES = 1 << 20
_PHRASES_PER_BATCH = 1 << 14

# Consecutive windows from `start`. `stretch` holds their bytes, or is null for known duplicates.
_PHRASE_SCHEMA = "doc_id long, variant long, start int, n_windows int, cut int, is_hot boolean, stretch binary"
_REPEAT_SCHEMA = "doc_id long, variant long, start int, n_windows int"
_REPEAT_COLUMNS = [*ROW_KEY, "start", "n_windows"]


def dedup_substrings(
    docs: DataFrame,
    config: ParseConfig = ParseConfig(),
    hot_count: int = HOT_TRIGGER_COUNT,
) -> DataFrame:
    """Add `removed_spans`, their total length `n_removed`, and the `kept_bytes` of each `text`.

    Texts are treated as UTF-8 bytes. A byte is removed if it falls in a substring of length
    `config.match_bytes` that also occurs earlier, either under a smaller `doc_id` or in the same
    text. Matches are computed on the original input and never cross document boundaries. The other
    parameters only affect performance. A span (`start`, exclusive `end`) may split a multi-byte
    character, so `kept_bytes` is binary.

    Null text is treated as empty. Rows with the same id are ordered by text hash, and rows with the
    same id and hash count as one document and get the same result. Rows with a null id are left
    unchanged and excluded from matching.
    """
    spans = find(
        docs, partial(_find_repeated_spans, config, hot_count), "repeated-spans"
    )
    schema = "removed_spans array<struct<start int, end int>>, n_removed long, kept_bytes binary"
    return enrich_with_results(
        docs,
        spans,
        lambda result: apply_arrow_udf(
            _remove_spans, schema, "text", result["borders"]
        ),
    )


def _find_repeated_spans(
    config: ParseConfig, hot_count: int, texts: DataFrame
) -> DataFrame:
    """Return `borders`, the alternating start and end offsets of repeated spans, per document."""
    texts = texts.filter(F.col("doc_id").isNotNull())
    shared_phrases = find(
        texts, partial(_find_shared_phrases, config, hot_count), "shared-phrases"
    )
    # Map-side deduplication depends on row order. Sort so that a task retried after executor loss
    # sends the same rows to the same buckets.
    marked_texts = join_results(texts, shared_phrases).sortWithinPartitions(*ROW_KEY)
    phrases = marked_texts.mapInArrow(
        partial(_extract_shared_phrases, config), _PHRASE_SCHEMA
    )

    trigger = F.substring("stretch", F.col("cut") + 1, config.trigger_bytes)
    bucket = F.xxhash64(F.when(F.col("is_hot"), F.col("stretch")).otherwise(trigger))
    bucket = F.when(F.isnull("stretch"), F.xxhash64(*ROW_KEY)).otherwise(bucket)
    bucketed = phrases.withColumn("bucket", bucket).repartition("bucket")
    repeats = bucketed.sortWithinPartitions("bucket").mapInArrow(
        partial(_find_repeats, config), _REPEAT_SCHEMA
    )

    end = F.col("start") + F.col("n_windows") + config.match_bytes - 1
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + end
    doc_spans = repeats.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(packed_span)).alias("spans")
    )
    return doc_spans.select(
        *ROW_KEY, _merge_span_boundaries(F.col("spans")).alias("borders")
    )


def _find_shared_phrases(
    config: ParseConfig, hot_count: int, texts: DataFrame
) -> DataFrame:
    """Flag the phrases in each document whose trigger is repeated (`shared`) or frequent (`hot`).

    `marks` holds both flags as bitmaps, with one entry per 64-phrase `block` that has a bit set.
    """

    def hash_triggers(chunk: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_bytes(chunk)
        phrases = parse(data, offsets, config)
        phrase_offsets = phrases.text.searchsorted(np.arange(len(offsets)))
        return [
            list_array(trigger_hashes(data, phrases.trigger, config), phrase_offsets)
        ]

    triggers = apply_arrow_udf(
        hash_triggers, "all array<long>", "text", chunk_bytes=_PARSE_BYTES
    )["all"]
    parsed = materialize(texts.select(*ROW_KEY, triggers.alias("triggers")), "parse")
    phrases = parsed.select(
        *ROW_KEY, F.posexplode("triggers").alias("number", "trigger")
    )
    counts = phrases.groupBy("trigger").count().filter(F.col("count") > 1)
    # Materialize the counts to get a plain join, in which Spark can split skewed keys.
    repeated_triggers = materialize(counts, "repeated-triggers").hint("shuffle_hash")
    bit = F.expr("shiftleft(1L, number % 64)")
    blocks = phrases.join(repeated_triggers, "trigger").withColumn(
        "block", F.shiftright("number", 6)
    )
    bitmaps = blocks.groupBy(*ROW_KEY, "block").agg(
        F.bit_or(bit).alias("shared"),
        F.bit_or(F.when(F.col("count") > hot_count, bit).otherwise(0)).alias("hot"),
    )
    entry = F.struct("block", "shared", "hot")
    return bitmaps.groupBy(*ROW_KEY).agg(F.collect_list(entry).alias("marks"))


def _extract_shared_phrases(
    config: ParseConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shared phrases, splitting hot phrases into individual windows."""
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], _PARSE_BYTES)
    ):
        data, offsets = flatten_bytes(docs["text"])
        phrases = parse(data, offsets, config)
        shared_idx, hot_idx = (
            _decode_phrase_bitmaps(phrases.text, docs["marks"], flag)
            for flag in ("shared", "hot")
        )
        for batch_start in range(0, len(shared_idx), _PHRASES_PER_BATCH):
            selected_idx = shared_idx[batch_start : batch_start + _PHRASES_PER_BATCH]
            is_hot = np.isin(selected_idx, hot_idx)
            n_rows = np.where(is_hot, phrases.n_windows[selected_idx], 1)
            phrase_idx = np.repeat(selected_idx, n_rows)
            is_hot = np.repeat(is_hot, n_rows)
            text_idx, start = phrases.text[phrase_idx], concat_ranges(
                phrases.start[selected_idx], n_rows
            )
            n_windows = np.where(is_hot, 1, phrases.n_windows[phrase_idx])
            columns = {name: docs[name].take(text_idx) for name in ROW_KEY} | {
                "start": np.int32(start - offsets[text_idx]),
                "n_windows": np.int32(n_windows),
                "cut": np.int32(phrases.trigger[phrase_idx] - start),
                "is_hot": is_hot,
                "stretch": substrings(data, start, n_windows + config.match_bytes - 1),
            }
            earliest, duplicates = _split_duplicate_phrases(pa.record_batch(columns))
            yield earliest
            runs = _merge_runs(duplicates.drop_columns("stretch"))
            yield runs.append_column("stretch", pa.nulls(len(runs), pa.binary()))


def _decode_phrase_bitmaps(
    text_idx: np.ndarray, bitmaps: pa.ListArray, flag: str
) -> np.ndarray:
    entries = bitmaps.flatten()
    doc_starts = text_idx.searchsorted(
        parent_indices(bitmaps.value_lengths().to_numpy())
    )
    entry_idx, bit_idx = np.nonzero(
        entries.field(flag).to_numpy()[:, None] >> np.arange(64) & 1
    )
    return np.sort(
        (doc_starts + 64 * entries.field("block").to_numpy())[entry_idx] + bit_idx
    )


def _merge_runs(phrases: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each run of consecutive phrases in a document into a single row."""
    positions = _corpus_sort_keys(phrases)
    n_windows = phrases["n_windows"].to_numpy()
    run_starts = np.flatnonzero(
        run_start_mask(positions - sizes_to_offsets(n_windows)[:-1])
    )
    totals = pa.array(np.add.reduceat(n_windows, run_starts), pa.int32())
    return phrases.take(run_starts).set_column(
        _REPEAT_COLUMNS.index("n_windows"), "n_windows", totals
    )


def _find_repeats(
    config: ParseConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows a few buckets at a time, buffering the last until it is complete."""
    pending = []
    for batch in batches:
        yield batch.filter(batch["stretch"].is_null()).select(_REPEAT_COLUMNS)
        candidates = batch.filter(batch["stretch"].is_valid())
        for chunk in iter_chunk_slices(candidates["stretch"], _SORT_BYTES):
            phrases, duplicates = _split_duplicate_phrases(
                pa.concat_batches([*pending, candidates[chunk]])
            )
            yield duplicates.select(_REPEAT_COLUMNS)
            last_bucket_start = pc.index(
                phrases["bucket"], phrases["bucket"][-1]
            ).as_py()
            if last_bucket_start:
                yield _find_duplicate_windows(phrases[:last_bucket_start], config)
            pending = [phrases[last_bucket_start:]]
    yield from (_find_duplicate_windows(phrases, config) for phrases in pending)


def _split_duplicate_phrases(
    phrases: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split phrases into the earliest occurrence of each `stretch` and its later duplicates."""
    codes = phrases["stretch"].dictionary_encode().indices.to_numpy()
    positions = _corpus_sort_keys(phrases)
    order = np.lexsort([positions, codes])
    earliest_idx = order[run_start_mask(codes[order])]
    return phrases.take(earliest_idx), phrases.filter(
        positions > positions[earliest_idx][codes]
    )


def _find_duplicate_windows(
    phrases: pa.RecordBatch, config: ParseConfig
) -> pa.RecordBatch:
    """Return the runs of windows that duplicate an earlier window in these phrases."""
    order, is_group_start = build_window_suffix_array(
        phrases["stretch"], phrases["cut"].to_numpy(), config
    )
    n_windows = phrases["n_windows"].to_numpy()
    positions = concat_ranges(_corpus_sort_keys(phrases), n_windows)
    min_positions = np.minimum.reduceat(
        positions[order], np.flatnonzero(is_group_start)
    )
    duplicate_idx = np.sort(
        order[positions[order] > min_positions[is_group_start.cumsum() - 1]]
    )

    run_starts = np.flatnonzero(
        run_start_mask(positions[duplicate_idx] - np.arange(len(duplicate_idx)))
    )
    row_keys = phrases.select(ROW_KEY).take(
        parent_indices(n_windows)[duplicate_idx[run_starts]]
    )
    starts = positions[duplicate_idx[run_starts]] & 0xFFFFFFFF
    sizes = np.diff(run_starts, append=len(duplicate_idx))
    return pa.record_batch(
        [*row_keys.columns, np.int32(starts), np.int32(sizes)], _REPEAT_COLUMNS
    )


def _corpus_sort_keys(phrases: pa.RecordBatch) -> np.ndarray:
    """Return keys that sort these phrases in corpus order: by document rank, then start offset."""
    doc_id, variant = (phrases[name].to_numpy() for name in ROW_KEY)
    order = np.lexsort([variant, doc_id])
    rank = np.empty(len(phrases), np.int64)
    rank[order] = run_start_mask(doc_id[order], variant[order]).cumsum()
    return rank << 32 | phrases["start"].to_numpy()


def _merge_span_boundaries(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a flat array of start and end offsets.

    Spans are packed as `start << 32 | end`. Both starts and ends must be in ascending order.
    """

    def unpack_start(span: Column) -> Column:
        return F.shiftright(span, 32)

    def unpack_end(span: Column) -> Column:
        return span.bitwiseAND(0xFFFFFFFF)

    def get_outer_boundaries(span: Column, i: Column) -> Column:
        is_first = F.coalesce(
            unpack_start(span) > unpack_end(F.get(spans, i - 1)), F.lit(True)
        )
        is_last = F.coalesce(
            unpack_start(F.get(spans, i + 1)) > unpack_end(span), F.lit(True)
        )
        return F.array(
            F.when(is_first, unpack_start(span)), F.when(is_last, unpack_end(span))
        )

    return F.array_compact(F.flatten(F.transform(spans, get_outer_boundaries))).cast(
        "array<int>"
    )


def _remove_spans(texts: pa.Array, borders: pa.ListArray) -> list:
    data, offsets = flatten_bytes(texts)
    values, span_offsets = flatten_values(borders)
    starts = values[::2]
    ends = values[1::2]
    span_offsets = span_offsets // 2
    removed_idx = concat_ranges(
        starts + np.repeat(offsets[:-1], np.diff(span_offsets)), ends - starts
    )
    removed_offsets = sizes_to_offsets(ends - starts)[span_offsets]
    spans = list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
    )
    kept_bytes = binary_array(np.delete(data, removed_idx), offsets - removed_offsets)
    return [spans, np.diff(removed_offsets), kept_bytes]
