"""Deduplicate lines across documents, shuffling only hashes and bitmaps.

Line hashes are range-partitioned and sorted by hash, document and line number. Each partition is
scanned once, and the first document for each hash keeps the line. Partitioning on the full sort key
avoids skew: a line found in a third of all documents is spread over a third of the tasks. The
result is a compressed bitmap per document, which is applied without shuffling the text.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.llm.arrays import (
    iter_chunk_slices,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from gistmill.llm.frames import ROW_KEY, apply_arrow_udf, enrich_with_results, find
from gistmill.storage.workspace import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_HASH = ("hash_high", "hash_low")
_LINE_SCHEMA = "hash_high long, hash_low long, doc_id long, variant long, line int"
_RAW_DEFLATE = -15


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    See `build_keep_bitmaps` for the deduplication rules. Remaining lines are rejoined with
    newlines. Null or empty text counts as one empty line and is returned unchanged. Every row is
    preserved, even if all its lines are dropped.
    """
    return enrich_with_results(
        docs, build_keep_bitmaps(docs, min_chars, min_documents), _filtered_text_column
    )


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Like `dedup_lines`, but only `text` changes and no column is added."""
    bitmaps = build_keep_bitmaps(docs, min_chars, min_documents)
    return enrich_with_results(
        docs,
        bitmaps,
        lambda result: F.struct(_filtered_text_column(result)["text"].alias("text")),
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return a work table with the `ROW_KEY` and `keep_bitmap` of each document with lines to drop.

    The deduplication key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If
    a key has at least `min_chars` characters and occurs in at least `min_documents` documents, only
    the document with the largest id keeps it, including any repeats. Rows that share an id count as
    one document. Rows with a null id are not counted and keep all their lines.
    """
    if min(min_chars, min_documents) < 1:
        raise ValueError("min_chars and min_documents must be positive")

    def compute_bitmaps(texts: DataFrame) -> DataFrame:
        with_id = texts.filter(F.col("doc_id").isNotNull())
        hashed = with_id.mapInArrow(partial(_hash_lines, min_chars), _LINE_SCHEMA)
        # Materialize so that sampling for partition boundaries does not rescan the texts.
        lines = materialize(hashed, "lines")
        sort_keys = [*_HASH, F.desc("doc_id"), "variant", "line"]
        sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        scan_partition = partial(_scan_sorted_partition, min_documents)
        candidates = materialize(
            sorted_lines.mapInArrow(scan_partition, f"{_LINE_SCHEMA}, sure boolean"),
            "losers",
        )
        dropped = candidates.filter("sure").unionByName(
            _resolve_boundary_lines(candidates.filter("NOT sure"), min_documents)
        )
        dropped_by_row = dropped.groupBy(*ROW_KEY).agg(
            F.collect_set("line").alias("dropped")
        )
        bitmap = apply_arrow_udf(_pack_bitmaps, "keep_bitmap binary", "dropped")[
            "keep_bitmap"
        ]
        return dropped_by_row.select(*ROW_KEY, bitmap.alias("keep_bitmap"))

    return find(docs, compute_bitmaps, "keep-bitmaps")


def pack_bitmap(dropped: list[int]) -> bytes:
    """Return a deflated bitmap with one bit per line up to the last dropped one (1 means keep)."""
    keep_mask = np.ones(max(dropped) // 8 * 8 + 8, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask), wbits=_RAW_DEFLATE)


def unpack_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Return a boolean mask of the lines to keep. Lines past the end of the bitmap are kept."""
    bits = zlib.decompress(bitmap, _RAW_DEFLATE).ljust(n_lines // 8 + 1, b"\xff")
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n_lines).view(bool)


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        lines = pc.split_pattern(docs["text"].fill_null(""), "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        is_eligible = pc.utf8_length(keys).to_numpy() >= min_chars
        digests = map(
            xxhash.xxh3_128_digest,
            keys.filter(is_eligible).cast(pa.binary()).to_pylist(),
        )
        hash_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        n_lines = lines.value_lengths().to_numpy()
        row_keys = docs.select(ROW_KEY).take(parent_indices(n_lines)[is_eligible])
        line_numbers = concat_ranges(0, n_lines)[is_eligible].astype(np.int32)
        yield pa.record_batch(
            [*hash_halves, *row_keys.columns, line_numbers], [*_HASH, *ROW_KEY, "line"]
        )


def _scan_sorted_partition(
    min_docs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's confirmed duplicates (`sure` is true) and its unresolved lines.

    Only the head of a hash, meaning its lines in the first `min_docs` documents, can be unresolved.
    The head of the latest hash is buffered, since the next batch may add more documents. The heads
    of the partition's first and last hash stay unresolved, since those hashes may span partitions.
    """
    buffered, in_first_hash = None, True
    for batch in batches:
        lines = batch if buffered is None else pa.concat_batches([buffered, batch])
        high, low, doc_id = (lines[name].to_numpy() for name in (*_HASH, "doc_id"))
        is_new_hash = run_start_mask(high, low)
        is_new_doc = run_start_mask(high, low, doc_id)
        hash_index = is_new_hash.cumsum() - 1
        doc_index = is_new_doc.cumsum()
        rank = doc_index - doc_index[is_new_hash][hash_index]
        is_common = np.bincount(hash_index[is_new_doc])[hash_index] >= min_docs

        in_head = rank < min_docs
        is_buffered = in_head & (hash_index == hash_index[-1])
        is_unresolved = in_head & ~is_buffered & (hash_index == 0) & in_first_hash
        is_duplicate = is_common & (rank > 0) & ~is_buffered & ~is_unresolved
        yield lines.append_column("sure", pa.array(is_duplicate)).filter(
            is_duplicate | is_unresolved
        )
        buffered = lines.filter(is_buffered)
        in_first_hash = in_first_hash and hash_index[-1] == 0
    if buffered is not None:
        yield buffered.append_column("sure", pa.repeat(False, len(buffered)))


def _resolve_boundary_lines(boundary_lines: DataFrame, min_docs: int) -> DataFrame:
    """Return the duplicates among lines at partition boundaries (two hash heads per partition)."""
    hash_window = Window.partitionBy(*_HASH)
    ranked = boundary_lines.withColumn(
        "rank", F.dense_rank().over(hash_window.orderBy(F.desc("doc_id")))
    )
    counted = ranked.withColumn("n_docs", F.max("rank").over(hash_window))
    return counted.filter((F.col("rank") > 1) & (F.col("n_docs") >= min_docs)).select(
        boundary_lines.columns
    )


def _pack_bitmaps(dropped: pa.ListArray) -> list[list[bytes]]:
    return [[pack_bitmap(line_numbers) for line_numbers in dropped.to_pylist()]]


def _filtered_text_column(result: Column) -> Column:
    schema = "text string, n_lines long, n_dropped long"
    return apply_arrow_udf(_apply_bitmaps, schema, "text", result["keep_bitmap"])


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> list[tuple]:
    def apply_bitmap(
        text: str | None, bitmap: bytes | None
    ) -> tuple[str | None, int, int]:
        if bitmap is None:
            return text, (text or "").count("\n") + 1, 0
        lines = text.split("\n")
        kept_lines = list(compress(lines, unpack_bitmap(bitmap, len(lines)).tolist()))
        return "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)

    return list(zip(*map(apply_bitmap, texts.to_pylist(), bitmaps.to_pylist())))
