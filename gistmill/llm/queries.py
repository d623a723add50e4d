"""Queries that run each corpus operator on a table in a data directory, one result per input row.

Large values, such as texts and token IDs, are reported as digests so runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.bpe import encode_texts
from gistmill.llm.decontamination import find_contamination
from gistmill.llm.line_dedup import dedup_lines
from gistmill.llm.near_dedup import SimilarityConfig, find_near_duplicates
from gistmill.llm.pii import PiiModel, find_pii
from gistmill.llm.pii_patterns import PATTERN_KINDS
from gistmill.llm.quality import judge_quality
from gistmill.llm.substring_dedup import dedup_substrings
from gistmill.llm.tables import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_documents,
    read_table,
    tokenizer_file,
)
from gistmill.llm.token_files import read_token_files, write_token_files
from gistmill.llm.toxicity import score_toxicity, train_toxicity
from gistmill.llm.warc import write_archives
from gistmill.storage.workspace import new_work_folder

END_OF_DOCUMENT_ID = 2
N_FOLDS = 5


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality counts and rule results. `base_failed` flags short or repetitive documents."""
    quality_df = judge_quality(read_documents(spark, data_dir), language="lang")
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_passages"])
    )
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its IDs and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_texts(docs, tokenizer_file(BYTE_TOKENIZER), round_trip=True).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _list_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the `benchmark` table and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_work_folder(spark, "tokens")
    write_token_files(
        docs, output_dir, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_dir, with_ids=False)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings and report counts and a digest of the rest."""
    return dedup_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate frequent lines and report line counts and a digest of the remaining text."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` fold's labels."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0, F.lit(True)
    )
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `pages` table to WARC archives and read back each page's record metadata."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_work_folder(spark, "archives")
    )
    return archives.records(payloads=False, strict=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by shingles of two words."""
    grouped = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    docs = read_documents(spark, data_dir)
    return find_pii(docs, PiiModel.bootstrap(docs)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        _list_digest(format_spans(filter_spans(*PATTERN_KINDS))).alias("base_sha256"),
        F.concat_ws(",", format_spans("spans")).alias("spans"),
    )


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def _list_digest(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values.cast("array<string>")), 256)
