"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the input table directory. All stages but the last preserve their input columns, so extra columns
pass through regardless of name, including nulls. Empty input produces empty output.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.bpe import encode_texts
from gistmill.llm.decontamination import drop_contaminated
from gistmill.llm.line_dedup import drop_common_lines
from gistmill.llm.near_dedup import drop_near_duplicates
from gistmill.llm.quality import drop_low_quality
from gistmill.llm.tables import (
    BYTE_TOKENIZER,
    read_documents,
    read_table,
    tokenizer_file,
)
from gistmill.storage.workspace import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs, language="lang" if "lang" in docs.columns else None)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute `n_chars`.

    No rows are dropped, even if all their lines are. Rows with a null text or id are unchanged.
    """
    return drop_common_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the least id of each group of near duplicates, and one of any repeated rows.

    Documents without words or without an id belong to no group and stay.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap `benchmark`. Keep rows with null text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null text produces no tokens.

    `round_trips` indicates whether decoding the ids reproduces the original text.
    """
    encoded_df = encode_texts(docs, tokenizer_file(BYTE_TOKENIZER), round_trip=True)
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trips": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and write its token ids as a table."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
