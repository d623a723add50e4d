"""Input tables and tokenizer files for the corpus queries."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Tables below this size are repartitioned after reading if they have fewer files than cores.
SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from any storage Spark supports."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning small inputs to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    files = spark.read.format("binaryFile").load(f"{data_dir}/documents.parquet")
    file_sizes = [row["length"] for row in files.select("length").take(n_cores)]
    is_small = len(file_sizes) < n_cores and sum(file_sizes) < SMALL_TABLE_BYTES
    return docs.repartition(n_cores, "doc_id") if is_small else docs


def tokenizer_file(name: str) -> Path:
    """Resolve `name` against the directory in the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)
