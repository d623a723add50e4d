"""The layout of a dataset folder, and the steps that write the training input files.

filelist/                    all discovered article files, one path per line
examples/                    Parquet table of the tokenized articles with split and shard
quarantine/                  Parquet table of rejected records with the reject reason
vocab                        a token and its id per line, from the train split
train_ids/ val_ids/ test_ids/    one id per line
chunked/SPLIT/SPLIT-N.bin    example shards
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.paths import folder_name
from gistmill.functions.placement import SPLITS, TRAIN
from gistmill.functions.tokenizer import split_tokens
from gistmill.operators.vocabulary import EXAMPLE_TEXTS, build_vocabulary, count_tokens
from gistmill.settings import Settings
from gistmill.sinks.listings import FILE_LIST, VOCABULARY, write_vocabulary
from gistmill.sources.listings import id_list_name, read_id_lists, read_lines
from gistmill.sources.shards import FileShards, refuse_damage
from gistmill.storage.location import Address, Location, resolve_location

EXAMPLES = "examples"
QUARANTINE = "quarantine"
DAMAGED_SHARDS = "damaged_shards"

EXAMPLES_SCHEMA = "path string, pmc_id string, split string, shard int, article string, abstract string"
QUARANTINE_SCHEMA = "path string, reject_reason string, detail string"


class Dataset:
    """Reader for the artifacts in a dataset folder."""

    def __init__(self, spark: SparkSession, folder: Address) -> None:
        self.spark = spark
        self.folder = resolve_location(folder)

    def file_list(self) -> DataFrame:
        return read_lines(self.spark, self.folder / FILE_LIST, "path")

    def examples(self) -> DataFrame:
        return self.table(EXAMPLES, EXAMPLES_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.table(QUARANTINE, QUARANTINE_SCHEMA)

    def vocabulary_lines(self) -> DataFrame:
        return read_lines(self.spark, self.folder / VOCABULARY, "vocab_line")

    def id_lines(self) -> DataFrame:
        return read_id_lists(self.spark, self.folder)

    def records(self) -> DataFrame:
        """Decode the examples in the shard files, deriving `split` from the folder name.

        A corrupt or unreadable shard fails the job that reads the result.
        """
        records = FileShards.find(self.spark, self.folder).examples(
            on_damage=refuse_damage
        )
        return records.withColumn("split", folder_name(F.col("path")))

    def table(self, name: str, schema: str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet((self.folder / name).literal_uri)
        return df.drop("batch")

    def inventory(self) -> DataFrame:
        """Compute `n_entries` and `n_bytes` for each `artifact` by reading its files.

        For lists, count lines and their bytes excluding line endings. For shards, count records
        and the bytes of their article and abstract.
        """
        list_names = [FILE_LIST, VOCABULARY, *map(id_list_name, SPLITS)]
        artifacts = [*list_names, *(f"{split}_examples" for split in SPLITS)]
        # Seed each artifact with a null-size row so that empty artifacts appear in the result.
        entries = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(artifacts)).alias("artifact"),
            F.lit(None).cast("int").alias("size"),
        )
        for name in list_names:
            lines = read_lines(self.spark, self.folder / name)
            entries = entries.union(lines.select(F.lit(name), F.octet_length("line")))
        records = self.records().select(
            F.concat("split", F.lit("_examples")),
            F.octet_length(F.concat_ws("", *EXAMPLE_TEXTS)),
        )
        return (
            entries.union(records)
            .groupBy("artifact")
            .agg(
                F.count("size").alias("n_entries"),
                F.coalesce(F.sum("size"), F.lit(0)).alias("n_bytes"),
            )
        )


def write_train_vocabulary(
    examples: DataFrame, folder: Location, settings: Settings
) -> None:
    """Write the vocabulary for the train split of `examples`, unless it already exists."""
    if not (folder / VOCABULARY).exists():
        counts = count_tokens(
            examples.filter(F.col("split") == TRAIN), split_tokens(*EXAMPLE_TEXTS)
        )
        write_vocabulary(build_vocabulary(counts, settings.vocabulary_size), folder)
