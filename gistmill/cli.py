"""Turn scientific-article XML into summarization datasets, and maintain them."""

import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from gistmill.functions.paths import ALL_SHARDS, TRAIN_SHARDS
from gistmill.operators.sentence_model import SentenceModel, extract_boundary_candidates
from gistmill.plans import build, export, intake, released, shards
from gistmill.plans.article_store import ArticleStore
from gistmill.plans.vocabulary_store import VocabularyStore
from gistmill.queries.catalog import QUERIES
from gistmill.settings import DEFAULTS, Settings
from gistmill.sources import tables
from gistmill.sources.listings import read_id_lists, read_manifest
from gistmill.sources.shards import FileShards
from gistmill.sources.tree import find_files
from gistmill.storage.location import Location, resolve_location
from gistmill.storage.publishing import publishing
from gistmill.storage.workspace import keeping_side_outputs
from gistmill.streaming.articles import STREAM_DEFAULTS, DatasetAppendJob, TermCountsJob
from gistmill.streaming.deliveries import (
    ArticleExtractionJob,
    DailyYieldJob,
    ArticleUpsertJob,
)
from gistmill.streaming.shards import ShardIngestionJob

# Maps each job name to its class and the table that defines its input schema.
STREAMING_JOBS = {
    "extract": (ArticleExtractionJob, tables.ARTICLE_DELIVERIES),
    "upsert": (ArticleUpsertJob, tables.ARTICLE_DELIVERIES),
    "daily-yield": (DailyYieldJob, tables.ARTICLE_DELIVERIES),
    "term-counts": (TermCountsJob, tables.TOKENIZED_ARTICLES),
    "examples": (DatasetAppendJob, tables.MARKED_ARTICLES),
}

EXPORTERS = {
    "vocabulary": export.export_vocabulary,
    "ids": export.export_id_lists,
    "shards": export.export_examples,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration comes from `spark-submit` or its defaults file."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gistmill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"gistmill {options.command}").getOrCreate()
    options.input, options.output = resolve_location(options.input), resolve_location(
        options.output
    )
    options.run(spark, options)


def _build_dataset(spark: SparkSession, options: Namespace) -> None:
    """Build a dataset from a directory tree of article files, or resume an interrupted build."""
    build.build_dataset(
        spark, options.input, options.output, _resolve_settings(options)
    )


def _rebuild_dataset(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a dataset from a directory tree using the splits in published id lists."""
    files = find_files(spark, options.input).spread()
    id_lines = read_id_lists(spark, options.ids)
    settings = _resolve_settings(options)
    released.rebuild_released_split(
        files, id_lines, options.output, settings, options.input
    )


def _train_sentence_model(spark: SparkSession, options: Namespace) -> None:
    """Learn where sentences end from a table of marked articles, for use as --sentence-model."""
    marked_df = tables.MARKED_ARTICLES.read_at(spark, options.input, spread=True)
    SentenceModel.fit(extract_boundary_candidates(marked_df, "abstract")).save(
        options.output
    )


def _list_files(spark: SparkSession, options: Namespace) -> None:
    """Write a manifest of the article files in a directory tree."""
    intake.discover_files(spark, options.input, options.output)


def _extract_from_manifest(spark: SparkSession, options: Namespace) -> None:
    """Extract articles from the files listed in a manifest."""
    manifest = read_manifest(spark, options.manifest, options.input)
    intake.scan_manifest(
        manifest, options.input, options.output, _resolve_settings(options)
    )


def _pack_articles(spark: SparkSession, options: Namespace) -> None:
    """Pack a directory tree of article files into the Parquet table that the queries read."""
    files_df = find_files(spark, options.input).pack()
    _publish_table(files_df, options.output, f"{tables.ARTICLE_FILES.name}.parquet")


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export one part of a dataset from a table of tokenized articles."""
    articles_df = tables.TOKENIZED_ARTICLES.read_at(spark, options.input, spread=True)
    EXPORTERS[options.part](articles_df, options.output, _resolve_settings(options))


def _read_shards(spark: SparkSession, options: Namespace) -> None:
    """Decode a dataset's shards into the `records` table in a single ordered pass."""
    scan_args = options.input, options.output, options.pattern, options.fail_on_damage
    _publish_table(shards.scan_examples(spark, *scan_args), options.output, "records")


def _build_epochs(spark: SparkSession, options: Namespace) -> None:
    """Generate shuffled training epochs from a dataset's shards and write the `epochs` table."""
    shuffle_args = options.input, options.epochs, options.seed, options.pattern
    _publish_table(
        shards.shuffle_epochs(spark, *shuffle_args), options.output, "epochs"
    )


def _audit_shards(spark: SparkSession, options: Namespace) -> None:
    """Check a dataset's shards for corruption and write the `shard_audit` table."""
    source = FileShards.find(spark, options.input, options.pattern)
    _publish_table(source.audit(), options.output, "shard_audit")


def _reshard(spark: SparkSession, options: Namespace) -> None:
    """Reshard a dataset into the given number of evenly sized shards per split."""
    source = FileShards.find(spark, options.input, options.pattern)
    shards.reshard_examples(
        source, options.output, options.n_shards, options.fail_on_damage
    )


def _build_vocabulary_from_shards(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the vocabulary from a dataset's train shards."""
    source = FileShards.find(spark, options.input, options.pattern)
    settings = _resolve_settings(options)
    shards.vocabulary_from_shards(
        source, options.output, settings, options.fail_on_damage
    )


def _upsert_articles(spark: SparkSession, options: Namespace) -> None:
    """Initialize the article store if needed, upsert any deliveries, and refresh the vocabulary."""
    store = ArticleStore(
        spark, options.output / intake.ARTICLES, _resolve_settings(options)
    )
    if store.is_new():
        store.load(find_files(spark, options.input).pack())
    if options.deliveries:
        store.merge(tables.ARTICLE_DELIVERIES.read_at(spark, options.deliveries))
    VocabularyStore(store, options.output).refresh()


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    job_class, table = STREAMING_JOBS[options.job]
    job = job_class(spark, options.output, _resolve_settings(options, STREAM_DEFAULTS))
    interval = options.every and f"{options.every} seconds"
    job.start(table.read_stream(spark, options.input), interval).awaitTermination()


def _stream_shards(spark: SparkSession, options: Namespace) -> None:
    """Incrementally append records from a dataset's new shards to a table."""
    job = ShardIngestionJob(spark, options.input, options.output, options.pattern)
    job.take_new_files()
    while options.every:
        time.sleep(options.every)
        job.take_new_files()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of tables and write its result and side outputs."""
    with keeping_side_outputs(options.output):
        result_df = QUERIES[options.name](spark, options.input.uri)
    _publish_table(result_df, options.output, options.name)


def _publish_table(df: DataFrame, output: Location, name: str) -> None:
    with publishing(output) as staging_dir:
        df.write.parquet((staging_dir / name).uri)


def _resolve_settings(options: Namespace, defaults: Settings = DEFAULTS) -> Settings:
    overrides = {field.name: getattr(options, field.name) for field in fields(Settings)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _parse_word_list(text: str) -> tuple[str, ...]:
    return tuple(text.replace(",", " ").split())


def _build_parser() -> ArgumentParser:
    io_args, settings_args, corruption_args, polling_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    io_args.add_argument(
        "-i", "--input", "--input_path", required=True, help="path or URI"
    )
    io_args.add_argument(
        "-o", "--output", "--output_path", required=True, help="path or URI"
    )
    shard_flags = "-n", "--n-shards", "-np", "--num_partitions"
    settings_args.add_argument(*shard_flags, type=int, help="shards per split")
    settings_args.add_argument(
        "--vocabulary-size", type=int, help="tokens kept by the cut"
    )
    settings_args.add_argument("--seed", type=int, help="seed of the split")
    settings_args.add_argument(
        "--min-abstract-children", type=int, help="sections an abstract needs"
    )
    settings_args.add_argument(
        "--min-abstract-chars", type=int, help="length of an abstract section"
    )
    settings_args.add_argument(
        "--min-body-words", type=int, help="length of a body section"
    )
    settings_args.add_argument(
        "--abbreviations", type=_parse_word_list, help="such as e.g,i.e,fig"
    )
    settings_args.add_argument(
        "--sentence-model", help="output folder of learn-sentences"
    )
    corruption_args.add_argument(
        "--fail-on-damage", action="store_true", help="refuse damaged shards"
    )
    polling_args.add_argument(
        "--every", type=int, help="keep running, and look every so many seconds"
    )

    parser = ArgumentParser("gistmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, pattern: str = ""
    ) -> ArgumentParser:
        command = commands.add_parser(
            name,
            parents=[io_args, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(run=handler)
        if pattern:
            command.add_argument(
                "--pattern", default=pattern, help="default: %(default)s"
            )
        return command

    add_command("build", _build_dataset, settings_args)
    rebuild = add_command("rebuild", _rebuild_dataset, settings_args)
    rebuild.add_argument("--ids", required=True, help="folder with the three id lists")
    add_command("learn-sentences", _train_sentence_model)
    add_command("list-files", _list_files)
    manifest = add_command("read-manifest", _extract_from_manifest, settings_args)
    manifest.add_argument(
        "--manifest", required=True, help="text file with one path per line"
    )
    add_command("pack", _pack_articles)
    add_command("export", _export, settings_args).add_argument(
        "part", choices=EXPORTERS
    )
    add_command("read-shards", _read_shards, corruption_args, pattern=ALL_SHARDS)
    epochs = add_command("epochs", _build_epochs, pattern=TRAIN_SHARDS)
    epochs.add_argument("--epochs", type=int, required=True, help="number of passes")
    epochs.add_argument(
        "--seed", type=int, default=DEFAULTS.seed, help="seed of the file orders"
    )
    add_command("audit-shards", _audit_shards, pattern=ALL_SHARDS)
    reshard = add_command("reshard", _reshard, corruption_args, pattern=ALL_SHARDS)
    reshard.add_argument(
        "-n", "--n-shards", type=int, required=True, help="shards per split"
    )
    add_command(
        "shard-vocabulary",
        _build_vocabulary_from_shards,
        settings_args,
        corruption_args,
        pattern=TRAIN_SHARDS,
    )
    add_command("update", _upsert_articles, settings_args).add_argument(
        "--deliveries", help="Parquet table to merge"
    )
    add_command("stream", _run_stream, settings_args, polling_args).add_argument(
        "job", choices=STREAMING_JOBS
    )
    add_command("follow-shards", _stream_shards, polling_args, pattern=ALL_SHARDS)
    add_command("query", _run_query).add_argument(
        "name", choices=QUERIES, metavar="NAME", help="%(choices)s"
    )
    return parser
