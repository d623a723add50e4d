"""Rebuild a dataset from the current corpus using the split assignments in published id lists."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.text import strip
from gistmill.operators import lists
from gistmill.operators.articles import extract_articles, keep_complete_articles
from gistmill.operators.dataset import assign_shards, tokenize_as_examples
from gistmill.operators.joins import fits_broadcast
from gistmill.operators.vocabulary import EXAMPLE_TEXTS
from gistmill.plans.dataset import EXAMPLES, Dataset, write_train_vocabulary
from gistmill.plans.steps import run_concurrently
from gistmill.settings import DEFAULTS, Settings
from gistmill.sinks.listings import write_id_lists
from gistmill.sinks.shards import OutputSizeEstimate, column_bytes, write_examples
from gistmill.sources.article_xml import XmlSource
from gistmill.storage.location import Address
from gistmill.storage.publishing import publishing
from gistmill.storage.workspace import materialize

log = logging.getLogger(__name__)

UNUSED_IDS = "unused_ids"
UNUSED_IDS_SCHEMA = "pmc_id string, listed_splits string, reason string"
ID_AUDIT = "id_audit"
IGNORED_LINES = "ignored_lines"

# For id lists too large to broadcast: the Bloom filter size in 64-bit words, and the number of salt
# buckets per id. Adaptive query execution may split skewed partitions further.
BLOOM_FILTER_WORDS = 1 << 21
N_SALTS = 16


def rebuild_released_split(
    files: DataFrame,
    id_lines: DataFrame,
    output: Address,
    settings: Settings = DEFAULTS,
    xml: XmlSource = "content",
) -> Dataset:
    """Write the examples, vocabulary, id lists and shards for the listed articles.

    `files` has a `path` per file, and `id_lines` comes from `read_id_lists`. Ids are trimmed before
    matching. An id listed in multiple splits is excluded from all of them to prevent data leakage.
    The `unused_ids` table reports these conflicts and the ids that have no usable article.
    """
    spark = files.sparkSession
    listed_ids = lists.aggregate_listed_ids(id_lines)
    membership = listed_ids.filter(F.size("splits") == 1).select(
        "listed_id", F.get("splits", 0).alias("split")
    )
    complete = keep_complete_articles(extract_articles(files, settings, xml))
    articles = complete.select("path", "pmc_id", "abstract", "full_text")
    matched = select_listed_articles(articles, materialize(membership, "membership"))
    with publishing(output) as staging_dir:
        sharded = assign_shards(
            tokenize_as_examples(matched, settings), "path", settings
        )
        sharded.write.parquet((staging_dir / EXAMPLES).uri)
        examples = Dataset(spark, staging_dir).examples()
        size_estimate = OutputSizeEstimate(
            column_bytes(examples, EXAMPLE_TEXTS), settings.n_shards
        )
        run_concurrently(
            spark,
            lambda: write_examples(examples, staging_dir, ["path"], size_estimate),
            lambda: write_train_vocabulary(examples, staging_dir, settings),
            lambda: write_id_lists(examples, staging_dir),
            lambda: _find_unmatched_ids(listed_ids, examples).write.parquet(
                (staging_dir / UNUSED_IDS).uri
            ),
        )
    dataset = Dataset(spark, output)
    if n_unused := dataset.table(UNUSED_IDS, UNUSED_IDS_SCHEMA).count():
        log.warning(
            "%d listed ids were left out; see %s", n_unused, dataset.folder / UNUSED_IDS
        )
    return dataset


def select_listed_articles(articles: DataFrame, membership: DataFrame) -> DataFrame:
    """Return articles whose trimmed id matches a `listed_id` in `membership`, with its `split`.

    Articles are computed once and never replicated. If `membership` is too large to broadcast, a
    fixed-size Bloom filter prunes unlisted articles before their text is assembled or shuffled.
    """
    keyed = articles.withColumn("listed_id", strip(F.col("pmc_id")))
    if fits_broadcast(membership):
        return keyed.join(F.broadcast(membership), "listed_id").drop("listed_id")

    word_idx = F.pmod(F.xxhash64("listed_id"), F.lit(BLOOM_FILTER_WORDS))
    hash_bits = (F.expr(f"shiftleft(1L, hash(listed_id, {seed}))") for seed in range(4))
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), hash_bits)
    bloom_filter = membership.groupBy(word_idx.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (F.col("word") == word_idx) & (
        F.col("bits").bitwiseAND(mask) == mask
    )
    candidates = keyed.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    salted = candidates.withColumn("salt", F.pmod(F.hash("path"), F.lit(N_SALTS)))
    replicated = membership.withColumn("salt", F.explode(F.lit(list(range(N_SALTS)))))
    return salted.join(replicated, ["listed_id", "salt"]).drop("listed_id", "salt")


def audit_id_lists(
    files: DataFrame,
    id_lines: DataFrame,
    output: Address,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the `id_audit` table; write lines without a valid id to `ignored_lines`."""
    audit = lists.audit_id_lists(id_lines, files, settings)
    invalid_lines = lists.get_invalid_id_lines(id_lines)
    with publishing(output) as staging_dir:
        run_concurrently(
            files.sparkSession,
            lambda: audit.write.parquet((staging_dir / ID_AUDIT).uri),
            lambda: invalid_lines.write.parquet((staging_dir / IGNORED_LINES).uri),
        )
    reports = Dataset(files.sparkSession, output)
    if n_invalid := reports.table(IGNORED_LINES, invalid_lines.schema).count():
        log.warning(
            "%d lines list no id; see %s", n_invalid, reports.folder / IGNORED_LINES
        )
    return reports.table(ID_AUDIT, audit.schema)


def _find_unmatched_ids(listed_ids: DataFrame, examples: DataFrame) -> DataFrame:
    matched_ids = examples.select(strip(F.col("pmc_id")).alias("listed_id")).distinct()
    reason = F.when(F.size("splits") > 1, "conflict").otherwise("no_usable_article")
    return listed_ids.join(matched_ids, "listed_id", "left_anti").select(
        F.col("listed_id").alias("pmc_id"),
        F.array_join("splits", ",").alias("listed_splits"),
        reason.alias("reason"),
    )
