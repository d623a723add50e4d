"""Scalability tests covering physical plans and the code paths for large or skewed data."""

import random
import re
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from gistmill.operators import components
from gistmill.operators.estimates import approx_distinct_tokens
from gistmill.operators.joins import anti_join, semi_join, lookup_join
from gistmill.operators.numbering import with_offsets
from gistmill.operators.versions import link_article_versions
from gistmill.queries import reports, vocabulary
from gistmill.queries.catalog import QUERIES
from gistmill.queries.extraction import article_files
from gistmill.sources import tables as table_sources
from tests import brute_force as plain
from tests.support import NO_BROADCAST_CONF, assert_rows, configured

ROW_WISE_XML_TRANSFORMS = (
    """extract_articles keep_complete_articles select_article_id assemble_abstract
    assemble_body explode_sections strip_citation_residue render_sections drop_short_sections
    normalize_spacing split_sentences keep_structured_abstracts""".split()
)
ROW_WISE_TEXT_TRANSFORMS = (
    """tokenize_words restore_markers process_articles article_tokens
    parse_marked_sections split_dataset assign_shards""".split()
)


@pytest.fixture
def plan(spark, generated, monkeypatch, capsys):
    """Return a function that gets a query's physical plan as if its input saturated the cluster."""
    monkeypatch.setattr(table_sources, "_fills_cores", lambda *_: True)

    def explain(name):
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            generated.run(spark, QUERIES[name]).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ROW_WISE_XML_TRANSFORMS + ROW_WISE_TEXT_TRANSFORMS)
def test_row_wise_transforms_avoid_shuffle_and_parse_at_most_once(plan, name):
    plan_text = plan(name)
    assert "Exchange" not in plan_text and "EvalPython" not in plan_text
    assert plan_text.count("MapInArrow") == (name in ROW_WISE_XML_TRANSFORMS)


def test_predicate_pushdown_and_column_pruning(plan):
    assert "StringEndsWith(path,.nxml)" in plan("extract_articles")
    assert "ReadSchema: struct<path:string>" in plan("reconcile_manifest")
    assert "ReadSchema: struct<row_id:bigint,pmc_id:string>" in plan("assign_shards")


def test_corpus_yield_report_skips_text_assembly(plan):
    assert "regexp_replace" not in plan("corpus_yield_by_journal")


@pytest.mark.parametrize(
    "name",
    """term_counts top_terms corpus_top_terms compare_vocabularies unknown_terms_by_journal
    approx_distinct_tokens approx_frequent_terms approx_length_quantiles dataset_statistics
    section_title_counts repeated_article_ids section_threshold_sweep markup_text_loss""".split(),
)
def test_text_is_scanned_once_and_not_retokenized_in_filters(plan, name):
    plan_text = plan(name)
    assert len(re.findall(r"FileScan parquet \[[^]]*(?:text|content)#", plan_text)) == 1
    assert not re.search(r"Filter .*regexp_replace\((?!vocab_line)", plan_text)
    assert "Cartesian" not in plan_text and "NestedLoop" not in plan_text


@pytest.mark.parametrize(
    "name", ["term_counts", "corpus_top_terms", "approx_distinct_tokens"]
)
def test_aqe_plan_uses_one_scan_and_hash_aggregation(
    spark, generated, monkeypatch, capsys, name
):
    monkeypatch.setattr(table_sources, "_fills_cores", lambda *_: True)
    result = generated.run(spark, QUERIES[name])
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final_plan and final_plan.count("FileScan") == 1
    assert "partial_count" in final_plan and not re.search(
        "ObjectHashAggregate|SortAggregate", final_plan
    )


def test_approx_distinct_tokens_with_many_groups_of_varying_size(spark):
    sizes = {group: round(1.03**group) for group in range(400)}
    groups_df = spark.createDataFrame(
        list(sizes.items()), "journal int, size int"
    ).repartition(3)
    words = F.transform(
        F.sequence(F.lit(1), "size"), lambda n: F.concat_ws("-", "journal", n)
    )
    articles_df = groups_df.withColumn("text", F.array_join(words, " "))
    rows = approx_distinct_tokens(articles_df, "journal", texts=["text"]).collect()
    assert {row.journal: row.n_tokens for row in rows} == sizes | {
        None: sum(sizes.values())
    }
    assert all(
        abs(row.n_distinct - row.n_tokens) <= max(2, 0.03 * row.n_tokens)
        for row in rows
    )


def test_version_linking_with_contraction_only_matches_default(spark, generated):
    expected = generated.run(spark, reports.link_article_versions).collect()
    files_df = generated.run(spark, article_files)
    assert_rows(link_article_versions(files_df, finish_edges=0), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_distributes_skewed_key_across_partitions(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 10 != 1, F.col("id") % 3000
    )
    skewed_df = spark.range(30_000).select(join_key.alias("key"), "id")
    lookup_df = spark.range(2500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, "key", spread_by="id", how=how)
        assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("5000", False)])
def test_key_broadcast_depends_on_byte_size_not_row_count(
    spark, capsys, limit, is_broadcast
):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n int, key string")
    keys_df = spark.createDataFrame(
        [("a",), ("a",), ("x" * 10_000,), (None,)], "key string"
    )
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.gistmill.broadcastBytes": limit}
    ):
        assert_rows(semi_join(df, keys_df), [(1, "a")])
        assert_rows(anti_join(df, keys_df), [(2, "b"), (3, None)])
        semi_join(df, keys_df).explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(
    "query",
    [
        vocabulary.count_vectors,
        vocabulary.unknown_terms_by_journal,
        reports.link_article_versions,
    ],
)
def test_results_are_the_same_without_broadcasts(spark, generated, query):
    expected = generated.run(spark, query).collect()
    with configured(spark, NO_BROADCAST_CONF):
        assert_rows(generated.run(spark, query), expected)


def test_offsets_across_multiple_range_partitions(spark, capsys):
    sizes = [n % 7 for n in range(2000)]
    df = spark.createDataFrame(list(enumerate(sizes))[::-1], "key int, size int")
    with configured(spark, NO_BROADCAST_CONF):
        offsets_df = with_offsets(df, ["key"], F.col("size"), "offset")
        assert_rows(offsets_df, zip(range(2000), sizes, [0, *accumulate(sizes)]))
    offsets_df.explain()
    assert (
        len(offsets_df.inputFiles()) > 1
        and "SinglePartition" not in capsys.readouterr().out
    )


def assert_components(spark, edges, finish_edges):
    edges = [(f"{a:05d}", f"{b:05d}") for a, b in edges]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    labels = components.connected_components(edges_df, finish_edges).collect()
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(node for node, _ in labels) == sorted(
        n for n in expected if len(expected[n]) > 1
    )
    assert all(component in expected[node] for node, component in labels)
    assert len({label for _, label in labels}) == len(
        {expected[node] for node, _ in labels}
    )


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    calls = []
    original_rename = components._rename_ends
    monkeypatch.setattr(
        components,
        "_rename_ends",
        lambda *args: calls.append(1) or original_rename(*args),
    )
    assert_components(spark, pairwise(range(3000)), finish_edges=50)
    assert 3 <= len(calls) <= 8


def test_connected_components_with_contraction_only_on_star_and_random_edges(spark):
    rng = random.Random(8)
    star_edges = [(99_999, n) for n in range(5000, 5400)]
    random_edges = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(600)]
    with configured(spark, NO_BROADCAST_CONF):
        assert_components(
            spark,
            [*star_edges, *random_edges, (7000, 7000), star_edges[0]],
            finish_edges=0,
        )
