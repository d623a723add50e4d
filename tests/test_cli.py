"""End-to-end tests of every CLI command against the local filesystem."""

import pytest

from gistmill.cli import main
from gistmill.plans.article_store import ArticleStore
from gistmill.streaming.deliveries import ArticleExtractionJob
from tests import brute_force as plain
from tests.samples import (
    NOON,
    EDGE_CASE_DELIVERIES,
    EDGE_CASE_TABLES,
    make_file_rows,
    write_tables,
)
from tests.support import assert_rows, read_lines, read_visible_files, write_tree

FILES = EDGE_CASE_TABLES["article_files"]


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    return write_tree(tmp_path_factory.mktemp("tree"), FILES)


@pytest.fixture(scope="module")
def dataset(spark, tree, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("dataset")
    run("build", "-i", tree, "-o", output_dir, "-n", 3, "--vocabulary-size", 12)
    return output_dir


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("data")
    write_tables(data_dir, EDGE_CASE_TABLES)
    return data_dir


def texts(dataset_dir):
    return sorted(
        record[3:] for record in plain.records(read_visible_files(dataset_dir))
    )


def test_build(dataset):
    examples = plain.examples(FILES)
    assert texts(dataset) == sorted(row[3:] for row in examples)
    assert len(list(dataset.glob("chunked/train/*"))) == 3
    vocab_entries = plain.build_train_vocabulary(examples, 12)
    assert read_lines(dataset / "vocab") == [
        f"{token} {token_id}" for token, _, token_id in vocab_entries
    ]


def test_build_uses_saved_sentence_model(spark, tmp_path):
    labeled_text = "<s>Prof. Li came. </s> <s>We left. </s> <s>So did Wu et al. </s> <s>No. </s></sec>"
    write_tables(
        tmp_path, {"marked_articles": [{"row_id": 1, "abstract": labeled_text}]}
    )
    run(
        "learn-sentences",
        "-i",
        tmp_path / "marked_articles.parquet",
        "-o",
        tmp_path / "model",
    )
    section = "<sec><p>Ask Prof. Wu et al. They know it.</p></sec>"
    xml = (
        '<article><article-id pub-id-type="pmc">1</article-id>'
        f"<abstract>{section * 2}</abstract><body>{section}</body></article>"
    )
    input_dir = write_tree(tmp_path / "in", make_file_rows({"a.nxml": xml}))
    output_dir = tmp_path / "out"
    path_args = "--input_path", input_dir, "--output_path", output_dir
    run("build", *path_args, "-np", 1, "--sentence-model", tmp_path / "model")
    expected_abstract = (
        "<sec> <s> ask prof. wu et al . </s> <s> they know it . </s> </sec>"
    )
    expected_body = "<sec> ask prof. wu et al . they know it . </sec>"
    assert texts(output_dir) == [
        (expected_body, f"{expected_abstract} {expected_abstract}")
    ]
    assert [file.name for file in output_dir.glob("chunked/*/*")] == ["train-0.bin"]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        ("learn_sentence_boundaries", "sentence_model"),
        ("audit_id_lists", "ignored_lines"),
    ],
)
def test_query_writes_side_outputs_to_output_dir(spark, data, tmp_path, query, table):
    run("query", query, "-i", data, "-o", tmp_path)
    assert (tmp_path / query).exists()
    assert spark.read.parquet(str(tmp_path / table)).count() > 0


def test_rebuild_dataset_from_its_id_lists(spark, tree, dataset, tmp_path):
    run("rebuild", "-i", tree, "--ids", dataset, "-o", tmp_path, "--seed", 1)
    assert sorted(read_lines(tmp_path / "val_ids")) == sorted(
        read_lines(dataset / "val_ids")
    )


def test_read_manifest_accepts_absolute_paths(spark, tree, tmp_path):
    run("list-files", "-i", tree, "-o", tmp_path)
    listed_paths = read_lines(tmp_path / "filelist")
    (tmp_path / "list.txt").write_text(
        "".join(f"{tree}/{path}\n" for path in listed_paths)
    )
    run(
        "read-manifest", "-i", tree, "--manifest", tmp_path / "list.txt", "-o", tmp_path
    )
    complete_articles = plain.extract_complete_articles(FILES)
    articles_df = spark.read.parquet(str(tmp_path / "articles")).select(
        "line_no", "path"
    )
    assert_rows(
        articles_df,
        [line for line in enumerate(listed_paths, 1) if line[1] in complete_articles],
    )


def test_pack_output_can_be_queried(spark, tree, tmp_path):
    run("pack", "-i", tree, "-o", tmp_path)
    packed_df = spark.read.parquet(str(tmp_path / "article_files.parquet"))
    row = packed_df.filter("path = 'a/b/y z.nxml'").first()
    assert (row.journal, row.modified_at) == ("b", NOON)
    run("query", "keep_complete_articles", "-i", tmp_path, "-o", tmp_path)
    result_df = spark.read.parquet(str(tmp_path / "keep_complete_articles"))
    assert_rows(result_df.select("path"), zip(plain.extract_complete_articles(FILES)))


def test_shard_commands(spark, dataset, tmp_path):
    path_args = "-i", dataset, "-o", tmp_path
    run("read-shards", *path_args, "--fail-on-damage")
    run("epochs", *path_args, "--epochs", 2, "--pattern", "**/*.bin")
    run("audit-shards", *path_args)
    run("reshard", *path_args, "-n", 1)
    run("shard-vocabulary", *path_args, "--vocabulary-size", 12)
    run("follow-shards", "-i", dataset, "-o", tmp_path / "followed")
    for table, n_passes in (("records", 1), ("epochs", 2), ("followed/examples/*", 1)):
        texts_df = spark.read.parquet(str(tmp_path / table)).select(
            "article", "abstract"
        )
        assert_rows(texts_df, texts(dataset) * n_passes)
    audit_df = spark.read.parquet(str(tmp_path / "shard_audit"))
    assert_rows(audit_df.select("status").distinct(), [("ok",)])
    assert texts(tmp_path) == texts(dataset)
    assert read_lines(tmp_path / "vocab") == read_lines(dataset / "vocab")


def test_export(spark, data, tmp_path):
    for artifact in ("vocabulary", "ids", "shards"):
        run(
            "export",
            artifact,
            "-i",
            data / "tokenized_articles.parquet",
            "-o",
            tmp_path,
        )
    assert (
        read_lines(tmp_path / "vocab")
        and read_lines(tmp_path / "test_ids")
        and texts(tmp_path)
    )


def test_update(spark, tree, data, tmp_path):
    run(
        "update",
        "-i",
        tree,
        "-o",
        tmp_path,
        "--deliveries",
        data / "article_deliveries.parquet",
    )
    latest_versions = plain.get_latest_versions(FILES, EDGE_CASE_DELIVERIES)
    assert_rows(
        ArticleStore(spark, tmp_path / "articles")
        .versions()
        .select("path", "delivery_id"),
        [
            (path, version.get("delivery_id"))
            for path, version in latest_versions.items()
        ],
    )
    assert "greater" in [line.split()[0] for line in read_lines(tmp_path / "vocab")]


def test_stream(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    write_tables(tmp_path / "feed", {"article_deliveries": EDGE_CASE_DELIVERIES[:2]})
    run("stream", "extract", "-i", tmp_path / "feed", "-o", tmp_path / "out")
    assert ArticleExtractionJob(spark, tmp_path / "out").read().count() == 2
