"""Tests for vocabulary truncation, tie-breaking and file I/O. Term counts are checked against SQL."""

import pytest

from gistmill.operators import vocabulary
from gistmill.plans.export import export_vocabulary
from gistmill.queries.vocabulary import corpus_top_terms
from gistmill.settings import Settings
from gistmill.sinks.listings import write_vocabulary
from gistmill.sources.listings import read_numbered_lines
from gistmill.storage.location import resolve_location
from tests import brute_force as plain
from tests.samples import TEST_ID, TRAIN_ID, VAL_ID
from tests.support import assert_rows, configured

SCHEMA = "pmc_id string, processed_abstract string, processed_full_text string"


def compute_term_counts(spark, *texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return vocabulary.term_counts(df, ["text"])


@pytest.mark.parametrize("size", [1, 3, 4, 5, 7, 100])
def test_removes_markers_after_truncation_and_breaks_ties_by_code_point(spark, size):
    texts = [
        "<s> <s> <s> <s> B b <t> <t>",
        "\U0001f600 \N{FULLWIDTH TILDE} z </sec> a A b",
    ]
    result = vocabulary.build_vocabulary(compute_term_counts(spark, *texts), size)
    expected_schema = "token string, term_count bigint, token_id int"
    assert_rows(result, plain.build_vocabulary(texts, size), expected_schema)


def test_truncates_within_large_group_of_tied_counts(spark, generated):
    texts = [row["text"] for row in generated.rows("documents")]
    result = vocabulary.build_vocabulary(compute_term_counts(spark, *texts), 30_000)
    assert_rows(result, plain.build_vocabulary(texts, 30_000))


def test_export_writes_train_tokens_in_order_and_overwrites_on_rerun(spark, tmp_path):
    non_train_rows = [(VAL_ID, "v", "v"), (TEST_ID, "t", "t"), (None, "n", "")]
    articles = spark.createDataFrame(
        [(TRAIN_ID, "<s> é é", "b É a"), *non_train_rows], SCHEMA
    )
    export_vocabulary(articles, tmp_path)
    assert (tmp_path / "vocab").read_bytes() == "é 0\na 1\nb 2\n".encode()
    export_vocabulary(articles, tmp_path, Settings(vocabulary_size=2))
    assert (tmp_path / "vocab").read_bytes() == "é 0\n".encode()


def test_write_vocabulary_returns_entry_count(spark, tmp_path):
    entries = spark.createDataFrame([("b", 1), ("a", 0)], "token string, token_id int")
    assert write_vocabulary(entries, resolve_location(tmp_path)) == 2
    assert (tmp_path / "vocab").read_text() == "a 0\nb 1\n"


def test_preserves_line_numbers_across_partitions(spark, tmp_path):
    lines = [f"token{n % 97} {n}\r" for n in range(5000)]
    (tmp_path / "vocab").write_bytes("".join(f"{line}\n" for line in lines).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert_rows(read_numbered_lines(spark, tmp_path / "vocab"), enumerate(lines, 1))


def test_reports_token_below_cutoff_as_dropped_with_its_count(spark):
    old_vocabulary = spark.createDataFrame(
        [("a", 0), ("c", 1), ("A", 2)], "token string, token_id int"
    )
    result = vocabulary.compare_vocabularies(
        old_vocabulary, compute_term_counts(spark, "a a a b b c"), size=2
    )
    expected = [
        ("a", 0, 0, 3, "same"),
        ("b", None, 1, 2, "added"),
        ("c", 1, None, 1, "dropped"),
        ("A", 2, None, 0, "dropped"),
    ]
    expected_schema = (
        "token string, old_id int, new_id int, term_count bigint, change string"
    )
    assert_rows(result, expected, expected_schema)


def test_coverage_without_a_train_split(spark):
    articles = spark.createDataFrame([("val", "<s> a a")], "split string, text string")
    assert_rows(
        vocabulary.vocabulary_coverage(articles, [5], ["text"]),
        [(5, "val", 0, 2, 2, 1.0)],
        "cut_size int, split string, n_entries int, n_tokens bigint, n_unknown bigint, "
        "unknown_share double",
    )


def test_corpus_top_terms(spark, tables):
    expected = plain.build_train_vocabulary(plain.examples(tables.article_files()))[
        :100
    ]
    result = tables.run(spark, corpus_top_terms)
    assert_rows(result, expected, "token string, term_count bigint, token_id int")
