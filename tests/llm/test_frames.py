"""Tests for the row and column pass-through contract shared by all operators."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from gistmill.llm.arrays import WordCache, iter_chunk_slices
from gistmill.llm.bpe import encode_texts
from gistmill.llm.decontamination import find_contamination
from gistmill.llm.line_dedup import dedup_lines
from gistmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from gistmill.llm.pii import PiiModel, find_pii
from gistmill.llm.quality import judge_quality
from gistmill.llm.substring_dedup import dedup_substrings
from gistmill.llm.tables import BYTE_TOKENIZER, tokenizer_file
from gistmill.llm.token_files import read_token_files, write_token_files
from gistmill.llm.toxicity import score_toxicity, train_toxicity
from gistmill.llm.warc import write_archives
from tests.llm.corpora import create_documents_df, generate_prose

# Names that collide with operators' intermediate or output columns, and some that need quoting.
PASSTHROUGH_COLUMNS = (
    "variant words key count node line bucket start payload sha256 toxic a.b `".split()
)
RESULT_COLUMNS = (
    "KEPT n_words token_ids n_removed n_lines score component_id spans".split()
)

OPERATORS = {
    "quality": judge_quality,
    "bpe": lambda docs: encode_texts(docs, tokenizer_file(BYTE_TOKENIZER)),
    "contamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "substrings": dedup_substrings,
    "lines": dedup_lines,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity(docs, docs.withColumn("toxic", F.col("doc_id") % 2))
    ),
    "near duplicates": find_near_duplicates,
    "pii": lambda docs: find_pii(docs, PiiModel.bootstrap(docs, 20)),
}


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in PASSTHROUGH_COLUMNS + RESULT_COLUMNS)
    )


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(
        create_documents_df(spark, [(n, generate_prose(0)) for n in (1, 1, 2, 3)])
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_unless_overwritten_by_results(docs, name):
    result_df = OPERATORS[name](docs)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    rows = [
        {key.lower(): value for key, value in row.asDict().items()}
        for row in result_df.collect()
    ]
    assert sorted(row["doc_id"] for row in rows) == [1, 1, 2, 3]
    assert all(row[column] == "mine" for row in rows for column in PASSTHROUGH_COLUMNS)
    assert any(rows[0][column.lower()] != "mine" for column in RESULT_COLUMNS)


def test_deduplication_preserves_all_columns(docs):
    assert drop_near_duplicates(docs).collect() == [docs.first()]


def test_writers_ignore_extra_columns(spark, docs, tmp_path):
    write_token_files(docs, tmp_path / "tokens", tokenizer_file(BYTE_TOKENIZER), 0)
    assert read_token_files(spark, tmp_path / "tokens").count() == 4
    pages_df = docs.withColumns(
        {"page_id": F.col("doc_id"), "url": F.lit("a"), "html": F.col("text")}
    )
    assert write_archives(pages_df, tmp_path / "archives").records().count() == 4


def test_quality_rules_run_in_single_jvm_pass(docs, capsys):
    judge_quality(docs).filter("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_chunks_are_bounded_without_splitting_texts():
    texts = pa.array(["ab", None, "cd", "e" * 9, "f"])
    assert list(iter_chunk_slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


@pytest.mark.parametrize("max_bytes, n_computed", [(1000, 3), (1, 4)])
def test_word_cache_avoids_recomputation_until_full(max_bytes, n_computed):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_bytes)
    for words in (["a", "bb", "a"], ["ccc", "a"], ["bb"], []):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(map(len, words))
    assert len(cache_misses) == n_computed
