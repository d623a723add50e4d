import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gistmill.llm.line_dedup import dedup_lines, pack_bitmap, unpack_bitmap
from gistmill.llm.queries import deduplicated_lines
from gistmill.llm.sql import DEDUPLICATED_LINES_SQL
from tests.llm import plain
from tests.llm.corpora import create_documents_df
from tests.support import assert_rows, configured


def test_line_dedup_matches_brute_force_and_sql(spark, corpus):
    result_df = corpus.run(spark, deduplicated_lines)
    expected = plain.remove_common_lines(corpus.texts())
    assert_rows(
        result_df,
        [
            (doc_id, *counts, plain.sha256(text or ""))
            for doc_id, text, *counts in expected
        ],
        "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    )
    assert_rows(result_df, corpus.sql(DEDUPLICATED_LINES_SQL))


@pytest.mark.parametrize("min_documents", [1, 3, 6])
def test_deduplicates_lines_across_partitions_and_batches(spark, min_documents):
    rng = random.Random(min_documents)
    lines = ["hot"] * 40 + [f"line {n}" for n in range(80)]
    docs = [
        (n // 2, "\n".join(rng.choices(lines, k=rng.randint(1, 7)))) for n in range(100)
    ]
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": 31,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
        "spark.gistmill.broadcastBytes": 0,
    }
    with configured(spark, many_partitions_conf):
        assert_rows(
            dedup_lines(create_documents_df(spark, docs), 3, min_documents),
            plain.remove_common_lines(docs, 3, min_documents),
        )


@given(st.sets(st.integers(0, 99), min_size=1))
def test_bitmaps_round_trip(dropped_indices):
    keep_mask = unpack_bitmap(pack_bitmap([*dropped_indices]), 100)
    assert keep_mask.tolist() == [n not in dropped_indices for n in range(100)]


def test_bitmaps_of_long_documents_are_small():
    assert len(pack_bitmap([5, 99_999])) < 60
