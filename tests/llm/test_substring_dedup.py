import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gistmill.llm.arrays import flatten_bytes, concat_ranges
from gistmill.llm.prefix_free import (
    ParseConfig,
    parse,
    substrings,
    suffix_ranks,
    build_window_suffix_array,
)
from gistmill.llm.queries import deduplicated_substrings
from gistmill.llm.substring_dedup import dedup_substrings
from tests.llm import plain
from tests.llm.corpora import create_documents_df
from tests.support import assert_rows, configured

BYTE_STRINGS = st.lists(
    st.text("\0ab", max_size=80).map(str.encode), min_size=1, max_size=5
)


def test_substring_dedup_matches_brute_force(spark, corpus):
    def summarize(spans, kept_bytes):
        n_removed = sum(end - start for start, end in spans)
        return (
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            plain.sha256(kept_bytes),
        )

    assert_rows(
        corpus.run(spark, deduplicated_substrings),
        [
            (doc_id, *summarize(*rest))
            for doc_id, *rest in plain.remove_duplicate_substrings(corpus.texts())
        ],
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    )


@pytest.mark.parametrize("hot_count", [10**6, 400, 1])
def test_hot_triggers_and_batch_boundaries_do_not_affect_results(spark, hot_count):
    rng = random.Random(hot_count)
    docs = [(n, "".join(rng.choices("aé", k=rng.randint(0, 60)))) for n in range(200)]
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 40,
        "spark.gistmill.broadcastBytes": 0,
    }
    with configured(spark, small_batch_conf):
        rows = dedup_substrings(
            create_documents_df(spark, docs), ParseConfig(17, 5, 4), hot_count
        ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in rows
    ]
    assert sorted(actual) == plain.remove_duplicate_substrings(docs, 17)


@given(BYTE_STRINGS)
def test_suffix_ranks_match_lexicographic_order(strings):
    suffixes = [string[n:] for string in strings * 2 for n in range(len(string))]
    sorted_suffixes = sorted(suffixes)
    ranks = suffix_ranks(*flatten_bytes(pa.array(strings * 2)))
    assert ranks.tolist() == [sorted_suffixes.index(suffix) for suffix in suffixes]


@given(BYTE_STRINGS, st.integers(1, 6), st.integers(0, 8), st.integers(2, 9))
def test_parse_and_suffix_array_group_equal_windows(
    texts, trigger_bytes, extra_bytes, spacing
):
    config, texts = ParseConfig(trigger_bytes + extra_bytes, trigger_bytes, spacing), [
        *texts,
        b"ab" * 10,
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    phrases = parse(data, offsets, config)
    width = config.match_bytes
    windows = [
        bytes(data[n : n + width])
        for n in concat_ranges(phrases.start, phrases.n_windows)
    ]
    assert windows == [
        bytes(window) for text in texts for window in plain.get_ngrams(text, width)
    ]

    phrase_bytes = substrings(data, phrases.start, phrases.n_windows + width - 1)
    order, is_group_start = build_window_suffix_array(
        phrase_bytes, phrases.trigger - phrases.start, config
    )
    ordered_windows = [windows[n] for n in order]
    assert is_group_start.tolist() == [
        a != b for a, b in zip([None, *ordered_windows], ordered_windows)
    ]
    assert is_group_start.sum() == len(set(windows))
