import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gistmill.llm.arrays import mix64
from gistmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from gistmill.llm.queries import near_duplicate_groups
from gistmill.llm.shingles import find_similar_pairs, similarity_sketches
from tests.llm import plain
from tests.llm.corpora import create_documents_df, replace_words, generate_prose
from tests.support import NO_BROADCAST_CONF, assert_rows, configured

SHORT_TEXTS = st.text("abcdef", max_size=9).map(" ".join)


def test_groups_match_brute_force(spark, corpus):
    assert_rows(
        corpus.run(spark, near_duplicate_groups),
        plain.near_duplicates(corpus.texts(), 2),
        "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    )


def test_splitting_large_buckets_into_blocks_preserves_matches(spark):
    rng = random.Random(0)
    texts = [
        replace_words(generate_prose(0), *rng.sample(range(60), rng.randint(2, 7)))
        for _ in range(150)
    ]
    overlapping_texts = [
        f"{generate_prose(0)} {generate_prose(n, 25)}" for n in range(1, 40)
    ]
    docs = list(enumerate(overlapping_texts + texts))
    expected = plain.near_duplicates(docs, 2)
    assert 60 < sum(is_kept for *_, is_kept in expected) < 180
    with configured(spark, NO_BROADCAST_CONF):
        result_df = find_near_duplicates(
            create_documents_df(spark, docs), SimilarityConfig(2, block_shingles=6000)
        )
        assert_rows(result_df.drop("text"), expected)


def test_threshold_is_inclusive_and_identical_rows_are_deduplicated(spark):
    docs = [
        (1, "a b c d e"),
        (2, "a b c d"),
        (3, "p q r s"),
        (4, "p q r"),
        (4, "p q r"),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, docs), SimilarityConfig(shingle_words=1)
    )
    assert_rows(deduplicated_df, set(docs) - {(2, "a b c d")})


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = mix64(np.arange(100 * 4 * size // 3, dtype=np.uint64)).reshape(100, -1)
    a, b = (
        similarity_sketches(subset.ravel(), np.full(100, size), 252)
        for subset in (elements[:, :size], elements[:, -size:])
    )
    assert a.max() < np.iinfo(np.uint64).max
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.15 * (0.25 / 252) ** 0.5


@given(st.lists(st.tuples(SHORT_TEXTS, st.integers(0, 20)), min_size=1))
def test_similar_pairs_yield_same_components_as_all_pairs_comparison(rows):
    texts, groups = zip(*rows)
    shingle_sets = [plain.get_shingles(text, 1) for text in texts]
    pairs = [*combinations(range(len(rows)), 2)]
    same_group_pairs = [(a, b) for a, b in pairs if groups[a] == groups[b]]
    similar_pairs = [
        (a, b) for a, b in pairs if plain.are_similar(shingle_sets[a], shingle_sets[b])
    ]
    edges = list(
        find_similar_pairs(pa.array(texts), np.array(groups), 1, Fraction(4, 5))
    )
    assert len(edges) < len(rows)
    assert all(plain.are_similar(shingle_sets[a], shingle_sets[b]) for a, b in edges)
    components = plain.find_connected_components(len(rows), same_group_pairs + edges)
    assert components == plain.find_connected_components(
        len(rows), same_group_pairs + similar_pairs
    )
