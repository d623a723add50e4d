"""Small hand-computed test cases for queries that are otherwise checked only against SQL."""

import pytest

from gistmill.queries.catalog import QUERIES
from tests.samples import VAL_ID, write_tables
from tests.support import assert_rows

ARTICLE_COLUMNS = (
    "row_id",
    "journal",
    "pmc_id",
    "processed_abstract",
    "processed_full_text",
)
ARTICLES = [
    (1, "j", "1001", "<sec> <s> <t> Aim </t> b b </s> </sec>", "a\u00a0B"),
    (2, "j", "1001", None, "<sec> x <sec> <t> aim </t> </sec> <sec> b </sec>"),
    (3, None, VAL_ID, "", "z b z"),
    (4, "j", None, "a", None),
]
VOCABULARY_LINES = ["b 0", "<t> 1", "</t>\t2\r", "b 3", "x 1", "a -4", None, "AIM 5"]
MANIFEST = ["a.nxml", "gone.nxml", "a.nxml", "", None, "c.jpg", "A.nxml"]

TABLES = {
    "tokenized_articles": [dict(zip(ARTICLE_COLUMNS, row)) for row in ARTICLES],
    "released_vocab": [
        {"line_no": n, "vocab_line": v} for n, v in enumerate(VOCABULARY_LINES, 1)
    ],
    "manifest_lines": [
        {"line_no": n, "path": path} for n, path in enumerate(MANIFEST, 1)
    ],
    "article_files": [
        {"path": path} for path in ("a.nxml", "b.nxml", "c.jpg", "d.jpg")
    ],
    "documents": [
        {"doc_id": 1, "text": "b A, a\tB"},
        {"doc_id": 2, "text": "é a"},
        {"doc_id": 3},
    ],
}

TOKENS = {
    1: "<sec> <s> <t> aim </t> b b </s> </sec> a b",
    2: "<sec> x <sec> <t> aim </t> </sec> <sec> b </sec>",
    3: "z b z",
    4: "a",
}

EXPECTED = {
    "article_tokens": [
        (row_id, *token)
        for row_id, text in TOKENS.items()
        for token in enumerate(text.split())
    ],
    "parse_marked_sections": [
        (1, "abstract", 0, "aim", "aim b b", 3, 1),
        (2, "body", 0, "aim", "aim", 1, 0),
        (2, "body", 1, None, "b", 1, 0),
    ],
    "term_counts": [
        *[(token, 4, 2) for token in ("<sec>", "b")],
        ("</sec>", 3, 2),
        *[(token, 2, 2) for token in ("<t>", "</t>", "aim")],
        *[(token, 1, 1) for token in ("<s>", "</s>", "a", "x")],
    ],
    # The vocabulary is b, </t>, <t>, aim, a, x.
    "count_vectors": [
        *[(1, 0, 3), (1, 1, 1), (1, 2, 1), (1, 3, 1), (1, 4, 1)],
        *[(2, 0, 1), (2, 1, 1), (2, 2, 1), (2, 3, 1), (2, 5, 1)],
        *[(3, 0, 1), (4, 4, 1)],
    ],
    "top_terms": [("a", 2, 0), ("b", 2, 1), ("a,", 1, 2), ("é", 1, 3)],
    "load_vocabulary": [
        (1, "b", 0, "ok"),
        (2, "<t>", 1, "ok"),
        (3, "</t>", 2, "ok"),
        (4, "b", 3, "repeated_token"),
        (5, "x", 1, "repeated_id"),
        (6, None, None, "malformed"),
        (7, None, None, "malformed"),
        (8, "AIM", 5, "ok"),
    ],
    "unknown_terms_by_journal": [
        ("j", "a", 2, 2, 0),
        ("j", "aim", 2, 2, 1),
        ("j", "x", 1, 1, 2),
        (None, "z", 2, 1, 0),
    ],
    "reconcile_manifest": [
        ("a.nxml", "listed", 2, 1),
        ("b.nxml", "unlisted", 0, None),
        ("c.jpg", "other_file", 1, 6),
        ("gone.nxml", "missing", 1, 2),
        ("A.nxml", "missing", 1, 7),
    ],
    "dataset_statistics": [
        ("train", "abstract", 1, 3, 3.0, 0.0, 3, 1.0, 1.0),
        ("train", "body", 2, 5, 2.5, 0.5, 3, 1.5, 0.0),
        ("val", "abstract", 1, 0, 0.0, 0.0, 0, 0.0, 0.0),
        ("val", "body", 1, 3, 3.0, 0.0, 3, 0.0, 0.0),
    ],
    "section_title_counts": [
        ("abstract", "aim", 1, 1, 1, 3.0),
        ("body", "aim", 1, 1, 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("traced")
    write_tables(data_dir, TABLES)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, data, name):
    assert_rows(QUERIES[name](spark, data), EXPECTED[name])


def test_known_id_maps_to_expected_bucket(spark, data):
    result = QUERIES["split_dataset"](spark, data).filter("row_id = 1")
    assert_rows(result.select("bucket", "split"), [(4277, "train")])
