"""Tests for corpus reports against a brute-force reference and estimates against error bounds."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

from gistmill.operators import estimates
from gistmill.plans import released
from gistmill.queries import reports
from tests import brute_force as plain
from tests.samples import EDGE_CASE_TABLES
from tests.support import assert_rows, create_input_df

SPLITS = ("train", "val", "test")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def article_tokens(row):
    return plain.tokens(row["processed_abstract"], row["processed_full_text"])


def test_corpus_yield_by_journal(spark, tables):
    expected = []
    pairs = (
        (file["journal"], plain.extract(file["content"]))
        for file in tables.article_files()
    )
    for journal, remaining in group_by_key(pairs).items():
        counts = [len(remaining)]
        for stage in ("parsed", "pmc_id", "abstract", "full_text"):
            remaining = [article for article in remaining if getattr(article, stage)]
            counts.append(len(remaining))
        split_counts = Counter(
            plain.assign_split(article.pmc_id) for article in remaining
        )
        expected.append(
            (
                journal,
                *counts,
                *(split_counts[s] for s in SPLITS),
                len(remaining) / counts[0],
            )
        )
    count_names = "files parsed with_id with_abstract kept train val test".split()
    schema = f"journal string, {', '.join(f'n_{n} bigint' for n in count_names)}, kept_share double"
    assert_rows(tables.run(spark, reports.corpus_yield_by_journal), expected, schema)


def test_markup_text_loss(spark, tables):
    node_stats = []
    for file in tables.article_files():
        root = plain.parse(file["content"])
        for part in ("abstract", "body"):
            if part_node := root and root.first(part):
                prose_nodes = [
                    node
                    for section in part_node.children
                    for node in plain.prose_nodes(section)
                ]
                for node in (part_node, *part_node.below()):
                    if n_chars := sum(
                        not char.isspace() for char in "".join(node.texts)
                    ):
                        node_stats.append(
                            (
                                (part, node.name),
                                (file["path"], n_chars, node not in prose_nodes),
                            )
                        )
    expected = []
    for key, stats in group_by_key(node_stats).items():
        total = sum(s[1] for s in stats)
        lost = sum(s[1] for s in stats if s[2])
        expected.append((*key, len({s[0] for s in stats}), total, lost, lost / total))
    assert_rows(
        tables.run(spark, reports.markup_text_loss),
        expected,
        "part string, tag string, n_files bigint, n_chars bigint, n_lost_chars bigint, "
        "lost_share double",
    )


def test_section_threshold_sweep(spark, tables):
    section_lengths = []
    for file in tables.article_files():
        article = plain.extract(file["content"])
        if article.pmc_id and article.abstract:
            sections = plain.sections(plain.parse(file["content"]), "body")
            section_lengths.append(
                [len(plain.render(section).split()) for section in sections]
            )
    expected = []
    for min_words in (1, 6, 20, 50, 100):
        retained = [
            [n for n in lengths if n >= min_words] for lengths in section_lengths
        ]
        expected.append(
            (
                min_words,
                sum(map(bool, retained)),
                sum(map(len, retained)),
                sum(map(sum, retained)),
            )
        )
    assert expected[1][1] == len(
        plain.extract_complete_articles(tables.article_files())
    )
    assert_rows(
        tables.run(spark, reports.section_threshold_sweep),
        expected,
        "min_words int, n_articles bigint, n_sections bigint, n_words bigint",
    )


def test_reports_duplicate_article_ids(spark, tables):
    files_by_path = {file["path"]: file for file in tables.article_files()}
    complete_articles = plain.extract_complete_articles(files_by_path.values())
    expected = [
        (
            pmc_id,
            plain.assign_split(pmc_id),
            len(paths),
            len({complete_articles[path].fields for path in paths}),
            len({files_by_path[path]["journal"] for path in paths} - {None}),
            max(sorted(paths), key=lambda path: files_by_path[path]["modified_at"]),
        )
        for pmc_id, paths in group_by_key(
            (a.pmc_id, path) for path, a in complete_articles.items()
        ).items()
        if len(paths) > 1
    ]
    assert_rows(
        tables.run(spark, reports.repeated_article_ids),
        expected,
        "pmc_id string, split string, n_files bigint, n_versions bigint, n_journals bigint, "
        "latest_path string",
    )


def test_link_article_versions(spark, tables):
    roots = {
        file["path"]: plain.parse(file["content"]) for file in tables.article_files()
    }
    paths_by_id = group_by_key(
        ((id_type, value.strip().lower()), path)
        for path, root in roots.items()
        for id_type, value in plain.article_ids(root)
        if id_type in ("pmc", "pmid", "doi") and (value or "").strip() not in ("", "0")
    )
    edges = [pair for paths in paths_by_id.values() for pair in pairwise(paths)]
    complete_articles = plain.extract_complete_articles(tables.article_files())
    splits = {
        path: plain.assign_split(article.pmc_id)
        for path, article in complete_articles.items()
    }
    expected = [
        (
            path,
            min(component),
            len(component),
            len({splits[p] for p in component if p in splits}),
        )
        for path, component in plain.find_connected_components(
            [p for p in roots if roots[p]], edges
        ).items()
    ]
    result = tables.run(spark, reports.link_article_versions)
    assert_rows(
        result,
        expected,
        "path string, group_path string, group_size bigint, n_splits int",
    )


def test_audit_id_lists(spark, tables):
    articles = (plain.extract(file["content"]) for file in tables.article_files())
    articles_by_id = group_by_key((a.pmc_id.strip(), a) for a in articles if a.pmc_id)
    expected = []
    for pmc_id, splits in plain.get_splits_by_id(tables.rows("released_ids")).items():
        usable = [
            article for article in articles_by_id[pmc_id] if not article.reject_reason
        ]
        n_moved = sum(
            plain.assign_split(article.pmc_id) not in splits for article in usable
        )
        distinct_splits = sorted(set(splits))
        n_files = len(articles_by_id[pmc_id])
        error_flags = {
            "conflict": len(distinct_splits) > 1,
            "missing": not n_files,
            "rejected": not usable,
        }
        status = next((name for name in error_flags if error_flags[name]), "usable")
        counts = n_files, len(usable), n_moved
        expected.append(
            (pmc_id, len(splits), ",".join(distinct_splits), *counts, status)
        )
    assert_rows(
        tables.run(spark, reports.audit_id_lists),
        expected,
        "pmc_id string, n_lines bigint, listed_splits string, n_files bigint, n_usable bigint, "
        "n_moved bigint, status string",
    )


def test_audit_reports_invalid_id_lines(spark, tmp_path):
    ignored = [("train", None), ("val", "pmc "), ("test", "PMC1"), ("dev", "pmc1")]
    lines_df = spark.createDataFrame(
        [*ignored, ("train", "pmc1")], "split string, id_line string"
    )
    files_df = create_input_df(
        spark, "article_files", EDGE_CASE_TABLES["article_files"][:1]
    )
    assert released.audit_id_lists(files_df, lines_df, tmp_path).count() == 1
    assert_rows(spark.read.parquet(str(tmp_path / "ignored_lines")), ignored)


def test_approx_distinct_tokens(spark, tables):
    tokens_by_group = group_by_key(
        (group, token)
        for row in tables.rows("tokenized_articles")
        for token in article_tokens(row)
        for group in (("journal", row["journal"]), ("corpus", None))
    )
    result = tables.run(spark, reports.approx_distinct_tokens)
    assert result.dtypes[-1] == ("n_distinct", "bigint")
    expected = [(*group, len(tokens)) for group, tokens in tokens_by_group.items()]
    schema = "scope string, journal string, n_tokens bigint"
    assert_rows(result.drop("n_distinct"), expected, schema)
    for scope, journal, _, estimate in result.collect():
        exact_count = len(set(tokens_by_group[scope, journal]))
        assert abs(estimate - exact_count) <= max(5, exact_count * 0.05)


def assert_frequent_terms(result, counts):
    expected_dtypes = [
        ("token", "string"),
        ("est_count", "bigint"),
        ("total_tokens", "bigint"),
    ]
    assert result.dtypes == expected_dtypes
    total, rows = counts.total(), result.collect()
    assert {token for token in counts if counts[token] >= total / 1000} <= {
        r.token for r in rows
    }
    for token, estimate, total_tokens in rows:
        assert total_tokens == total
        assert abs(estimate - counts[token]) <= total / 2000 <= counts[token]


def test_approx_frequent_terms(spark, tables):
    rows = [
        r
        for r in tables.rows("tokenized_articles")
        if plain.assign_split(r["pmc_id"]) == "train"
    ]
    counts = Counter(token for row in rows for token in article_tokens(row))
    assert_frequent_terms(tables.run(spark, reports.approx_frequent_terms), counts)


def test_finds_frequent_terms_in_long_tail_distribution(spark, monkeypatch):
    monkeypatch.setattr(estimates, "TASKS_PER_MERGE", 2)
    counts = Counter({f"rare{n}": 1 for n in range(500_000)})
    counts.update({f"edge{n}": 280 + 5 * n for n in range(100)})
    tokens = list(counts.elements())
    random.Random(3).shuffle(tokens)
    texts = [(" ".join(tokens[n::50]),) for n in range(50)]
    articles_df = spark.createDataFrame(texts, "text string").repartition(5)
    assert_frequent_terms(
        estimates.approx_frequent_terms(articles_df, texts=["text"]), counts
    )


def test_approx_length_quantiles(spark, tables):
    lengths_by_group = group_by_key(
        ((plain.assign_split(row["pmc_id"]), part), len(row[column].split()))
        for row in tables.rows("tokenized_articles")
        for part, column in (
            ("abstract", "processed_abstract"),
            ("body", "processed_full_text"),
        )
        if row["pmc_id"] is not None and row[column] is not None
    )
    result = tables.run(spark, reports.approx_length_quantiles)
    assert result.dtypes[-1] == ("n_tokens", "bigint")
    assert_rows(
        result.drop("n_tokens"),
        [
            (*key, p, len(lengths))
            for key, lengths in lengths_by_group.items()
            for p in (5, 25, 50, 75, 95, 99)
        ],
        "split string, part string, percentile int, n_texts bigint",
    )
    for split, part, percentile, n_texts, n_tokens in result.collect():
        lengths = lengths_by_group[split, part]
        assert n_tokens in lengths
        assert (
            100 * sum(length < n_tokens for length in lengths)
            <= (percentile + 0.5) * n_texts
        )
        assert (
            100 * sum(length <= n_tokens for length in lengths)
            >= (percentile - 0.5) * n_texts
        )
