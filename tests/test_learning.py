"""Tests for the sentence model and abbreviation learning on held-out and synthetic data."""

import random
import re
from itertools import islice, product

import pytest
from pyspark.sql import functions as F

from gistmill.operators import word_tables
from gistmill.operators.abbreviations import learn_abbreviations
from gistmill.operators.dataset import filter_train_split
from gistmill.operators.sentence_model import SentenceModel, extract_boundary_candidates
from gistmill.queries import text as queries
from gistmill.sources.tables import MARKED_ARTICLES
from tests import brute_force as plain
from tests.samples import write_tables
from tests.support import assert_rows, get_shuffled_columns


def split_words_and_markers(text):
    return re.sub("</?(?:sec|s|t)>", r" \g<0> ", text or "").split()


def find_boundary_candidates(abstract):
    """Return `(word_idx, word, is_end)` for each sentence boundary candidate."""
    tokens = split_words_and_markers(abstract)
    words = [
        (w, next_token)
        for w, next_token in zip(tokens, [*tokens[1:], None])
        if w not in plain.MARKERS
    ]
    return [
        (index, word, next_token == "</s>")
        for index, (word, next_token) in enumerate(words)
        if word.rstrip(plain.CLOSERS).endswith(tuple(".!?"))
    ]


def test_every_held_out_candidate_has_a_prediction(spark, tables):
    expected = [
        (row["row_id"], *candidate)
        for row in tables.rows("marked_articles")
        if plain.assign_split(row["pmc_id"]) in ("val", "test")
        for candidate in find_boundary_candidates(row["abstract"])
    ]
    result = tables.run(spark, queries.learn_sentence_boundaries)
    assert result.dtypes[-1] == ("predicted_end", "boolean")
    scored_df = result.dropna(subset="predicted_end").drop("predicted_end")
    assert_rows(
        scored_df, expected, "row_id bigint, word_idx int, word string, is_end boolean"
    )


def test_model_outperforms_rule_baseline_on_held_out_abstracts(spark, generated):
    large_dataset_dir = generated.folder.parent / "sf0.1"
    rows = queries.learn_sentence_boundaries(spark, str(large_dataset_dir)).collect()
    model_errors = sum(row.predicted_end != row.is_end for row in rows)
    rule_errors = sum(plain.ends_sentence(row.word) != row.is_end for row in rows)
    assert len(rows) >= 500
    assert model_errors < rule_errors / 4


def test_predictions_do_not_use_sentence_markers(spark, generated, tmp_path):
    marked_df = MARKED_ARTICLES.read(spark, generated.folder)
    SentenceModel.fit(extract_boundary_candidates(marked_df, "abstract")).save(tmp_path)
    model = SentenceModel.load(spark, tmp_path)

    def predict_boundaries(df):
        return model.predict(
            extract_boundary_candidates(df, "abstract", "row_id")
        ).drop("is_end")

    unlabeled_df = marked_df.withColumn(
        "abstract", F.regexp_replace("abstract", "</?s>", " ")
    )
    assert_rows(
        predict_boundaries(unlabeled_df), predict_boundaries(marked_df).collect()
    )


def test_model_tokenizes_only_sentence_ending_periods(spark):
    labeled = "<s>Prof. Li saw approx. 5 as did Wu et al. </s> <s>We left. </s> <s>So. </s> <s>No"
    rows = [(1, labeled, "Ask Prof. Wu et al. They took approx. 3 mg. Done")]
    articles_df = spark.createDataFrame(
        rows, "n int, abstract string, full_text string"
    )
    model = SentenceModel.fit(extract_boundary_candidates(articles_df, "abstract"))
    tokenized = model.process_articles(articles_df).first().processed_full_text
    assert tokenized == "ask prof. wu et al . they took approx. 3 mg . done"


def tokenize_with_boundaries(text, end_indices):
    """Tokenize text using its existing spacing, ending sentences at the given word indices."""
    chunks, end_chunk_indices, n_words = [], set(), 0
    for chunk in text.split():
        chunks.append("")
        for token in filter(None, re.split("(</?(?:sec|s|t)>)", chunk)):
            if len(chunks) - 1 in end_chunk_indices:
                chunks.append("")
            chunks[-1] += token
            if token not in plain.MARKERS:
                end_chunk_indices |= (
                    {len(chunks) - 1} if n_words in end_indices else set()
                )
                n_words += 1
    return plain.process(" ".join(chunks), ends=end_chunk_indices)


def test_model_and_rule_tokenization_differ_only_in_periods(spark, generated):
    def collect_without_periods(query):
        rows = query(spark, str(generated.folder.parent / "sf0.1")).collect()
        # Splitting off a period can expose a suffix such as "n't", which also becomes a token.
        pattern = re.compile(r" ?\. ?| (?=n't|')|(?<=can) (?=not)")
        return {
            row.row_id: [pattern.sub("", text or "") for text in row[2:]]
            for row in rows
        }

    model_texts = collect_without_periods(queries.tokenize_with_sentence_model)
    rule_texts = collect_without_periods(queries.process_articles)
    assert [
        row_id for row_id in rule_texts if model_texts[row_id] != rule_texts[row_id]
    ] == []


def test_small_model_avoids_text_shuffle_and_matches_large_model_path(
    spark, generated, tmp_path, monkeypatch, capsys
):
    marked_df = MARKED_ARTICLES.read(spark, generated.folder)
    SentenceModel.fit(extract_boundary_candidates(marked_df, "abstract")).save(tmp_path)
    model = SentenceModel.load(spark, tmp_path)
    row_wise_df = model.process_articles(marked_df)
    assert not get_shuffled_columns(row_wise_df, capsys) & {"abstract", "full_text"}
    monkeypatch.setattr(word_tables, "MAX_SHARED_ENTRIES", 0)
    assert_rows(model.process_articles(marked_df), row_wise_df.collect())


def test_tokenize_with_sentence_model(spark, tables):
    marked_df = MARKED_ARTICLES.read(spark, tables.folder)
    model = SentenceModel.fit(
        extract_boundary_candidates(filter_train_split(marked_df), "abstract")
    )
    expected = {
        row["row_id"]: [row["pmc_id"]] for row in tables.rows("marked_articles")
    }
    for column in ("abstract", "full_text"):
        predictions = model.predict(
            extract_boundary_candidates(marked_df, column, "row_id")
        ).collect()
        boundaries = [
            (row.row_id, row.word_idx) for row in predictions if row.predicted_end
        ]
        for row in tables.rows("marked_articles"):
            end_indices = {
                index for row_id, index in boundaries if row_id == row["row_id"]
            }
            expected[row["row_id"]].append(
                row[column] and tokenize_with_boundaries(row[column], end_indices)
            )
    result = tables.run(spark, queries.tokenize_with_sentence_model)
    assert_rows(result, [(row_id, *values) for row_id, values in expected.items()])


def generate_synthetic_bodies(n_sentences):
    """Generate article bodies with three abbreviations and some potential false positives."""
    rng = random.Random(6)
    common_words = "the of rat cell dose was in and we saw level high no low".split()
    sentences = []
    for _ in range(n_sentences):
        words = rng.choices(common_words, k=12)
        words[5] = rng.choice(
            ["approx. 5", "(i.v.)", "Prof. Abel", "no. 3", "rat", "rat"]
        )
        words[7] = rng.choices([words[7], "approx", "respectively"], [200, 1, 1])[0]
        words[-1] = rng.choices([words[-1], "respectively"], [9, 1])[0]
        sentences.append(f"We {' '.join(words)}.")
    return [
        (f"<sec> {' '.join(sentences[n : n + 10])} </sec>",)
        for n in range(0, n_sentences, 10)
    ]


@pytest.mark.parametrize("n_sentences", [300, 60_000])
def test_learns_injected_abbreviations_in_small_and_large_corpora(spark, n_sentences):
    bodies_df = spark.createDataFrame(
        [*generate_synthetic_bodies(n_sentences), (None,)], "full_text string"
    )
    abbreviations_df = learn_abbreviations(bodies_df)
    assert_rows(
        abbreviations_df.select("abbreviation"), [("approx",), ("i.v",), ("prof",)]
    )


def get_known_abbreviations(spark, tables):
    learned_rows = tables.run(spark, queries.learn_abbreviations).collect()
    return {*plain.ABBREVIATIONS, *(row.abbreviation for row in learned_rows)}


def test_preserves_periods_for_thousands_of_abbreviations(spark, tmp_path):
    abbreviations = [
        "".join(letters) for letters in islice(product("bcdfghjklmnpq", repeat=3), 2000)
    ]
    bodies = [
        f"the dose of it was {word}. five and so it went on and on ."
        for word in abbreviations
    ]
    rows = [
        {"row_id": n, "full_text": f"{body[:-2]}. " * 9}
        for n, body in enumerate(bodies)
    ]
    write_tables(tmp_path, {"marked_articles": rows})
    result = queries.tokenize_with_learned_abbreviations(spark, str(tmp_path))
    assert_rows(
        result.select("processed_full_text"), [(" ".join([b] * 9),) for b in bodies]
    )


def test_abbreviations_learned_from_bodies_improve_abstract_sentence_splitting(
    spark, generated
):
    known_abbreviations = get_known_abbreviations(spark, generated)
    candidates = [
        c
        for row in generated.rows("marked_articles")
        for c in find_boundary_candidates(row["abstract"])
    ]

    def count_errors(abbreviations):
        return sum(
            plain.ends_sentence(word, abbreviations) != is_end
            for _, word, is_end in candidates
        )

    assert count_errors(known_abbreviations) < count_errors(plain.ABBREVIATIONS) * 0.7


def test_tokenize_with_learned_abbreviations(spark, tables):
    abbreviations = get_known_abbreviations(spark, tables)
    text_columns = ("abstract", "full_text")
    expected = [
        (
            row["row_id"],
            row["pmc_id"],
            *(plain.process(row[c], abbreviations) for c in text_columns),
        )
        for row in tables.rows("marked_articles")
    ]
    assert_rows(
        tables.run(spark, queries.tokenize_with_learned_abbreviations), expected
    )
