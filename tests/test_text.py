"""Tests for word splitting, sentence splitting and tokenization."""

import random
import sys
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from gistmill.functions.expressions import value_counts
from gistmill.functions.sentences import sentences
from gistmill.functions.text import (
    WHITE_SPACE,
    collapse_spaces,
    strip,
    extract_tokens,
    words,
)
from gistmill.functions.tokenizer import tokenize, tokenize_marked
from gistmill.queries import text as queries
from tests import brute_force as plain
from tests.support import assert_rows

# Fragments with special tokenization rules, concatenated at random to build test inputs.
TEXT_FRAGMENTS = [
    *"....,:--?!;@%&()[]{}<>\"\"''”’`/",
    *"    \n\xa0",
    *"aK7éΣİ\U0001d400\U0001f600",
]
TEXT_FRAGMENTS += [
    "e.g",
    "I.E",
    "al",
    "vs",
    "Fig",
    "dr",
    "n't",
    "'s",
    "'LL",
    "'ve",
    "cannot",
    "Cannot",
]
TEXT_FRAGMENTS += ["word", "sec", "s", "T", "<s>", "</s>", "<t>", "</SEC>", "< t >"]


def column():
    return F.col("text")


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def generate_random_texts(seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))) for _ in range(60_000)
    ]


def test_tokenizer_matches_hand_computed_tokens(spark):
    cases = {
        "It fell 3.5% (n=1,200).": "it fell 3.5 % ( n=1,200 ) .",
        "We don't re-test.": "we do n't re-test .",
        'He said "no." Li et al.': "he said `` no . '' li et al.",
        "I cannot--wait...": "i can not -- wait ...",
        "a < T > b": "a <t> b",
        "<s><t>Aim</t> We re-test. </s>": "<s> <t> aim </t> we re-test . </s>",
        " \n": "",
        None: None,
    }
    assert_rows(
        texts(spark, cases).select("text", tokenize_marked(column())), cases.items()
    )


def test_tokenizer_matches_reference_on_random_text(spark):
    values = generate_random_texts(1)
    result = texts(spark, values).select(
        "text", tokenize(column()), tokenize_marked(column())
    )
    assert_rows(
        result,
        [(value, plain.tokenize(value), plain.process(value)) for value in values],
    )


def test_sentence_and_token_splits_match_reference_on_random_text(spark):
    values = generate_random_texts(2)
    split_exprs = sentences(collapse_spaces(column())), extract_tokens(column())
    result = texts(spark, values).select(
        "text", *(F.array_join(expr, "|") for expr in split_exprs)
    )
    expected = [
        (v, "|".join(plain.split_sentences(v)), "|".join(plain.tokens(v)))
        for v in values
    ]
    assert_rows(result, expected)


def test_whitespace_classification_matches_unicode(spark):
    characters = [
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    ]
    control_chars = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"
    whitespace = [
        c for c in characters if c in control_chars or unicodedata.category(c)[0] == "Z"
    ]
    assert list(WHITE_SPACE) == whitespace
    text = WHITE_SPACE + "x".join(characters) + WHITE_SPACE
    exprs = [function(column()) for function in (words, collapse_spaces, strip)]
    row = texts(spark, [text]).select(*exprs).first()
    assert tuple(row) == (text.split(), " ".join(text.split()), text.strip())


def test_collapses_whitespace_runs_of_any_length(spark):
    separators = [
        " " * n + extra + " " * (n % 3)
        for n in range(1, 12)
        for extra in ("", "\n", "\xa0 \t")
    ]
    result = texts(spark, [f"{sep}a{sep}b{sep}" for sep in separators]).select(
        collapse_spaces(column())
    )
    assert_rows(result.distinct(), [("a b",)])


def test_abbreviations_are_configurable(spark):
    abbreviations = ("approx", "éd", "i.v")
    result = texts(spark, ["Approx. ÉD. (i.v.) ixv. et al."]).select(
        tokenize(column(), abbreviations)
    )
    assert result.first()[0] == "approx. éd. ( i.v. ) ixv . et al ."


def test_long_runs_avoid_excessive_backtracking_and_stack_overflow(spark):
    values = [
        fragment * 100_000
        for fragment in (".", ")", '"', "'", " é", "\n", ".)", "<s>", "é")
    ]
    values.append("a." + ")" * 100_000 + "b")
    result = texts(spark, values).select(
        tokenize_marked(column()), F.size(words(column()))
    )
    assert_rows(
        result, [(plain.process(value), len(value.split())) for value in values]
    )


def test_value_counts(spark):
    values = ["", "a", "b a b c b a"]
    rows = texts(spark, values).select("text", value_counts(words(column()))).collect()
    assert {text: dict(counts) for text, counts in rows} == {
        v: Counter(v.split()) for v in values
    }


def test_tokenize_words(spark, tables):
    tokenized = [
        (row["doc_id"], plain.tokenize(row["text"])) for row in tables.rows("documents")
    ]
    assert_rows(
        tables.run(spark, queries.tokenize_words),
        [
            (doc_id, text, None if text is None else len(text.split()))
            for doc_id, text in tokenized
        ],
        "doc_id bigint, tokenized string, n_tokens int",
    )


def test_restore_markers(spark, tables):
    expected = [
        (row["row_id"], plain.tokenize(row["abstract"]), plain.process(row["abstract"]))
        for row in tables.rows("marked_articles")
    ]
    result = tables.run(spark, queries.restore_markers)
    assert_rows(result, expected, "row_id bigint, tokenized string, restored string")


def test_process_articles(spark, tables):
    expected = [
        (
            row["row_id"],
            row["pmc_id"],
            *map(plain.process, (row["abstract"], row["full_text"])),
        )
        for row in tables.rows("marked_articles")
    ]
    assert_rows(
        tables.run(spark, queries.process_articles),
        expected,
        "row_id bigint, pmc_id string, processed_abstract string, processed_full_text string",
    )
