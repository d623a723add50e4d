import pytest

from gistmill.llm.quality import Rule, judge_quality, drop_low_quality
from gistmill.llm.queries import quality_verdicts
from tests.llm import plain
from tests.llm.corpora import create_documents_df, generate_prose
from tests.support import assert_rows


def test_counts_match_brute_force(spark, corpus):
    result_df = corpus.run(spark, quality_verdicts)
    assert_rows(
        result_df.drop("kept", "failed_rules"),
        [
            (doc_id, *plain.compute_quality_metrics(text))
            for doc_id, text in corpus.texts()
        ],
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean",
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_verdicts_match_quality_labels(spark, generated_corpus):
    labels = dict(generated_corpus.rows("labels", "doc_id", "quality"))
    rows = (
        generated_corpus.run(spark, quality_verdicts)
        .filter("NOT base_failed")
        .collect()
    )
    label_matches = [
        row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_each_rule_flags_only_its_target_defect(spark):
    lines = [generate_prose(n, 10) for n in range(6)]
    cases = {
        "": generate_prose(0),
        "too_short": generate_prose(0, 19),
        "odd_word_length": generate_prose(0)
        .replace("e", "e" * 90)
        .replace("th" + "e" * 90, "the"),
        "many_symbols": generate_prose(0) + " #*$%&|<>",
        "few_stop_words": generate_prose(0).replace(" the ", " thy "),
        "shouting": generate_prose(0).upper(),
        "echoed_words": " ".join(
            f"{word} {word}" for word in generate_prose(0).split()
        ),
        "repeated_passages": f"{generate_prose(0)} {generate_prose(0)}",
        "repeated_lines": "\n".join([generate_prose(0), *["read more"] * 4]),
        "bullet_list": "\n".join(f" • {line}" for line in lines),
        "teaser_lines": "\n".join(f"{line}... " for line in lines),
    }
    quality_rows = (
        judge_quality(create_documents_df(spark, enumerate(cases.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [",".join(row.failed_rules) for row in quality_rows] == list(cases)


def test_stop_word_rule_applies_only_to_configured_languages(spark):
    text = generate_prose(0).replace(" the ", " thy ")
    rows = [(text, "en"), (text, "fi"), (text, None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert_rows(
        drop_low_quality(docs, language="lang").select("lang"), [("fi",), (None,)]
    )


def test_custom_rules_replace_defaults(spark):
    docs = create_documents_df(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    assert_rows(drop_low_quality(docs, [Rule("pair", "n_words", 2, 2)]), [(1, "a b")])
    assert drop_low_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="No such signal"):
        judge_quality(docs, [Rule("typo", "n_wrods")])
