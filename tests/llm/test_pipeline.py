from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from gistmill.llm.quality import judge_quality
from gistmill.llm.tables import BYTE_TOKENIZER, read_documents, tokenizer_file
from gistmill.storage.workspace import materialize
from tests.llm import plain
from tests.llm.corpora import FOOTER, QUESTION, Corpus, replace_words, generate_prose
from tests.llm.test_frames import with_conflicting_columns


def test_pipeline_matches_brute_force(spark, corpus):
    quality_rows = judge_quality(
        corpus.run(spark, read_documents), language="lang"
    ).collect()
    docs = [(row.doc_id, row.text) for row in quality_rows if row.kept]
    docs = list({row[:2] for row in plain.remove_common_lines(docs)})
    docs = [
        doc
        for doc, (*_, is_kept) in zip(docs, plain.near_duplicates(docs, 5))
        if is_kept
    ]
    contamination = plain.find_contamination(
        docs, corpus.rows("benchmark", "item_id", "text")
    )
    docs = [
        doc
        for doc, (_, n_words, matched_positions, _) in zip(docs, contamination)
        if not 20 * len(matched_positions) >= n_words > 0
    ]

    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER)))
    rows = corpus.run(spark, corpus_pipeline.run).collect()
    expected = Counter(
        (doc_id, *reference_tokenizer.encode(text).ids) for doc_id, text in docs
    )
    assert Counter((row.doc_id, *row.token_ids) for row in rows) == expected
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_each_stage_takes_effect_and_preserves_schema(spark, tmp_path):
    texts = [
        "too short",
        f"{generate_prose(1, 200)}\n{FOOTER}",
        f"{replace_words(generate_prose(1, 200), 7)}\n{FOOTER}",
        f"{generate_prose(2)} {QUESTION}\n{FOOTER}",
    ]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    corpus = Corpus.write(tmp_path, {"documents": rows, "benchmark": [(1, QUESTION)]})
    docs, doc_ids_per_stage = (
        with_conflicting_columns(corpus.run(spark, read_documents)),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_per_stage == [[1, 2, 3], [1, 2, 3], [1, 3], [1]]
    assert docs.select("text", "n_chars").first() == (
        generate_prose(1, 200),
        len(generate_prose(1, 200)),
    )
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).first().round_trips
