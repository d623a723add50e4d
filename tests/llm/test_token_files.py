import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gistmill.llm.queries import token_file_round_trip
from gistmill.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from gistmill.llm.token_files import (
    TokenFileLayout,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from gistmill.llm.word_encoder import WordEncoder, read_tokenizer_json
from gistmill.storage.location import resolve_location
from tests.llm.corpora import create_documents_df, generate_prose
from tests.llm.test_bpe import TEXTS
from tests.support import assert_rows

TOKENIZER_PATH = tokenizer_file(WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))


def get_expected_token_ids(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def test_token_files_contain_reference_ids_in_order(spark, corpus):
    result_df = corpus.run(spark, token_file_round_trip)
    encoded = [
        (doc_id, get_expected_token_ids(text)) for doc_id, text in corpus.texts()
    ]
    assert_rows(
        result_df.drop("start"),
        [
            (i, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
            for i, ids in encoded
        ],
        "doc_id bigint, n_tokens bigint, ids_crc32 bigint",
    )
    rows = sorted(result_df.collect(), key=lambda row: row.start)
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_word_encoder_matches_reference_tokenizer(name):
    path = tokenizer_file(name)
    encoder = WordEncoder(read_tokenizer_json(path))
    reference_tokenizer = Tokenizer.from_file(str(path))

    @given(st.lists(TEXTS, max_size=4))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:end].tolist()
                == reference_tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_ids_match()


def test_sequences_have_fixed_length_and_reads_are_zero_copy(spark, tmp_path):
    docs = [(n, generate_prose(n, n % 17) + " ##") for n in range(40)]
    layout = TokenFileLayout(
        sequence_length=8, batch_sequences=3, file_tokens=150, pad_id=1
    )
    write_token_files(
        create_documents_df(spark, docs[::-1]), tmp_path, TOKENIZER_PATH, 2, layout
    )
    # Simulate a partial file left by a failed write attempt.
    (tmp_path / "part-000000-stray.arrow").write_bytes(b"ARROW1")

    doc_rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in doc_rows] == [
        (n, get_expected_token_ids(text)) for n, text in docs
    ]

    sequences = TokenSequences(resolve_location(tmp_path))
    allocated_before = pa.total_allocated_bytes()
    rows = list(sequences)
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(list(tmp_path.glob("*.arrow"))) > 5
    assert {
        len(row[name]) for row in rows for name in ("input_ids", "attention_mask")
    } == {8}
    unpadded_ids = [
        n
        for row in rows
        for n in row["input_ids"].filter(row["attention_mask"]).to_pylist()
    ]
    assert unpadded_ids == [n for _, text in docs for n in get_expected_token_ids(text)]
    assert all(row["start_mask"].true_count == len(row["doc_ids"]) for row in rows)

    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, docs), tmp_path, TOKENIZER_PATH, 2)


def test_large_token_ids_use_32_bits(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, None)]), tmp_path, TOKENIZER_PATH, 70_000
    )
    assert read_token_files(spark, tmp_path).first().token_ids == [70_000]


def test_read_rejects_incomplete_output_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, tmp_path)
