import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gistmill.llm.bpe import build_lexicon, decode_ids, encode_texts
from gistmill.llm.byte_bpe import ByteBpe
from gistmill.llm.lexicon import Lexicon
from gistmill.llm.queries import bpe_round_trip
from gistmill.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from tests.llm import plain
from tests.llm.corpora import create_documents_df
from tests.support import assert_rows

TOKENIZER_PATH = tokenizer_file(BYTE_TOKENIZER)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
OURS = ByteBpe(TOKENIZER_PATH.read_text("utf-8"))

TEXT_FRAGMENTS = [
    *"' ' s t re ve m ll d S a é 1 ² ! <|endoftext|> <|".split(),
    *"  \n\t\xa0\x1c\x85",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


def test_round_trip_matches_reference_tokenizer(spark, corpus):
    def compute_expected(text):
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        decoded = LIBRARY.decode(ids, skip_special_tokens=False)
        return len(ids), plain.hash_list(ids), plain.sha256(decoded)

    assert_rows(
        corpus.run(spark, bpe_round_trip),
        [(doc_id, *compute_expected(text)) for doc_id, text in corpus.texts()],
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )


@settings(max_examples=600)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_split_and_merge_match_reference_tokenizer(texts):
    words, offsets = OURS.split(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        ids = OURS.merge_all(words[start:end]).flatten().to_pylist()
        assert ids == LIBRARY.encode(text, add_special_tokens=False).ids


WORDS = st.text("abc", max_size=5).map(str.encode)


@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_lexicon_lookup_matches_source_mapping(entries, extra_words):
    query_words = [*entries, *extra_words]
    is_known, ids = Lexicon.compile(entries.items()).look_up(
        pa.array(query_words, pa.binary())
    )
    assert is_known.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == [entries[word] for word in query_words if word in entries]


def test_memory_mapped_lexicon_shares_suffixes(tmp_path):
    stems = {b"b": 1, b"t": 2, b"w": 3}
    suffixes = {b"alked": [7, 8], b"alking": [7, 9]}
    entries = [
        (stem + suffix, [i, *ids])
        for stem, i in stems.items()
        for suffix, ids in suffixes.items()
    ]
    with pa.OSFile(str(tmp_path / "lexicon"), "wb") as stream:
        Lexicon.compile(entries).save(stream)
    allocated_before = pa.total_allocated_bytes()
    lexicon = Lexicon.map_file(str(tmp_path / "lexicon"))
    assert pa.total_allocated_bytes() <= allocated_before
    # Expected states: start, stem, a, l, k, e, i, n, end of word, and final.
    assert lexicon.n_states == 10
    assert lexicon.look_up(pa.array([b"talking"]))[1].to_pylist() == [[2, 7, 9]]


def test_lexicon_contains_most_frequent_words_and_preserves_ids(spark):
    lexicon = build_lexicon(
        create_documents_df(spark, [(1, " cat cat cat dog dog owl owl elk")]),
        TOKENIZER_PATH,
        2,
    )
    is_known, _ = lexicon.look_up(pa.array([b" cat", b" dog", b" owl", b" elk"]))
    assert is_known.tolist() == [True, True, False, False]
    text = "A cat, two cats and a dog."
    encoded_df = encode_texts(
        create_documents_df(spark, [(1, text)]), TOKENIZER_PATH, lexicon
    )
    assert encoded_df.first().token_ids == LIBRARY.encode(text).ids


def test_decode_ids_handles_edge_cases(spark):
    id_lists = [[15496, 50256], [], None, [127], [15496, None, -1, 10**6]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, token_ids array<int>")
    decoded = [
        row.decoded for row in decode_ids(df, TOKENIZER_PATH).orderBy("n").collect()
    ]
    assert decoded == ["Hello<|endoftext|>", "", "", LIBRARY.decode([127]), "Hello"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(tokenizer_file(WORD_TOKENIZER).read_text("utf-8"))
