"""Encode and decode a corpus with byte-level BPE, using a precomputed lexicon of frequent words.

Merging dominates the cost of BPE, and a small set of words makes up most of a corpus. The most
frequent words are therefore merged once and compiled into a transducer that every worker
memory-maps. Other words fall back to regular merging: the lexicon affects speed, never token ids.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.arrays import WordCache, iter_chunk_slices, list_array
from gistmill.llm.byte_bpe import ByteBpe
from gistmill.llm.frames import apply_arrow_udf, extend, cache_per_worker
from gistmill.llm.lexicon import MAX_WORD_BYTES, Lexicon
from gistmill.operators.vocabulary import top_terms
from gistmill.storage.workspace import materialize, new_work_folder, work_scope

LEXICON_WORDS = 200_000

# Words outside the lexicon are rare, so a larger cache would have little benefit.
_CACHE_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20


def build_lexicon(
    docs: DataFrame, tokenizer_file: str | os.PathLike, n_words: int = LEXICON_WORDS
) -> Lexicon:
    """Build a lexicon of the `n_words` most frequent words that occur at least twice.

    Ties are broken by byte order. The lexicon works with any corpus, but only with this tokenizer.
    """
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                words, _ = get_tokenizer().split(batch["text"][chunk])
                yield pa.record_batch(words.value_counts().flatten(), ["token", "n"])

    counts_df = docs.select(_valid_text()).mapInArrow(
        count_words, "token binary, n bigint"
    )
    by_token = counts_df.filter(F.length("token") <= MAX_WORD_BYTES).groupBy("token")
    repeated_df = by_token.agg(F.sum("n").alias("term_count")).filter(
        F.col("term_count") > 1
    )
    with work_scope():
        top_words_df = top_terms(materialize(repeated_df, "word-counts"), n_words)
        words = top_words_df.select("token").toArrow()["token"].to_pylist()
    merge = ByteBpe(Path(tokenizer_file).read_text("utf-8")).merge
    return Lexicon.compile((word, merge(word)) for word in words)


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    lexicon: Lexicon | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, adding a `decoded` column if `round_trip` is set.

    The ids match the output of the `tokenizers` library without added special tokens, truncation
    or padding. A special token that appears literally in a text is encoded as its id. Null text is
    treated as empty, and each row is encoded independently, regardless of its id. By default the
    lexicon is built from `docs`.
    """
    spark = docs.sparkSession
    get_tokenizer = _broadcast_tokenizer(spark, tokenizer_file)
    lexicon_name = _distribute_lexicon(
        spark, lexicon or build_lexicon(docs, tokenizer_file)
    )
    get_lexicon = cache_per_worker(
        spark, lambda: Lexicon.map_file(SparkFiles.get(lexicon_name))
    )
    get_cache = cache_per_worker(
        spark, lambda: WordCache(get_tokenizer().merge_all, _CACHE_BYTES)
    )

    def encode(texts: pa.Array) -> list:
        words, offsets = get_tokenizer().split(texts)
        encoded = words.dictionary_encode()
        is_known, known_ids = get_lexicon().look_up(encoded.dictionary)
        fallback_ids = get_cache().of_distinct(encoded.dictionary.filter(~is_known))
        indices = (
            np.where(is_known, is_known.cumsum(), len(known_ids) + (~is_known).cumsum())
            - 1
        )
        ids_by_word = pa.concat_arrays([known_ids, fallback_ids]).take(
            indices[encoded.indices.to_numpy()]
        )
        ids = list_array(ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets])
        return [ids, get_tokenizer().decode(ids)] if round_trip else [ids]

    schema = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return extend(
        docs, apply_arrow_udf(encode, schema, _valid_text(), chunk_bytes=_CHUNK_BYTES)
    )


def decode_ids(df: DataFrame, tokenizer_file: str | os.PathLike) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    get_tokenizer = _broadcast_tokenizer(df.sparkSession, tokenizer_file)
    decoded = apply_arrow_udf(
        lambda ids: [get_tokenizer().decode(ids)], "decoded string", "token_ids"
    )
    return extend(df, decoded)


def _valid_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


def _broadcast_tokenizer(
    spark: SparkSession, path: str | os.PathLike
) -> Callable[[], ByteBpe]:
    definition = Path(path).read_text("utf-8")
    return cache_per_worker(spark, lambda: ByteBpe(definition))


def _distribute_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Distribute the lexicon to every executor's local disk and return its file name.

    Executors that join later also fetch the file, whichever tasks they run, so it must outlive
    this job.
    """
    folder = new_work_folder(spark, "lexicon", scoped=False)
    folder.make_folder()
    file = folder / f"{folder.name}.arrow"
    with file.create() as stream:
        lexicon.save(stream)
    spark.sparkContext.addFile(file.uri)
    return file.name
