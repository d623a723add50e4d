"""Queries that count tokens and build, apply or evaluate vocabularies."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.functions.tokenizer import split_tokens
from gistmill.operators import vocabulary
from gistmill.operators.articles import (
    extract_articles,
    keep_complete_articles,
    process_articles,
)
from gistmill.operators.dataset import split_dataset, filter_train_split
from gistmill.plans.export import export_vocabulary
from gistmill.queries import sql
from gistmill.queries.extraction import article_files
from gistmill.sinks.listings import VOCABULARY, with_vocabulary_lines
from gistmill.sources.listings import read_numbered_lines
from gistmill.sources.tables import DOCUMENTS, RELEASED_VOCAB, TOKENIZED_ARTICLES
from gistmill.storage.workspace import get_side_output_folder

COVERAGE_VOCAB_SIZES = (100, 1_000, 10_000, 50_000, 200_000)
N_CORPUS_TOP_TERMS = 100


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and document frequency of each token in the train split."""
    return vocabulary.term_and_article_counts(
        filter_train_split(_read_tokenized_articles(spark, data_dir))
    )


TERM_COUNTS_SQL = f"""
SELECT token, count(*) AS term_count, count(DISTINCT row_id) AS n_articles
FROM {sql.TOKEN_OCCURRENCES} WHERE split = 'train' GROUP BY token"""


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200,000 tokens in the documents, ranked by frequency."""
    documents = DOCUMENTS.read(spark, data_dir, spread=True)
    return vocabulary.top_terms(vocabulary.term_counts(documents, ["text"]))


TOP_TERMS_SQL = f"""
SELECT *, (row_number() OVER ({sql.FREQUENCY_ORDER}) - 1)::INT AS term_rank
FROM (SELECT token, count(*) AS term_count
      FROM (SELECT unnest({sql.tokens("text")}) AS token FROM documents) GROUP BY token)
QUALIFY term_rank < 200000"""


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train split's vocabulary file and return its entries with their formatted lines."""
    entries = export_vocabulary(
        _read_tokenized_articles(spark, data_dir),
        get_side_output_folder(spark, "vocabulary"),
    )
    return with_vocabulary_lines(entries)


VOCABULARY_SQL = f"""
SELECT *, token || ' ' || token_id AS vocab_line
FROM (SELECT token, term_count, (row_number() OVER ({sql.FREQUENCY_ORDER}) - 1)::INT AS token_id
      FROM (FROM ({TERM_COUNTS_SQL}) {sql.FREQUENCY_ORDER} LIMIT 200000)
      WHERE token NOT IN {sql.BOUNDARY_MARKERS})"""


def write_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train split's vocabulary file, then read it back with line numbers."""
    output_folder = get_side_output_folder(spark, "vocabulary")
    export_vocabulary(_read_tokenized_articles(spark, data_dir), output_folder)
    return read_numbered_lines(spark, output_folder / VOCABULARY, "vocab_line")


VOCABULARY_LINES_SQL = f"""
SELECT (token_id + 1)::BIGINT AS line_no, vocab_line FROM ({VOCABULARY_SQL})"""


def corpus_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train split's top 100 vocabulary entries from raw XML in a single query plan."""
    complete_df = keep_complete_articles(
        extract_articles(article_files(spark, data_dir).drop("path"))
    )
    processed_df = process_articles(filter_train_split(complete_df))
    counts = vocabulary.count_tokens(
        processed_df, split_tokens(*vocabulary.PROCESSED_TEXTS)
    )
    entries = vocabulary.without_boundary_markers(counts)
    return vocabulary.build_vocabulary(entries, N_CORPUS_TOP_TERMS)


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each article as sparse token counts over the train split's vocabulary."""
    entries = vocabulary.build_vocabulary(_count_train_terms(spark, data_dir))
    return vocabulary.count_vectors(
        _read_tokenized_articles(spark, data_dir), entries, "row_id"
    )


COUNT_VECTORS_SQL = f"""
SELECT row_id, token_id, count(*) AS term_count
FROM {sql.TOKEN_OCCURRENCES} JOIN ({VOCABULARY_SQL}) USING (token) GROUP BY row_id, token_id"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's out-of-vocabulary rate at five vocabulary sizes."""
    articles = split_dataset(_read_tokenized_articles(spark, data_dir))
    return vocabulary.vocabulary_coverage(articles, COVERAGE_VOCAB_SIZES)


VOCABULARY_COVERAGE_SQL = f"""
WITH entries AS (
    FROM (SELECT *, unnest({list(COVERAGE_VOCAB_SIZES)}) AS cut_size
          FROM (SELECT token, row_number() OVER ({sql.FREQUENCY_ORDER}) AS place
                FROM ({TERM_COUNTS_SQL})))
    WHERE place <= cut_size AND token NOT IN {sql.BOUNDARY_MARKERS}
), measured AS (
    SELECT split, token, unnest({list(COVERAGE_VOCAB_SIZES)}) AS cut_size FROM {sql.TOKEN_OCCURRENCES}
    WHERE split IS NOT NULL AND token NOT IN {sql.BOUNDARY_MARKERS}
)
SELECT cut_size, split,
       (SELECT count(*) FROM entries e WHERE e.cut_size = measured.cut_size)::INT AS n_entries,
       count(*) AS n_tokens, count(*) - count(place) AS n_unknown,
       n_unknown / n_tokens AS unknown_share
FROM measured LEFT JOIN entries USING (cut_size, token) GROUP BY cut_size, split"""


def load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate each line of the released vocabulary file."""
    return vocabulary.load_vocabulary(RELEASED_VOCAB.read(spark, data_dir))


CHECKED_VOCABULARY_LINES_SQL = f"""
WITH lines AS (
    SELECT line_no, regexp_extract_all(vocab_line, '{sql.TOKEN_PATTERN}') AS fields,
           len(fields) = 2 AND regexp_full_match(fields[2], '[0-9]{{1,9}}') AS well_formed,
           CASE WHEN well_formed THEN fields[1] END AS token,
           CASE WHEN well_formed THEN fields[2]::INT END AS token_id
    FROM released_vocab
)
SELECT line_no, token, token_id,
       CASE WHEN token IS NULL THEN 'malformed'
            WHEN line_no > min(line_no) OVER (PARTITION BY token) THEN 'repeated_token'
            WHEN line_no > min(line_no) OVER (PARTITION BY token_id) THEN 'repeated_id'
            ELSE 'ok' END AS status
FROM lines"""


def compare_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rebuilt and released vocabularies to find added, dropped or renumbered tokens."""
    released_vocab = vocabulary.filter_valid_entries(load_vocabulary(spark, data_dir))
    return vocabulary.compare_vocabularies(
        released_vocab, _count_train_terms(spark, data_dir)
    )


VOCABULARY_CHANGES_SQL = f"""
SELECT token, old_id, new_id, coalesce(term_count, 0) AS term_count,
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'dropped'
            WHEN old_id = new_id THEN 'same' ELSE 'moved' END AS change
FROM (SELECT token, token_id AS old_id FROM ({CHECKED_VOCABULARY_LINES_SQL}) WHERE status = 'ok')
FULL JOIN (SELECT token, token_id AS new_id FROM ({VOCABULARY_SQL})) USING (token)
LEFT JOIN ({TERM_COUNTS_SQL}) USING (token)"""


def unknown_terms_by_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal's 20 most frequent tokens missing from the released vocabulary."""
    released_vocab = vocabulary.filter_valid_entries(load_vocabulary(spark, data_dir))
    return vocabulary.top_oov_terms(
        _read_tokenized_articles(spark, data_dir), released_vocab, "journal"
    )


UNKNOWN_TERMS_BY_JOURNAL_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY journal {sql.FREQUENCY_ORDER}) - 1)::INT AS term_rank
FROM (SELECT journal, token, count(*) AS term_count, count(DISTINCT row_id) AS n_articles
      FROM {sql.TOKEN_OCCURRENCES}
      WHERE token NOT IN {sql.BOUNDARY_MARKERS}
        AND token NOT IN (SELECT token FROM ({CHECKED_VOCABULARY_LINES_SQL}) WHERE status = 'ok')
      GROUP BY journal, token)
QUALIFY term_rank < 20"""


def _read_tokenized_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return TOKENIZED_ARTICLES.read(spark, data_dir, spread=True)


def _count_train_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.term_counts(
        filter_train_split(_read_tokenized_articles(spark, data_dir))
    )
