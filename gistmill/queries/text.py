"""Queries that tokenize text, parse tokenized text, or learn sentence boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions import markers
from gistmill.functions.placement import TRAIN
from gistmill.functions.tokenizer import token_count, tokenize
from gistmill.operators import abbreviations, articles, marked_text, vocabulary
from gistmill.operators.dataset import split_dataset, filter_train_split
from gistmill.operators.sentence_model import SentenceModel, extract_boundary_candidates
from gistmill.queries import sql
from gistmill.sources.tables import DOCUMENTS, MARKED_ARTICLES, TOKENIZED_ARTICLES
from gistmill.storage.workspace import get_side_output_folder

_PROCESSED_COLUMNS = ("row_id", "pmc_id", *vocabulary.PROCESSED_TEXTS)


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into lowercase words and punctuation, and count the tokens."""
    documents = DOCUMENTS.read(spark, data_dir, spread=True)
    tokenized_df = documents.select(
        "doc_id", tokenize(F.col("text")).alias("tokenized")
    )
    return tokenized_df.withColumn("n_tokens", token_count(F.col("tokenized")))


def restore_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tokenized abstract before and after restoring markers split by the tokenizer."""
    marked_df = MARKED_ARTICLES.read(spark, data_dir, spread=True)
    tokenized_df = marked_df.select(
        "row_id", tokenize(F.col("abstract")).alias("tokenized")
    )
    return tokenized_df.withColumn(
        "restored", markers.restore_markers(F.col("tokenized"))
    )


def process_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the abstract and body of each marked article, preserving its markers."""
    marked_df = MARKED_ARTICLES.read(spark, data_dir, spread=True)
    return articles.process_articles(marked_df).select(*_PROCESSED_COLUMNS)


def learn_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abbreviations learned from marked article bodies, with supporting statistics."""
    return abbreviations.learn_abbreviations(
        MARKED_ARTICLES.read(spark, data_dir, spread=True)
    )


def tokenize_with_learned_abbreviations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Like `process_articles`, but abbreviations learned from the corpus also keep their period."""
    marked_df = MARKED_ARTICLES.read(spark, data_dir, spread=True)
    abbreviations_df = abbreviations.learn_abbreviations(marked_df)
    return abbreviations.process_with_abbreviations(marked_df, abbreviations_df).select(
        *_PROCESSED_COLUMNS
    )


def learn_sentence_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sentence model on the train abstracts, save it, and apply it to val and test."""
    marked_df = MARKED_ARTICLES.read(spark, data_dir, spread=True)
    holdout_df = split_dataset(marked_df).filter(F.col("split") != TRAIN)
    return _train_and_load_model(marked_df).predict(
        extract_boundary_candidates(holdout_df, "abstract", "row_id")
    )


def tokenize_with_sentence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `process_articles`, but segment sentences with a model fitted on the train abstracts."""
    marked_df = MARKED_ARTICLES.read(spark, data_dir, spread=True)
    return (
        _train_and_load_model(marked_df)
        .process_articles(marked_df)
        .select(*_PROCESSED_COLUMNS)
    )


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each tokenized article into one row per token, indexed in order, abstract first."""
    tokenized_df = TOKENIZED_ARTICLES.read(spark, data_dir, spread=True)
    return vocabulary.article_tokens(
        tokenized_df.select("row_id", *vocabulary.PROCESSED_TEXTS)
    )


ARTICLE_TOKENS_SQL = f"""
SELECT row_id, unnest(range(len(tokens)))::INT AS token_idx, unnest(tokens) AS token
FROM {sql.ARTICLES}"""


def parse_marked_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tokenized article into sections and their titles using its markers."""
    tokenized_df = TOKENIZED_ARTICLES.read(spark, data_dir, spread=True)
    return marked_text.parse_marked_sections(tokenized_df, "row_id")


MARKED_SECTIONS_SQL = f"""
WITH borders AS (
    SELECT row_id, part, token, place,
           lead(token) OVER in_text AS next_token, lead(place) OVER in_text AS next_place
    FROM (SELECT row_id, part, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
          FROM {sql.TEXTS})
    WHERE token IN ('<sec>', '</sec>')
    WINDOW in_text AS (PARTITION BY row_id, part ORDER BY place)
), sections AS (
    SELECT row_id, part,
           (row_number() OVER (PARTITION BY row_id, part ORDER BY place) - 1)::INT AS section_idx,
           tokens[place + 1:next_place - 1] AS inside
    FROM borders JOIN {sql.TEXTS} USING (row_id, part)
    WHERE token = '<sec>' AND next_token = '</sec>'
), described AS (
    SELECT *,
           CASE WHEN inside[1] = '<t>' THEN 2 WHEN inside[:2] = ['<s>', '<t>'] THEN 3 END AS start,
           [t FOR t IN inside IF t NOT IN ('<s>', '</s>', '<t>', '</t>')] AS words
    FROM sections
)
SELECT row_id, part, section_idx,
       CASE WHEN start IS NOT NULL AND list_contains(inside, '</t>') THEN
           coalesce(array_to_string(inside[start:list_position(inside, '</t>') - 1], ' '), '')
       END AS title,
       coalesce(array_to_string(words, ' '), '') AS section_text,
       len(words)::INT AS n_words,
       len([t FOR t IN inside IF t = '<s>'])::INT AS n_sentences
FROM described"""


def _train_and_load_model(marked_df: DataFrame) -> SentenceModel:
    model_folder = get_side_output_folder(marked_df.sparkSession, "sentence-model")
    SentenceModel.fit(
        extract_boundary_candidates(filter_train_split(marked_df), "abstract")
    ).save(model_folder)
    return SentenceModel.load(marked_df.sparkSession, model_folder)
