"""Queries on the article files: end-to-end extraction and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.operators import articles, sections
from gistmill.plans.intake import quarantine_rejections
from gistmill.sources.article_xml import ABSTRACT, PARTS
from gistmill.sources.tables import ARTICLE_FILES
from gistmill.storage.workspace import get_side_output_folder

_SECTION_KEY = ("path", "part", "section_idx")
_FIELDS = ("pmc_id", "abstract", "full_text")


def article_files(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the `path`, `content` and any additional `columns` of each article file."""
    files = articles.filter_article_files(
        ARTICLE_FILES.read(spark, data_dir, spread=True)
    )
    return files.select("path", *columns, "content")


def with_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path and base name of each article file without reading its content."""
    files = articles.filter_article_files(ARTICLE_FILES.read(spark, data_dir))
    return articles.with_file_name(files.select("path"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each file's id and its abstract and body with markers. Unusable fields are null."""
    extracted = articles.with_file_name(
        articles.extract_articles(article_files(spark, data_dir))
    )
    return extracted.select("path", "file_name", "parsed", *_FIELDS)


def keep_complete_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that have an id, a structured abstract and a body."""
    extracted = articles.with_file_name(
        articles.extract_articles(article_files(spark, data_dir))
    )
    return articles.keep_complete_articles(extracted).select(
        "path", "file_name", *_FIELDS
    )


def explain_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of rejected files and their reject reasons."""
    files = article_files(spark, data_dir, "journal")
    return quarantine_rejections(files, get_side_output_folder(spark, "rejections"))


def select_article_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article file's archive id and identifier count."""
    return articles.select_article_id(article_files(spark, data_dir))


def keep_structured_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose abstract is divided into sections."""
    return articles.keep_structured_abstracts(article_files(spark, data_dir))


def assemble_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each article's abstract into one string with section, sentence and title markers."""
    return articles.assemble_abstract(article_files(spark, data_dir))


def assemble_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each article's body into one string with section and title markers."""
    return articles.assemble_body(article_files(spark, data_dir))


def explode_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per top-level abstract or body section, with its raw text."""
    return sections.describe_sections(
        sections.explode_sections(article_files(spark, data_dir))
    )


def strip_citation_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sections' text fragments, stripped of the residue left by citation removal."""
    exploded = sections.explode_sections(article_files(spark, data_dir))
    return sections.strip_citation_residue(exploded)


def render_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each section, including subsections and captions, as one string with title markers."""
    return _load_rendered_sections(spark, data_dir, *PARTS)


def drop_short_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections that meet the minimum length, with their character and word counts."""
    filtered = sections.drop_short_sections(render_sections(spark, data_dir))
    return filtered.select(*_SECTION_KEY, "n_chars", "n_words")


def normalize_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the whitespace in each section's text."""
    normalized = sections.normalize_spacing(render_sections(spark, data_dir))
    return normalized.select(*_SECTION_KEY, "section_text")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each abstract section that meets the minimum length into ordered sentences."""
    filtered = sections.drop_short_sections(
        _load_rendered_sections(spark, data_dir, ABSTRACT)
    )
    sentences = sections.split_sentences(sections.normalize_spacing(filtered))
    return sentences.select("path", "section_idx", "sentence_idx", "sentence")


def _load_rendered_sections(
    spark: SparkSession, data_dir: str, *parts: str
) -> DataFrame:
    files = article_files(spark, data_dir)
    return sections.render_sections(sections.explode_sections(files, parts))
