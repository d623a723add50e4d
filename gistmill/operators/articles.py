"""Convert article XML to marked and tokenized text, one row per file, without shuffling.

Each operator reads the XML from a binary or string column (`content` by default), or from a
directory using each row's `path`. Other input columns are preserved.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions import sections
from gistmill.functions.expressions import size_or_zero
from gistmill.functions.identifiers import extract_archive_id
from gistmill.functions.paths import file_name, is_article_path
from gistmill.functions.tokenizer import tokenize_marked
from gistmill.settings import DEFAULTS, Settings
from gistmill.sources.article_xml import ABSTRACT, BODY, XmlSource, parse_articles

OUTLINE_COLUMNS = ("parse_error", "ids", "abstract_sections", "body_sections")


def filter_article_files(files: DataFrame) -> DataFrame:
    """Keep rows whose `path` is an article file. Apply this first to allow predicate pushdown."""
    return files.filter(is_article_path(F.col("path")))


def with_file_name(files: DataFrame) -> DataFrame:
    """Add `file_name`, the basename of `path`. Unlike the path, it may not be unique."""
    return files.withColumn("file_name", file_name(F.col("path")))


def validate_articles(
    files: DataFrame, settings: Settings = DEFAULTS, xml: XmlSource = "content"
) -> DataFrame:
    """Parse files with `parse_articles` and add `pmc_id` and `reject_reason`.

    The reason is null for a complete article, otherwise the first applicable of `parse_error`,
    `no_id`, `no_abstract`, `unstructured_abstract`, `empty_abstract`, `no_body` and `empty_body`.
    It is computed without assembling any text, so filtering on it avoids that cost.
    """
    outlines = parse_articles(files, xml).withColumn("pmc_id", _pmc_id())
    return outlines.withColumn("reject_reason", _reject_reason(settings))


def extract_articles(
    files: DataFrame,
    settings: Settings = DEFAULTS,
    xml: XmlSource = "content",
    rejected_texts: bool = True,
) -> DataFrame:
    """Extract `pmc_id`, marked `abstract` and marked `full_text` from each file.

    Malformed files never fail the job. If `parsed` is false, all three columns are null and
    `detail` holds the parser error; otherwise only invalid fields are null. See `validate_articles`
    for `reject_reason`. If `rejected_texts` is false, text assembly is skipped for rejected files.
    """
    columns = {"parsed": F.col("parse_error").isNull()}
    for name, text in _marked_texts(settings).items():
        columns[name] = (
            text if rejected_texts else F.when(F.col("reject_reason").isNull(), text)
        )
    columns["detail"] = F.col("parse_error")
    return (
        validate_articles(files, settings, xml)
        .withColumns(columns)
        .drop(*OUTLINE_COLUMNS)
    )


def keep_complete_articles(extracted: DataFrame) -> DataFrame:
    """Keep `extract_articles` rows that have an id, abstract and body. Does not deduplicate."""
    complete = extracted.filter(F.col("reject_reason").isNull())
    return complete.drop("parsed", "reject_reason", "detail")


def get_rejected_articles(extracted: DataFrame) -> DataFrame:
    """Return rejected `extract_articles` rows with their reason, dropping the text columns."""
    rejected = extracted.filter(F.col("reject_reason").isNotNull())
    return rejected.drop("parsed", "pmc_id", "abstract", "full_text")


def select_article_id(files: DataFrame, xml: XmlSource = "content") -> DataFrame:
    """Add each file's `pmc_id` and `n_ids`, the number of identifiers of any type."""
    columns = {"pmc_id": _pmc_id(), "n_ids": size_or_zero(F.col("ids"))}
    return (
        parse_articles(files, xml, parts=()).withColumns(columns).drop(*OUTLINE_COLUMNS)
    )


def keep_structured_abstracts(
    files: DataFrame, settings: Settings = DEFAULTS, xml: XmlSource = "content"
) -> DataFrame:
    """Keep files whose first abstract is divided into sections, and add its `n_children`."""
    structured = parse_articles(files, xml, [ABSTRACT]).filter(_is_structured(settings))
    return structured.withColumn("n_children", F.size("abstract_sections")).drop(
        *OUTLINE_COLUMNS
    )


def assemble_abstract(
    files: DataFrame, settings: Settings = DEFAULTS, xml: XmlSource = "content"
) -> DataFrame:
    """Add the marked `abstract`, `n_sections` and `n_sentences` (null and 0 if it is missing)."""
    abstract_sections = F.col("abstract_sections")
    columns = {
        "abstract": sections.mark_abstract(abstract_sections),
        "n_sections": size_or_zero(abstract_sections),
        "n_sentences": size_or_zero(F.flatten(abstract_sections)),
    }
    outlines = parse_articles(files, xml, [ABSTRACT])
    sentences = outlines.withColumn("abstract_sections", _abstract_sentences(settings))
    return sentences.withColumns(columns).drop(*OUTLINE_COLUMNS)


def assemble_body(
    files: DataFrame, settings: Settings = DEFAULTS, xml: XmlSource = "content"
) -> DataFrame:
    """Add the marked `full_text` and `n_sections` (null and 0 if the body is missing)."""
    body = F.col("body_sections")
    outlines = parse_articles(files, xml, [BODY])
    texts = outlines.withColumn(
        "body_sections", sections.extract_body_texts(body, settings)
    )
    columns = {"full_text": sections.mark_body(body), "n_sections": size_or_zero(body)}
    return texts.withColumns(columns).drop(*OUTLINE_COLUMNS)


def process_articles(articles: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add tokenized `processed_abstract` and `processed_full_text`, keeping markers intact."""
    names = ("abstract", "full_text")
    return articles.withColumns(
        {f"processed_{name}": _tokenize_column(name, settings) for name in names}
    )


# Cache these expressions: building them takes thousands of JVM calls, and a streaming query needs
# them for every micro-batch.


@cache
def _pmc_id() -> Column:
    return extract_archive_id(F.col("ids"))


@cache
def _reject_reason(settings: Settings) -> Column:
    abstract = F.col("abstract_sections")
    body = F.col("body_sections")
    return (
        F.when(F.col("parse_error").isNotNull(), "parse_error")
        .when(F.col("pmc_id").isNull(), "no_id")
        .when(abstract.isNull(), "no_abstract")
        .when(~_is_structured(settings), "unstructured_abstract")
        .when(~sections.has_abstract_section(abstract, settings), "empty_abstract")
        .when(body.isNull(), "no_body")
        .when(~sections.has_body_section(body, settings), "empty_body")
    )


@cache
def _marked_texts(settings: Settings) -> dict[str, Column]:
    return {
        "abstract": sections.mark_abstract(_abstract_sentences(settings)),
        "full_text": sections.mark_body(
            sections.extract_body_texts(F.col("body_sections"), settings)
        ),
    }


@cache
def _tokenize_column(name: str, settings: Settings) -> Column:
    return tokenize_marked(F.col(name), settings.abbreviations)


def _is_structured(settings: Settings) -> Column:
    return F.size("abstract_sections") >= settings.min_abstract_children


def _abstract_sentences(settings: Settings) -> Column:
    sentences = sections.extract_abstract_sentences(
        F.col("abstract_sections"), settings
    )
    return F.when(_is_structured(settings), sentences)
