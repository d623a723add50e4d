"""Extract article identifiers and convert them to and from id list lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.text import strip

# The archive's native id type, also used as the prefix in id lists.
ARCHIVE_ID_TYPE = "pmc"

# Id types that uniquely identify a publication, and placeholder values treated as missing.
LINKING_ID_TYPES = ("pmc", "pmid", "doi")
PLACEHOLDER_IDS = ("", "0")


def extract_archive_id(ids: Column) -> Column:
    """Return the last archive id in an article's `(id_type, value)` pairs, untrimmed.

    If any identifier has a null type or any archive id has a null value, the metadata is malformed
    and the result is null, even if a valid id is also present.
    """
    archive_ids = F.filter(ids, lambda pair: pair["id_type"] == ARCHIVE_ID_TYPE)[
        "value"
    ]
    all_have_type = F.forall(ids, lambda pair: pair["id_type"].isNotNull())
    all_have_value = F.forall(archive_ids, lambda value: value.isNotNull())
    return F.when(
        all_have_type & all_have_value, F.try_element_at(archive_ids, F.lit(-1))
    )


def extract_linking_ids(ids: Column) -> Column:
    """Return the distinct `type:value` keys used to match records of the same publication."""

    def normalize_id(pair: Column) -> Column:
        value = F.lower(strip(pair["value"]))
        is_valid = pair["id_type"].isin(*LINKING_ID_TYPES) & ~value.isin(
            *PLACEHOLDER_IDS
        )
        return F.when(is_valid, F.concat_ws(":", pair["id_type"], value))

    return F.array_distinct(F.array_compact(F.transform(ids, normalize_id)))


def id_line(article_id: Column) -> Column:
    """Format an article id as an id list line."""
    return F.concat(F.lit(ARCHIVE_ID_TYPE), article_id)


def listed_id(line: Column) -> Column:
    """Parse the trimmed id from an id list line, or return null if the line has no valid id."""
    article_id = strip(F.substr(line, F.lit(len(ARCHIVE_ID_TYPE) + 1)))
    return F.when(line.startswith(ARCHIVE_ID_TYPE) & (article_id != ""), article_id)
