"""Column expressions and glob matching for relative file paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_SUFFIX = ".nxml"
ARTICLE_PATTERN = f"**/*{ARTICLE_SUFFIX}"

# Shard locations relative to the dataset root.
SHARD_FOLDER = "chunked"
ALL_SHARDS = f"{SHARD_FOLDER}/*/*.bin"
TRAIN_SHARDS = f"{SHARD_FOLDER}/train/*.bin"

_WILDCARD = re.compile(r"(\*\*/|\*|\?|\[!?[\w-]+\])")
_WILDCARD_REGEX = {"**/": "(?:.*/)?", "*": "[^/]*", "?": "[^/]"}


def glob_to_regex(pattern: str) -> str:
    """Translate a glob pattern to a regex that behaves the same in Python and Spark.

    Within a path segment, `*` matches any number of characters and `?` exactly one. `[0-4]` and
    `[!0-4]` are alphanumeric character classes, and `**/` matches any number of directories.
    Matching is case-sensitive and includes hidden files.
    """

    def translate(index: int, part: str) -> str:
        if index % 2 == 0:
            return re.escape(part)
        return _WILDCARD_REGEX.get(part) or part.replace("[!", "[^/")

    parts = _WILDCARD.split(pattern)
    return (
        f"(?s:{''.join(translate(*indexed_part) for indexed_part in enumerate(parts))})"
    )


def glob_base_dir(pattern: str) -> str:
    """Return the deepest directory containing all matches, or an empty string for the root."""
    return _WILDCARD.split(pattern)[0].rpartition("/")[0]


def matches_glob(path: Column, pattern: str) -> Column:
    """Check whether the entire path matches a glob pattern."""
    return path.rlike(rf"\A{glob_to_regex(pattern)}\z")


def is_article_path(path: Column) -> Column:
    """Check whether the path has the article file extension."""
    return path.endswith(ARTICLE_SUFFIX)


def file_name(path: Column) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the parent directory name, or null for a bare file name."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def shard_path(split: Column, shard: Column) -> Column:
    """The place of a shard within a dataset, such as `chunked/val/val-12.bin`."""
    name = F.concat(split, F.lit("-"), shard.cast("string"), F.lit(".bin"))
    return F.concat(F.lit(f"{SHARD_FOLDER}/"), split, F.lit("/"), name)


def parse_shard_number(path: Column) -> Column:
    """Parse the shard number from a path in `shard_path` format; return null for other paths."""
    return F.regexp_extract(path, r"-([0-9]+)\.bin\z", 1).try_cast("int")
