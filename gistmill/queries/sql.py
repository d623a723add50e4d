"""DuckDB SQL fragments shared by the `*_SQL` statements in the query modules."""

TOKEN_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"
BOUNDARY_MARKERS = "('<sec>', '</sec>', '<s>', '</s>')"
FREQUENCY_ORDER = "ORDER BY term_count DESC, token"


def tokens(text_expr: str) -> str:
    """Return SQL that splits a text expression into a list of lowercase tokens."""
    return f"regexp_extract_all(lower({text_expr}), '{TOKEN_PATTERN}')"


# The tokenized articles with their bucket, split and tokens.
ARTICLES = f"""(
    SELECT *,
           (('0x' || md5('45:' || pmc_id)[:8])::BIGINT % 10000)::INT AS bucket,
           CASE WHEN bucket < 9000 THEN 'train' WHEN bucket < 9500 THEN 'val'
                WHEN bucket IS NOT NULL THEN 'test' END AS split,
           {tokens("concat_ws(' ', processed_abstract, processed_full_text)")} AS tokens
    FROM tokenized_articles)"""

TOKEN_OCCURRENCES = (
    f"(SELECT row_id, journal, split, unnest(tokens) AS token FROM {ARTICLES})"
)

# One row per non-null abstract or body of a tokenized article.
TEXTS = f"""(
    SELECT row_id, journal, split, part, {tokens("text")} AS tokens
    FROM (SELECT row_id, journal, split, unnest(['abstract', 'body']) AS part,
                 unnest([processed_abstract, processed_full_text]) AS text
          FROM {ARTICLES})
    WHERE text IS NOT NULL)"""
