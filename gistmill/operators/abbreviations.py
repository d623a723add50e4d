"""Learn corpus-specific abbreviations from text without labeled sentence boundaries.

Following Kiss and Strunk (Computational Linguistics, 2006), an abbreviation is a word followed by
a period far more often than expected by chance. Their penalty for each occurrence without a period
would reject every word in a large corpus, so ratios are used instead, which keeps the results
stable as the corpus grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.markers import MARKER_NAME
from gistmill.functions.sentences import final_stem, sentences
from gistmill.functions.text import SPACES, collapse_spaces, extract_tokens
from gistmill.functions.tokenizer import tokenize_sentence_lines
from gistmill.operators.word_tables import with_lookup_map
from gistmill.storage.workspace import materialize

# Expected and minimum fractions of an abbreviation's occurrences that end with a period.
EXPECTED_PERIOD_SHARE = 0.99
MIN_PERIOD_SHARE = 0.9

# Longer words must also occur mid-sentence, which distinguishes "approx." from "respectively."
MAX_SHORT_LETTERS = 4
MIN_CONTINUED_SHARE = 0.5

_LEADING_PUNCTUATION = "([{\"'“‘"
_TRAILING_PUNCTUATION = ")]}\"'”’,;:!?"
_ABBREVIATION_PATTERN = r"\A\p{L}{1,12}(?:\.\p{L}{1,12}){0,5}\z"

# Sentinel for a period that is clearly mid-sentence. It is a Unicode noncharacter, which XML does
# not allow in text.
_CONTINUATION_MARKER = chr(0xFFFF)
_MID_SENTENCE_PERIOD_PATTERN = (
    rf"\.(?<=\p{{L}}\.)(?=[,;:](?![^{SPACES}])|[{SPACES}]++[\p{{Ll}}\p{{N}}])"
)


def learn_abbreviations(articles: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Return one row of statistics per `abbreviation`, lowercased and without its final period.

    `n_with_period` and `n_without_period` count its occurrences. `continued_share` is the fraction
    of the former followed by a comma, a lowercase letter or a number. `log_likelihood_ratio` tests
    the abbreviation hypothesis against the corpus-wide period rate. It must exceed the log of the
    total word count, so that fewer than one false positive is expected by chance.
    """
    counts = materialize(_count_words(articles, text_col), "period-counts")
    with_period = F.col("n_with_period")
    without_period = F.col("n_without_period")
    n_periods, n_words = counts.agg(
        F.sum(with_period), F.sum(with_period + without_period)
    ).first()
    # Add-one smoothing keeps the logarithms finite when no word, or every word, has a period.
    base_rate = ((n_periods or 0) + 1) / ((n_words or 0) + 2)
    llr = with_period * F.log(
        F.lit(EXPECTED_PERIOD_SHARE / base_rate)
    ) + without_period * F.log(F.lit((1 - EXPECTED_PERIOD_SHARE) / (1 - base_rate)))
    scored = counts.filter(
        with_period >= MIN_PERIOD_SHARE * (with_period + without_period)
    ).select(
        F.col("word").alias("abbreviation"),
        with_period,
        without_period,
        F.try_divide("n_continued", with_period).alias("continued_share"),
        llr.alias("log_likelihood_ratio"),
    )
    word = F.col("abbreviation")
    is_short = F.length(F.replace(word, F.lit("."))) <= MAX_SHORT_LETTERS
    return scored.filter(
        word.rlike(_ABBREVIATION_PATTERN)
        & (F.col("log_likelihood_ratio") > F.log(F.lit((n_words or 0) + 2)))
        & (is_short | (F.col("continued_share") >= MIN_CONTINUED_SHARE))
    )


def process_with_abbreviations(
    articles: DataFrame, abbreviations: DataFrame
) -> DataFrame:
    """Tokenize like `process_articles`, also preserving the period of each given `abbreviation`.

    Texts are split with the default sentence rule, then each sentence's last word is looked up.
    """
    lookup = materialize(
        abbreviations.select("abbreviation", F.lit(" ").alias("glue")), "abbreviations"
    )
    split_texts = {
        name: sentences(collapse_spaces(F.col(name)))
        for name in ("abstract", "full_text")
    }
    stems = F.transform(
        F.flatten(F.array_compact(F.array(*split_texts.values()))), final_stem
    )

    def append_separator(sentence: Column) -> Column:
        return F.concat(
            sentence, F.coalesce(F.col("glue")[final_stem(sentence)], F.lit("\n"))
        )

    processed = {
        f"processed_{name}": tokenize_sentence_lines(
            F.array_join(F.transform(s, append_separator), "")
        )
        for name, s in split_texts.items()
    }
    return (
        with_lookup_map(articles, "glue", stems, lookup)
        .withColumns(processed)
        .drop("glue")
    )


def _count_words(articles: DataFrame, text_col: str) -> DataFrame:
    """Count each `word` with and without a trailing period, ignoring surrounding punctuation."""
    flagged = F.regexp_replace(
        text_col, _MID_SENTENCE_PERIOD_PATTERN, _CONTINUATION_MARKER
    )
    unmarked = F.regexp_replace(flagged, f"<{MARKER_NAME}>", " ")
    # Pre-aggregate by token so each distinct token is parsed once rather than per occurrence.
    token_counts = (
        articles.select(F.explode(extract_tokens(unmarked)).alias("token"))
        .groupBy("token")
        .count()
    )
    stripped = F.rtrim(
        F.ltrim("token", F.lit(_LEADING_PUNCTUATION)), F.lit(_TRAILING_PUNCTUATION)
    )
    is_mid_sentence = stripped.endswith(_CONTINUATION_MARKER)
    has_period = is_mid_sentence | (stripped.endswith(".") & ~stripped.endswith(".."))

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return token_counts.groupBy(
        F.rtrim(stripped, F.lit(f".{_CONTINUATION_MARKER}")).alias("word")
    ).agg(
        sum_counts_if(has_period).alias("n_with_period"),
        sum_counts_if(~has_period).alias("n_without_period"),
        sum_counts_if(is_mid_sentence).alias("n_continued"),
    )
