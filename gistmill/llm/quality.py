"""Rule-based document quality filtering on length and on symbol, stop-word and line ratios.

The rules are compiled into one column expression and evaluated as a single projection in the JVM,
without a shuffle or a UDF. The signals follow those of Rae et al., "Scaling Language
Models" (2021), appendix A.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.expressions import let
from gistmill.llm.expressions import ngram_hashes
from gistmill.llm.frames import extend

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
BULLETS = "-*•‣◦"
REPEAT_WINDOW = 8

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

COUNTS = (
    "n_words word_chars n_symbols n_stop_words n_capital_runs n_echo_words n_repeat_words "
    "n_lines n_dup_lines n_bullet_lines n_ellipsis_lines"
).split()

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "capitals_ratio": ("n_capital_runs", "n_words"),
    "echo_ratio": ("n_echo_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one count or ratio, for documents of at least `from_words` words."""

    name: str
    signal: str
    at_least: float = float("-inf")
    at_most: float = float("inf")
    from_words: int = 0


DEFAULT_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("odd_word_length", "mean_word_length", at_least=2, at_most=15),
    Rule("many_symbols", "symbol_ratio", at_most=0.1),
    Rule("few_stop_words", "stop_word_ratio", at_least=0.02, from_words=50),
    Rule("shouting", "capitals_ratio", at_most=0.3),
    Rule("echoed_words", "echo_ratio", at_most=0.2),
    Rule("repeated_passages", "repeat_word_ratio", at_most=0.3),
    Rule("repeated_lines", "dup_line_ratio", at_most=0.5),
    Rule("bullet_list", "bullet_line_ratio", at_most=0.9),
    Rule("teaser_lines", "ellipsis_line_ratio", at_most=0.5, from_words=50),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
    language: str | None = None,
) -> DataFrame:
    """Evaluate the rules on `text`, adding the `COUNTS`, `RATIOS`, `failed_rules` and `kept`.

    Words are split on ASCII whitespace, and blank lines are ignored. The counts are:

    - `n_words`, `word_chars`, `n_symbols`, `n_stop_words`, `n_lines`;
    - `n_capital_runs`: runs of two or more uppercase letters;
    - `n_echo_words`: words equal to the previous word;
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text;
    - `n_dup_lines`: duplicates of an earlier line;
    - `n_bullet_lines`, `n_ellipsis_lines`: lines that begin with a bullet or end in an ellipsis.

    Every text is matched against the stop words of all languages. If `language` names a column, the
    stop-word count is null for a null or unsupported language. A null signal, such as a ratio with
    a zero denominator, never fails a rule. Null text is treated as empty, and each row is evaluated
    independently, regardless of its ID.
    """
    report = let(
        _compute_counts(stop_words, language),
        lambda counts: _build_quality_report(counts, rules),
    )
    # Wrap the struct in a generator so it is evaluated once, however many of its fields are used.
    return extend(docs, F.explode(F.array(report)))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
    language: str | None = None,
) -> DataFrame:
    """Return the rows that `judge_quality` marks as `kept`, without adding columns."""
    failed = let(
        _compute_counts(stop_words, language),
        lambda counts: _failed_rules(counts, rules),
    )
    return docs.filter(F.size(failed) == 0)


def _build_quality_report(counts: Column, rules: Sequence[Rule]) -> Column:
    signals = [_get_signal(counts, name).alias(name) for name in (*COUNTS, *RATIOS)]
    failed = _failed_rules(counts, rules)
    return F.struct(
        *signals, failed.alias("failed_rules"), (F.size(failed) == 0).alias("kept")
    )


def _failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    def name_if_failed(rule: Rule) -> Column:
        in_bounds = _get_signal(counts, rule.signal).between(
            rule.at_least, rule.at_most
        )
        return F.when((counts["n_words"] >= rule.from_words) & ~in_bounds, rule.name)

    return F.array_compact(F.array(*map(name_if_failed, rules)).cast("array<string>"))


def _get_signal(counts: Column, name: str) -> Column:
    if name in RATIOS:
        return F.try_divide(*(counts[count_name] for count_name in RATIOS[name]))
    if name in COUNTS:
        return counts[name].cast("bigint")
    raise ValueError(f"No such signal: {name}")


def _compute_counts(stop_words: Mapping[str, str], language: str | None) -> Column:
    text = F.coalesce("text", F.lit(""))
    is_supported = F.col(language).isin(*stop_words) if language else F.lit(True)
    all_stop_words = sorted(set(" ".join(stop_words.values()).split()))

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
            F.when(is_supported, _count_matching_words(words, all_stop_words)).alias(
                "n_stop_words"
            ),
            F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")).alias("n_capital_runs"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).alias(
                "n_echo_words"
            ),
            _count_repeated_words(words).alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            _count_duplicates(lines).alias("n_dup_lines"),
            F.size(F.filter(lines, _has_bullet)).alias("n_bullet_lines"),
            F.size(F.filter(lines, _has_ellipsis)).alias("n_ellipsis_lines"),
        )

    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def _has_bullet(line: Column) -> Column:
    return F.left(F.ltrim(line), F.lit(2)).isin(*(f"{bullet} " for bullet in BULLETS))


def _has_ellipsis(line: Column) -> Column:
    return F.greatest(
        *(F.rtrim(line).endswith(end) for end in ("...", "…", "...\r", "…\r"))
    )


def _count_matching_words(words: Column, vocabulary: Collection[str]) -> Column:
    return F.size(F.filter(words, lambda word: F.lower(word).isin(*vocabulary)))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have no duplicate hashes and skip the sort."""

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(ngrams, i + step)["words"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, n: acc + n
        )

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram)
    )
    may_repeat = let(ngram_hashes(words, REPEAT_WINDOW), _count_duplicates) > 0
    return F.when(
        may_repeat, let(let(sorted_ngrams, find_repeated_starts), count_covered)
    ).otherwise(0)
