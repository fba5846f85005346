"""Text quality filters defined as threshold rules and compiled into a single projection of built-in functions.

Words are delimited by ASCII whitespace and lines by line feeds. Each rule sets bounds on one of these metrics or on
the ratio of two:

``n_words``, ``word_chars``
    number of words, and their total length in code points
``n_symbols``, ``n_exclamations``
    number of characters in ``#*$%&|<>``, and number of exclamation marks
``n_stop_words``
    number of stop words, lowercase or capitalised
``n_lines``, ``n_dup_lines``
    number of non-blank lines, and how many of them duplicate an earlier line
``n_repeat_words``
    number of words covered by any 5-gram that occurs more than once
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from relayscope.llm.expressions import let

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from or have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    de la que el en y los se del las un por con no una su para es al lo
""".split()


class QualityRule(NamedTuple):
    """A text with at least ``from_words`` words fails if ``measure / per`` is outside ``[least, most]``."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    QualityRule("length", "n_words", least=10),
    QualityRule("repetition", "n_repeat_words", "n_words", most=0.2),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", least=2, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.25),
    QualityRule("exclamations", "n_exclamations", "n_words", most=0.5),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.02, from_words=60),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("line_length", "n_words", "n_lines", least=2),
)


def _count_repeated_ngram_words(ngram_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams, counting overlaps once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(ngrams, i - 1)["hash"], get(ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        ngram_hashes,
        lambda ngram, start: struct(ngram.alias("hash"), start.alias("start")),
    )
    return let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeat_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    n_repeated = let(
        hashes,
        lambda ngrams: when(
            _count_duplicates(ngrams) > 0, _count_repeated_ngram_words(ngrams)
        ).otherwise(0),
    )
    return when(size(words) > REPEAT_WINDOW, n_repeated).otherwise(0)


def _compute_metrics(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeat_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(struct(words.alias("words"), lines.alias("lines")), build_metrics)


def _fails_rule(rule: QualityRule, metrics: Column) -> Column:
    """Check for a rule violation. Integer cross-multiplication keeps bounds exact and avoids division by zero."""

    def compare_to(threshold: float) -> Column:
        ratio = Fraction(str(threshold))
        return metrics[rule.measure] * ratio.denominator - ratio.numerator * (
            metrics[rule.per] if rule.per else 1
        )

    too_low = lit(False) if rule.least is None else compare_to(rule.least) < 0
    too_high = lit(False) if rule.most is None else compare_to(rule.most) > 0
    return (metrics["n_words"] >= rule.from_words) & (too_low | too_high)


def quality(
    text_col: str = "text",
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's ``measures`` and ``failed_rules`` names. Null text is treated as empty."""

    def evaluate_rules(metrics: Column) -> Column:
        failures = array(
            *(when(_fails_rule(rule, metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        return struct(
            metrics.alias("measures"), array_compact(failures).alias("failed_rules")
        )

    return let(
        _compute_metrics(coalesce(text_col, lit("")), stop_words), evaluate_rules
    )


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the documents that pass every rule, preserving all input columns regardless of name or type.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and empty input
    yields empty output. Null and empty texts fail the length rule. Pass ``stop_words`` for languages other than
    English, German, French and Spanish.
    """
    return documents.filter(
        size(quality("text", rules, stop_words)["failed_rules"]).eqNullSafe(0)
    )
