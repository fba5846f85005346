from collections import Counter

import pytest

from relayscope.llm.quality import QualityRule, apply_quality_rules, quality
from relayscope.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_into_words,
)
from tests.support import collect_sorted_rows, get_shared_data_dir


def reference_quality_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    repetition_cases = [
        "a a a a a",
        "a a a a a a",
        "a b c d e f a b c d e f x b c d e f",
        "ab c d e f a bc d e f",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetition_cases,
        "x\n \nx\n \nx \nx",
        generate_prose(1, 100_000) + " " + generate_prose(1, 7),
    ]
    metrics_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", quality()["measures"].alias("m")
    )
    actual = collect_sorted_rows(
        metrics_df,
        "doc_id",
        "m.n_words",
        "m.word_chars",
        "m.n_symbols",
        "m.n_dup_lines",
        "m.n_repeat_words",
    )
    assert actual == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_detects_its_violation(spark):
    clean_text = generate_prose(1, 80)
    expected_failures = {
        clean_text: [],
        generate_prose(1, 10): [],
        generate_prose(1, 9): ["length"],
        f"{generate_prose(1, 45)} {generate_prose(1, 5)}": [],
        f"{generate_prose(1, 44)} {generate_prose(1, 5)}": ["repetition"],
        clean_text + " " + "z" * 900: ["word_length"],
        clean_text.replace(" ", " #"): ["symbols", "stop_words"],
        generate_prose(1, 20).replace(" ", "!! "): ["exclamations"],
        clean_text + "\nread more" * 3 + "\ngo\ngo\ngo\ngo": ["duplicate_lines"],
        clean_text.replace(" ", "\n"): ["line_length"],
    }
    result_df = make_documents_df(spark, enumerate(expected_failures)).select(
        "text", quality()["failed_rules"]
    )
    assert dict(collect_sorted_rows(result_df)) == expected_failures


def test_filtering_preserves_columns_and_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_prose(1, 30)),
            (1, generate_prose(1, 30)),
            (None, generate_prose(2, 30)),
            (3, None),
            (4, ""),
        ],
    )
    filtered_df = apply_quality_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
    assert apply_quality_rules(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "rules, kept", [([], 2), ([QualityRule("short", "n_words", most=1)], 1)]
)
def test_custom_rules_replace_defaults(spark, rules, kept):
    assert (
        apply_quality_rules(
            make_documents_df(spark, enumerate(["one", "one two"])), rules
        ).count()
        == kept
    )


def test_plan_splits_each_text_once_without_python_udfs_or_shuffle(spark, capsys):
    quality_verdicts(spark, get_shared_data_dir("sf0.001")).filter("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count(r"\S+") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
