"""Test the quality rules against a Python reference implementation and hard-coded expected values."""

import random
import re
from collections import Counter

import pytest

from linemill.llm import queries
from linemill.llm.corpus import load_corpus_table
from linemill.llm.quality_rules import COUNT_COLUMNS, Rule, apply_rules
from tests.comparison import get_physical_plan
from tests.llm.texts import (
    LONG_TEXT,
    assert_passed_through,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^ \t\n\v\f\r]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def failed_rules(spark, texts, **options) -> list[list[str]]:
    return [
        row.failed_rules
        for row in apply_rules(documents(spark, texts), **options).collect()
    ]


def test_counts_match_python_reference_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\xa0",
        "😀",
        "#",
        "<é>",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
    texts += ["a " * 5, "a " * 6, "a b c d e x a b c d e", None]
    for row in apply_rules(documents(spark, texts)).collect():
        assert tuple(
            row[name] for name in BASE_COUNT_COLUMNS
        ) == compute_expected_counts(row.text), row.text


def test_query_matches_python_reference_on_sample_data(spark, sample_tables):
    texts = dict(
        load_corpus_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.rule_verdicts(spark, sample_tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = compute_expected_counts(texts[row.doc_id])
        assert tuple(row[name] for name in BASE_COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.kept and row.base_failed)


def test_each_default_rule_rejects_only_its_target_text(spark):
    clean_text = generate_text(100, 0)
    lines = [generate_text(10, seed) for seed in range(10)]
    failing_text_by_rule = {
        "too_short": generate_text(9, 0),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "word_length": " ".join(
            word if len(word) < 4 else word * 4 for word in clean_text.split()
        ),
        "symbols": clean_text + " a#" * 3 + " b$$$$$$$$$$",
        "few_stop_words": " ".join(
            word for word in clean_text.split() if len(word) > 3
        ),
        "letterless_words": clean_text + "".join(f" {number}" for number in range(30)),
        "shouting": clean_text.upper(),
        "repeated_lines": "\nread more\n".join(lines),
        "bullet_lines": "".join(f"- {line}\n" for line in lines),
        "ellipsis_lines": "".join(f"{line}...\n" for line in lines),
    }
    assert failed_rules(spark, [clean_text, *failing_text_by_rule.values()]) == [
        [],
        *[[name] for name in failing_text_by_rule],
    ]


def test_ratio_bounds_are_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", per="n_words", least=0.1, most=0.3)]
    texts = ["w " * 9 + "w" + "#" * n_symbols for n_symbols in (0, 1, 3, 4)]
    assert failed_rules(spark, texts, rules=rules) == [["symbols"], [], [], ["symbols"]]


def test_empty_rule_list_keeps_all_rows_and_unknown_count_column_raises(spark):
    assert failed_rules(spark, ["", None], rules=[]) == [[], []]
    with pytest.raises(ValueError, match="n_verbs"):
        Rule("verbs", "n_verbs", least=1)


def test_edge_case_rows(spark):
    rows_by_text = {
        row.text: row
        for row in assert_passed_through(
            apply_rules(apply_rules(make_edge_case_documents(spark)))
        )
    }
    for text in (None, "", " \t\n "):
        assert {rows_by_text[text][name] for name in COUNT_COLUMNS} == {0}
        assert rows_by_text[text].failed_rules == ["too_short"]
    assert rows_by_text[LONG_TEXT].kept and rows_by_text[LONG_TEXT].n_words == 150_000
    assert apply_rules(make_empty_documents(spark)).count() == 0


def test_counts_are_exact_for_long_repetitive_text(spark):
    text = f"{LONG_TEXT} again {LONG_TEXT}"
    assert tuple(
        apply_rules(documents(spark, [text])).select(BASE_COUNT_COLUMNS).first()
    ) == compute_expected_counts(text)


def test_plan_is_a_projection_of_two_columns(spark, tiny_tables):
    plan = get_physical_plan(queries.rule_verdicts(spark, tiny_tables))
    assert not re.search("Exchange|Python|Generate|Join", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
