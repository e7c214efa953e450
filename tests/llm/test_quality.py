"""Tests for quality metrics against brute-force counts, and for quality policies against labels."""

import re
from collections import Counter

import pytest

from campuslake.llm import quality, queries
from campuslake.runtime import materialise
from tests.comparison import assert_same_rows
from tests.helpers import collect_by_key, get_executed_plan
from tests.llm.corpus import (
    generate_words,
    read_dataset_columns,
    table,
    with_edge_case_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force_quality_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_quality_rule_cases(rng):
    """Generate one failing text per quality rule, plus one that passes all rules."""

    def generate_lines(template, count=10):
        return "\n".join(
            template.format(" ".join(generate_words(rng, 8))) for _ in range(count)
        )

    return {
        "clean": generate_lines("{}."),
        "too_short": generate_lines("{}.", 6),
        "repeated_phrases": "buy this now " * 30 + ".",
        "repeated_lines": "\n".join(
            f"{word}.\nsubscriptions." for word in generate_words(rng, 40)
        ),
        "symbols": generate_lines("{}###."),
        "word_length": " ".join(word * 4 for word in generate_words(rng, 60)) + ".",
        "letterless_words": " ".join(map(str, range(1000, 1060))) + ".",
        "shouting": generate_lines("{}.").upper(),
        "bullet_lines": generate_lines("• {}."),
        "trailing_off": generate_lines("{}... "),
        "unfinished_lines": generate_lines("{}"),
        "too_long": generate_lines("{}.", 12_501),
    }


def test_metrics_match_brute_force(spark, draw):
    fragments = (
        "a",
        "b",
        "A",
        "é😀",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\v",
        " ",
        "\x85",
    )
    texts = [
        "".join(draw.choices(fragments, k=draw.randint(0, 150))) for _ in range(200)
    ]
    rows = with_edge_case_rows(
        [*texts, "x x x x", "x " * 100_000, " ".join(generate_words(draw, 200_000))]
    )
    actual = (
        quality.compute_quality_metrics(table(spark, rows))
        .select(*BASE_COLUMNS)
        .collect()
    )
    assert_same_rows(actual, [brute_force_quality_metrics(*row) for row in rows])


def test_each_rule_sets_its_failure_bit_and_stored_metrics_support_policies_and_ablations(
    spark, draw
):
    metrics_df = materialise(
        quality.compute_quality_metrics(
            table(
                spark,
                generate_quality_rule_cases(draw).items(),
                "doc_id string, text string",
            )
        )
    )
    assert {row.doc_id: row.failure_bits for row in metrics_df.collect()} == {
        "clean": 0,
        **quality.RULE_BITS,
    }

    for policy in (quality.BASE_POLICY, quality.STANDARD_POLICY, quality.STRICT_POLICY):
        rejected = quality.apply_policy(metrics_df, policy).filter("NOT kept").collect()
        assert {(row.doc_id, row.policy_version) for row in rejected} == {
            (r, policy.version) for r in policy.rules
        }

    pass_count = metrics_df.count() - len(quality.STANDARD_POLICY.rules)
    for rule, row in collect_by_key(
        quality.compute_rule_ablations(metrics_df), "rule"
    ).items():
        expected = (
            (1, pass_count, pass_count + 1)
            if rule in quality.STANDARD_POLICY.rules
            else (1, pass_count - 1, pass_count)
        )
        assert (
            row.documents_failed,
            row.documents_kept_with,
            row.documents_kept_without,
        ) == expected


def test_filter_thresholds_are_inclusive_and_text_is_split_once(spark, draw):
    words = generate_words(draw, 80)
    half_repeated = " ".join(words[:25] + words[25:75] + words[:25])
    rows = [
        (1, " ".join(words[:50])),
        (2, " ".join(words[:49])),
        (3, half_repeated),
        (3, half_repeated),
        (4, None),
    ]
    docs_df = table(spark, rows)
    filtered_df = quality.filter_by_quality(docs_df)
    assert get_executed_plan(filtered_df).count("split(") <= 1
    assert_same_rows(
        filtered_df.collect(), docs_df.filter("doc_id IN (1, 3)").collect()
    )


def test_empty_input_returns_no_metrics_and_zero_ablation_counts(spark):
    metrics_df = quality.compute_quality_metrics(table(spark, []))
    assert metrics_df.collect() == []
    assert {
        row[2:] for row in quality.compute_rule_ablations(metrics_df).collect()
    } == {(0, 0, 0, 0, 0)}


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_short"):
        quality.QualityPolicy(9, ("tasteful",))


def test_query_matches_brute_force_and_agrees_with_labels(spark, extract):
    metrics_by_id = collect_by_key(
        queries.quality_ledger(spark, str(extract)), "doc_id"
    )
    rows = read_dataset_columns(extract, "documents", "doc_id", "text")
    assert_same_rows(
        (row[:6] for row in metrics_by_id.values()),
        [brute_force_quality_metrics(*row) for row in rows],
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in metrics_by_id.values()
    )
    labels = read_dataset_columns(extract, "labels", "doc_id", "quality")
    label_matches = [
        metrics_by_id[doc_id].kept == bool(label)
        for doc_id, label in labels
        if not metrics_by_id[doc_id].base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
