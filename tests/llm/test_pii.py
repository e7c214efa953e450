"""Tests for PII detection and redaction against reference regexes. All addresses, numbers and credentials are fake."""

import hashlib
import re

from campuslake.llm import pii, queries
from campuslake.operators.frames import create_literal_table
from tests.comparison import assert_same_rows
from tests.helpers import collect_by_key
from tests.llm.corpus import read_dataset_columns, table, with_edge_case_rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_bootstrapped_pii(spark, texts, config=pii.BootstrapConfig()):
    rows = pii.find_spans(table(spark, enumerate(texts)), config).collect()
    return {
        (s.kind, texts[row.doc_id][s.start : s.end])
        for row in rows
        for s in row.spans
        if not s.base
    }


def test_base_spans_match_reference_regexes(spark, draw):
    fragments = "a b.c _ @ @ . . - + +1 ( ) 1 25 256 0001 555 4111111111111111 1.2.3 x@y.z 😀 é".split() + [
        " ",
        " ",
        "\n",
    ]
    texts = [
        "".join(draw.choices(fragments, k=draw.randint(1, 40))) for _ in range(500)
    ]
    rows = with_edge_case_rows(
        [
            "a@b.c_d@e.f 1.2.3.4.5.6.7.8",
            "😀 +4222222222222 1.1.1.0000000000000255",
            *texts,
        ]
    )
    results = pii.find_spans(
        table(spark, rows), pii.BootstrapConfig(iterations=0)
    ).collect()
    spans = [
        (row.doc_id, sorted((s.kind, s.start, s.end) for s in row.spans if s.base))
        for row in results
    ]
    assert_same_rows(
        spans, [(doc_id, sorted(brute_force_pii_spans(text))) for doc_id, text in rows]
    )


def test_handles_long_character_runs_and_many_spans_without_truncation(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000 + "b",
        "+1" + " " * 200_000,
        "é a@b.c" * 20_000,
    ]
    texts.append("1 " * 100_000 + "1x")
    expected = [*texts[:2], "<EMAIL>", texts[3], "é <EMAIL>" * 20_000, texts[5]]
    redacted_df = pii.redact(
        table(spark, enumerate(texts)), pii.BootstrapConfig(iterations=1)
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == expected


def test_bootstrapping_iteratively_learns_new_identifiers_and_patterns(
    spark, large_tables
):
    local_numbers = [f"555-01{number:02}" for number in range(12)]
    texts = [
        f"Please call me at +1 202 555 0{number:03} today" for number in range(100, 200)
    ]
    texts += [f"Do call me at {number} soon" for number in local_numbers]
    texts += [f"Front desk line: {number}" for number in [*local_numbers, "555-0177"]]
    texts += [f"We shipped order {number} today" for number in range(700_000, 700_040)]
    texts += ["We shipped order +1 202 555 0100 today"] * 500
    assert detect_bootstrapped_pii(spark, texts, pii.BootstrapConfig(iterations=1)) == {
        ("phone", number) for number in local_numbers
    }
    assert detect_bootstrapped_pii(spark, texts) == {
        ("phone", number) for number in [*local_numbers, "555-0177"]
    }


def test_known_entities_seed_new_pii_type(spark):
    badges = [f"EMP-{number}" for number in range(40_100, 40_110)]
    known_entities_df = create_literal_table(
        spark, [("badge", badge) for badge in badges[:8]], "kind string, value string"
    )
    texts = [f"Issued staff badge {badge} on Monday" for badge in badges] + [
        "Model XJ-90210 is sold out"
    ]
    assert detect_bootstrapped_pii(
        spark, texts, pii.BootstrapConfig(known=known_entities_df)
    ) == {("badge", badge) for badge in badges}


def test_redaction_merges_overlapping_spans_and_preserves_rows_and_columns(spark):
    cases = [
        (1, "😀 a@b.org, 10.0.0.1.", "😀 <EMAIL>, <IP>."),
        (1, "😀 a@b.org, 10.0.0.1.", "😀 <EMAIL>, <IP>."),
        (2, "+4222222222222 or u@10.0.0.1!", "<PHONE> or <EMAIL>!"),
        (None, 'token = "abcdefabcdefabcdefab"', 'token = "<SECRET>"'),
        (4, "4111111111111112 is no card", "4111111111111112 is no card"),
        (5, None, None),
        (6, "", ""),
    ]
    redacted_df = pii.redact(table(spark, [case[:2] for case in cases]))
    assert_same_rows(
        redacted_df.collect(), table(spark, [case[::2] for case in cases]).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert pii.find_spans(table(spark, [])).collect() == []


def test_query_counts_and_hashes_base_spans(spark, extract):
    rows_by_id = collect_by_key(queries.personal_data(spark, str(extract)), "doc_id")
    for doc_id, text in read_dataset_columns(extract, "documents", "doc_id", "text"):
        spans = [":".join(map(str, span)) for span in brute_force_pii_spans(text)]
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_DETECTORS
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span for span in rows_by_id[doc_id].spans.split(",") if span in spans
        ] == spans
