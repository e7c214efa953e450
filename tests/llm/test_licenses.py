"""Tests for license detection against a brute-force scan of every template at every word position."""

import re

import pytest

from campuslake.llm import licenses, queries
from tests.comparison import assert_same_rows
from tests.helpers import collect_by_key, get_executed_plan
from tests.llm.corpus import read_dataset_columns, table, with_edge_case_rows


def brute_force_license_matches(text, templates=licenses.TEMPLATES):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    notices = []
    for template in templates:
        required_words = [
            (offset, word)
            for offset, (word, is_required) in enumerate(template.words())
            if is_required
        ]
        for pos in (
            pos for pos, word in enumerate(words) if word == required_words[0][1]
        ):
            if all(
                words[pos + offset - required_words[0][0] :][:1] == [word]
                for offset, word in required_words
            ):
                notices.append((pos, template.label))
    return len(words), sorted(notices)


def test_indexed_scan_matches_brute_force(spark, draw):
    notice_texts = [
        re.sub("[{}]", "", template.wording) for template in licenses.TEMPLATES
    ]
    fragments = notice_texts + [
        " ".join(text.split()[word_slice])
        for text in notice_texts
        for word_slice in (slice(1, 99), slice(-1))
    ]
    texts = [
        draw.choice(" _\né").join(draw.choices(fragments, k=5)).swapcase()
        for _ in range(200)
    ]
    rows = with_edge_case_rows(
        [*texts, "cc cc by nc cc by nc", "filler " * 200_000 + "under the MIT license"]
    )
    results = licenses.scan(table(spark, rows)).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [(notice.word, notice.label) for notice in row.notices],
        )
        for row in results
    ]
    assert_same_rows(
        actual, [(doc_id, *brute_force_license_matches(text)) for doc_id, text in rows]
    )


def test_optional_words_increase_score_and_key_phrases_are_required(spark):
    templates = [
        licenses.LicenseTemplate("kind", "shared under the {Kind License}, edition {7}")
    ]
    texts = [
        "Shared under the Kind License, edition 7",
        "Kind License v 7",
        "Kind License 7",
        "Kind License v 7",
    ]
    rows_by_id = collect_by_key(
        licenses.scan(table(spark, enumerate(texts)), templates), "doc_id"
    )
    assert [
        [notice.score for notice in rows_by_id[doc_id].notices] for doc_id in range(4)
    ] == [[1], [pytest.approx(3 / 7)], [], []]


def test_indexes_templates_by_rarest_required_words():
    patterns = [
        "{the alpha public license} zebra",
        "{the beta public license}",
        "{the license}",
    ]
    index = licenses.build_index(
        [licenses.LicenseTemplate("any", pattern) for pattern in patterns]
    )
    assert [anchor["word"] for anchor in index[0]["anchors"]] == ["alpha", "public"]
    with pytest.raises(ValueError, match="key phrase"):
        licenses.build_index([licenses.LicenseTemplate("any", "nothing mandatory")])


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan(table(spark, [])).collect() == []


def test_query_reports_base_notices_without_shuffle(spark, extract):
    result_df = queries.license_notices(spark, str(extract))
    rows_by_id = collect_by_key(result_df, "doc_id")
    base_templates = [template for template in licenses.TEMPLATES if template.base]
    for doc_id, text in read_dataset_columns(extract, "documents", "doc_id", "text"):
        n_words, notices = brute_force_license_matches(text, base_templates)
        positions = [pos for pos, _ in notices]
        labels = sorted({label for _, label in notices})
        bounds = min(positions, default=None), max(positions, default=None)
        assert rows_by_id[doc_id][1:6] == (
            n_words,
            len(positions),
            *bounds,
            ",".join(labels),
        )
        assert (
            set(labels) <= set(rows_by_id[doc_id].labels.split(","))
            and 0 <= rows_by_id[doc_id].score <= 1
        )
    assert "Exchange" not in get_executed_plan(result_df)
