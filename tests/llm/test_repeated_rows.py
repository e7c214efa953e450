"""Data skew tests in which one row, including its id, is duplicated thousands of times. The email address is fake."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from campuslake.llm import decontamination, jaccard, pii, repeats
from campuslake.llm.expressions import skew_join_findings, pack_documents
from campuslake.operators import skew
from campuslake.runtime import materialise, session_settings
from tests.llm.corpus import generate_words, table

DUPLICATE_COUNT = 6_000


@pytest.fixture
def passage(draw):
    return " ".join(generate_words(draw, 300))


@pytest.fixture
def docs(spark, passage, large_tables):
    """Yield the hot-key rows, a row sharing their passage and an unrelated row, with AQE coalescing disabled."""
    rows = [(1, f"{passage} ann@example.com")] * DUPLICATE_COUNT + [
        (2, f"{passage}!"),
        (3, "unrelated"),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield materialise(table(spark, rows))


def count_rows_asserting_no_skew(df):
    """Count occurrences of each row, asserting that no partition holds more than half of the rows."""
    rows = df.select("*", spark_partition_id()).collect()
    assert max(Counter(row[-1] for row in rows).values()) <= len(rows) / 2
    return Counter(row[:-1] for row in rows)


def test_hot_key_detection_prunes_text_column_for_distinct_ids(
    spark, large_tables, monkeypatch, capsys
):
    distinct_df = pack_documents(
        materialise(table(spark, enumerate(["same text"] * 100)))
    )
    original_hot_keys = skew.hot_keys

    def hot_keys_with_explain(df, *args):
        df.explain("formatted")
        return original_hot_keys(df, *args)

    monkeypatch.setattr(skew, "hot_keys", hot_keys_with_explain)
    assert skew_join_findings(distinct_df, distinct_df.select("key")).count() == 100
    assert re.findall("ReadSchema: (.*)", capsys.readouterr().out) == [
        "struct<doc_id:bigint>"
    ]


def test_removes_passages_from_every_duplicate_row(docs):
    result_df = repeats.remove_repeats(docs).selectExpr("doc_id", "string(kept)")
    assert count_rows_asserting_no_skew(result_df) == {
        (1, ""): DUPLICATE_COUNT,
        (2, "!"): 1,
        (3, "unrelated"): 1,
    }


def test_reports_pii_span_once_per_duplicate_row(docs):
    span_counts_df = pii.find_spans(docs).selectExpr("doc_id", "size(spans)")
    assert count_rows_asserting_no_skew(span_counts_df) == {
        (1, 1): DUPLICATE_COUNT,
        (2, 0): 1,
        (3, 0): 1,
    }


def test_redacts_every_duplicate_row(docs):
    redacted_df = pii.redact(docs).selectExpr("doc_id", "endswith(text, ' <EMAIL>')")
    assert count_rows_asserting_no_skew(redacted_df) == {
        (1, True): DUPLICATE_COUNT,
        (2, False): 1,
        (3, False): 1,
    }


def test_decontamination_preserves_clean_duplicate_rows(spark, draw, docs):
    item_text = " ".join(generate_words(draw, 20))
    benchmark_df = table(spark, [(1, item_text)], "item_id long, text string")
    clean_df = decontamination.decontaminate(
        docs.union(table(spark, [(4, item_text)])), benchmark_df
    )
    assert count_rows_asserting_no_skew(clean_df.select("doc_id")) == {
        (1,): DUPLICATE_COUNT,
        (2,): 1,
        (3,): 1,
    }


def test_deduplication_keeps_one_row_per_cluster(docs):
    assert sorted(
        row.doc_id for row in jaccard.drop_near_duplicates(docs).collect()
    ) == [1, 3]
