"""Queries that run each corpus operator with default settings on a full table from a directory of Parquet datasets.

When an operator returns texts or token ids, the query reports their sizes and SHA-256 digests, so that two runs
can be compared without storing their output.
"""

from pyspark.sql import DataFrame, SparkSession

from campuslake.functions.quoting import literal
from campuslake.llm import (
    decontamination,
    jaccard,
    licenses,
    pii,
    quality,
    repeats,
    tokenization,
    wrappers,
)
from campuslake.llm.expressions import struct
from campuslake.operators.frames import derive, project
from campuslake.sources.files import read_parquet


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base policy and whether it passes the standard one."""
    metrics_df = quality.apply_policy(
        quality.compute_quality_metrics(_read_table(spark, data_dir, "documents"))
    )
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    other_cols = (name for name in metrics_df.columns if name not in leading_cols)
    return derive(metrics_df, base_failed=f"NOT {quality.BASE_POLICY.passes}").select(
        *leading_cols, *other_cols
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words the standard policy keeps with and without each quality rule."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(_read_table(spark, data_dir, "documents"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's base PII spans, and all its spans as ``kind:start:end``."""
    kinds_expr = f"array({', '.join(map(literal, pii.BASE_KINDS))}, s.kind)"
    sort_key_expr = struct(
        rank=f"array_position({kinds_expr}, s.kind)",
        kind="s.kind",
        start="s.start",
        end="s.end",
    )

    def format_spans_expr(spans_expr: str) -> str:
        sorted_spans_expr = f"sort_array(transform({spans_expr}, s -> {sort_key_expr}))"
        return f"concat_ws(',', transform({sorted_spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    return project(
        pii.find_spans(_read_table(spark, data_dir, "documents")),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}')))"
            for kind in pii.BASE_KINDS
        },
        base_sha256=f"sha2({format_spans_expr('filter(spans, s -> s.base)')}, 256)",
        spans=format_spans_expr("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and top score, with the count and position range of its base notices."""
    notices_df = derive(
        licenses.scan(_read_table(spark, data_dir, "documents")),
        base="filter(notices, n -> n.base)",
    )
    return project(
        notices_df,
        "doc_id",
        "n_words",
        n_base="bigint(size(base))",
        first_word="array_min(base.word)",
        last_word="array_max(base.word)",
        base_labels="concat_ws(',', sort_array(array_distinct(base.label)))",
        labels="concat_ws(',', sort_array(array_distinct(notices.label)))",
        score="coalesce(array_max(notices.score), 0D)",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair that shares a passage."""
    return decontamination.find_overlaps(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-passage statistics and the digest of its deduplicated text.

    ``n_passage_words`` counts the words in repeated passages of 50 words or more, including those too short to remove.
    """
    return project(
        repeats.remove_repeats(
            _read_table(spark, data_dir, "documents"),
            passage_words=repeats.PASSAGE_WORDS,
        ),
        "doc_id",
        "n_bytes",
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
        n_passage_words="aggregate(passages, 0L, (words, p) -> words + p.end - p.start)",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest document id in its near-duplicate cluster."""
    return jaccard.find_connected_components(_read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    return derive(
        wrappers.extract(_read_table(spark, data_dir, "pages")),
        n_chars="bigint(length(text))",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    return project(
        tokenization.round_trip(_read_table(spark, data_dir, "documents")),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(cast(ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet")
