"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output and the directory containing the ``documents`` and
``benchmark`` datasets. All stages except the last preserve their input columns, regardless of name. Empty input
produces empty output, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from campuslake.llm import decontamination, jaccard, pii, quality, tokenization
from campuslake.llm.execution import staged
from campuslake.operators.frames import derive
from campuslake.runtime import build_session
from campuslake.sources.files import read_parquet


def filter_quality(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts. Does not deduplicate."""
    return quality.filter_by_quality(docs_df)


def drop_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per group (nulls last). Texts with no words are kept."""
    return jaccard.drop_near_duplicates(docs_df)


def decontaminate(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that share a passage with the benchmark. Keeps null or empty texts and uncontaminated duplicates."""
    return decontamination.decontaminate(
        docs_df, read_parquet(spark, f"{data_dir}/benchmark.parquet")
    )


def redact_personal_data(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` if present (null for null text). No rows are dropped."""
    redacted_df = pii.redact(docs_df)
    return (
        derive(redacted_df, n_chars="bigint(length(text))")
        if "n_chars" in docs_df.columns
        else redacted_df
    )


def tokenize(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens`` for each row. Null text yields no tokens."""
    return derive(tokenization.round_trip(docs_df), n_tokens="bigint(size(ids))")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet in the shared directory."""
    docs_df = read_parquet(spark, f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs_df = staged(stage(spark, docs_df, data_dir))
    return docs_df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
