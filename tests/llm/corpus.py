"""Synthetic documents and shared helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from campuslake.operators.frames import derive, create_literal_table

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key document words lines kept failure_bits n_words size digest leader seed piece item at spans cuts rest "
    "redacted kind value start end bucket marks host path rule verdict wrapper ids decoded notices layout section"
).split()

EDGE_CASE_DOCUMENTS = (
    None,
    "",
    " \n\t ",
    "one",
    "Ünï çödé 😀 中文 x",
    "a b c d",
    "\x00 nul",
)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    return derive(
        create_literal_table(spark, rows, schema).repartition(3),
        **dict.fromkeys(CONFLICTING_COLUMNS, "'extra'"),
    )


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids to the texts and edge-case documents, then append a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_DOCUMENTS]))
    return [*rows, rows[0], (1, "another text under the same id"), (None, texts[1])]


def read_dataset_columns(extract_dir: Path, dataset: str, *columns: str) -> list[tuple]:
    """Read the given columns of an extract's Parquet dataset as row tuples."""
    return list(
        zip(
            *pq.read_table(extract_dir / f"{dataset}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
