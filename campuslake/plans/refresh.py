"""The full refresh: raw CSV files to Bronze, to validated Silver, to the published marts."""

import hashlib
import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from campuslake.errors import DataError, MissingTableError
from campuslake.marts.registry import MARTS
from campuslake.operators.frames import summarise
from campuslake.operators.tally import CounterSpec, compute_counters
from campuslake.plans.bronze import build_bronze
from campuslake.plans.gold import build_gold
from campuslake.plans.journal import Run
from campuslake.plans.silver import build_silver
from campuslake.quality.rules import RULES, Rule
from campuslake.runtime import run_concurrently
from campuslake.sources.database import Database
from campuslake.sources.lake import Lake
from campuslake.sources.raw import file_manifest
from campuslake.sources.tables import null_counter, row_counter

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


def refresh(
    spark: SparkSession,
    raw_root: str,
    output_root: str,
    *,
    strict: bool = True,
    namespace: str = "gold",
) -> Lake:
    """Rebuild every layer under ``output_root`` from the CSV files under ``raw_root``."""
    lake = Lake.at(spark, output_root, namespace)
    refresh_lake(raw_root, lake, strict=strict)
    return lake


def refresh_lake(
    raw_root: str,
    lake: Lake,
    *,
    strict: bool = True,
    rules: Sequence[Rule] = RULES,
    database: Database | None = None,
    retries: int = 1,
    single_line: Collection[str] = (),
) -> Run:
    """Build the layers in order, each from the previous layer's written tables, overwriting earlier output.

    Only the current batch is used. If it lacks a declared table, the run fails before anything is written,
    regardless of ``strict``. Undeclared tables found only in earlier batches are no longer part of Bronze or Silver.

    A layer is retried unless it fails on bad data or a missing table. If the run still fails, calling this
    again resumes after the last finished layer, unless the raw files, the mode or the rules have changed.
    """
    steps: dict[str, Callable[[], object]] = {
        "bronze": lambda: build_bronze(
            raw_root,
            lake,
            strict=strict,
            required=lake.declared,
            single_line=single_line,
        ),
        "silver": lambda: build_silver(
            lake.bronze.tables(), lake, strict=strict, rules=rules
        ),
        "gold": lambda: build_gold(
            lake.silver.tables(), lake, strict=strict, database=database
        ),
    }
    fingerprint = _compute_fingerprint(
        lake.spark, raw_root, strict, tuple(rules), lake.declared
    )
    run = Run.open(lake.spark, f"{lake.root}/journal", fingerprint)
    for layer in LAYERS:
        if run.has_finished(layer):
            log.info("Keeping the finished %s layer", layer)
        else:
            _run_with_retries(run, layer, steps[layer], retries)
    run.close()
    return run


def _run_with_retries(
    run: Run, layer: str, step: Callable[[], object], retries: int
) -> None:
    for retries_left in range(retries, -1, -1):
        log.info("Building the %s layer", layer)
        run.record_start(layer)
        try:
            step()
        except Exception as error:
            if isinstance(error, (DataError, MissingTableError)) or not retries_left:
                raise
            log.exception("The %s layer failed and is tried again", layer)
        else:
            run.record_finish(layer)
            return


def _compute_fingerprint(spark: SparkSession, raw_root: str, *settings: object) -> str:
    """Return a short hash of the settings and the paths, sizes and modification times of the raw files."""
    manifest_hash_df = summarise(
        file_manifest(spark, raw_root),
        files="bit_xor(xxhash64(path, size_bytes, modified_at))",
    )
    return hashlib.sha256(
        repr((manifest_hash_df.first().files, *settings)).encode()
    ).hexdigest()[:16]


def profile_layers(lake: Lake) -> DataFrame:
    """Read back every Bronze table, Silver table and published mart, and return its row, column and null counts."""
    layers = dict(
        zip(
            LAYERS,
            (lake.bronze.tables(), lake.silver.tables(), lake.warehouse.tables(MARTS)),
        )
    )

    def build_counter_spec(table_ref: tuple[str, str]) -> CounterSpec:
        tables, name = layers[table_ref[0]], table_ref[1]
        counters = {
            "row_count": row_counter(tables, name),
            "null_cells": null_counter(tables, name),
        }
        return CounterSpec(
            tables[name], (*table_ref, len(tables[name].columns)), counters
        )

    specs = run_concurrently(
        lake.spark,
        build_counter_spec,
        [(layer, name) for layer in LAYERS for name in layers[layer]],
    )
    counts = compute_counters(
        specs.values(), "layer string, table_name string, column_count bigint"
    )
    return counts.selectExpr(
        "layer", "table_name", "row_count", "column_count", "null_cells"
    )
