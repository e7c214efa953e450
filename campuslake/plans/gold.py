"""Silver to Gold: build, audit, publish, verify and export the marts."""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from campuslake.errors import PublishError
from campuslake.functions.numbers import total
from campuslake.functions.quoting import literal
from campuslake.marts.registry import MARTS, PARENTS, Mart, build_waves, lookup_keys
from campuslake.operators.frames import (
    derive,
    create_literal_table,
    project,
    merge_summaries,
    summarise,
)
from campuslake.operators.keys import Key, count_key_violations, count_duplicate_keys
from campuslake.operators.tally import (
    COUNT_ALL_ROWS,
    CounterSpec,
    null_cells,
    compute_counters,
)
from campuslake.runtime import run_concurrently
from campuslake.sources import files
from campuslake.sources.database import Database
from campuslake.sources.lake import Lake
from campuslake.sources.tables import Tables
from campuslake.sources.versions import StagedVersion
from campuslake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PUBLICATIONS_FOLDER = "publications"


@dataclass
class Publication:
    """The result of one attempt to publish a mart. Fields stay None for steps the attempt did not reach."""

    mart: str
    problems: list[str]
    repeated_keys: list[str]
    audit: dict | None = None
    published_rows: int | None = None
    distinct_keys: int | None = None
    exported_rows: int | None = None
    database_load: Literal["loaded", "skipped"] | None = None

    @property
    def load_verified(self) -> bool:
        """Whether the published row count and distinct key count both match the Silver table's row count."""
        return (
            self.audit is not None
            and self.published_rows == self.distinct_keys == self.audit["expected_rows"]
        )


class StagedMart(NamedTuple):
    """An audited mart that is not yet visible to readers. ``staged`` is None if the mart was not built."""

    record: Publication
    staged: StagedVersion | None


def build_gold(
    silver: Tables,
    lake: Lake,
    names: Iterable[str] = MARTS,
    *,
    strict: bool = True,
    database: Database | None = None,
) -> list[Publication]:
    """Publish the named marts (all by default) and load them into ``database`` if one is given.

    In strict mode, a duplicate lookup key or a failed audit aborts the run, and that mart and all later ones keep
    their existing published table and export. In report mode, failures are only recorded.
    """
    staged_marts = prepare_marts(silver, lake, names, stop_at_repeated_key=strict)
    return publish_marts(staged_marts, lake, strict=strict, database=database)


def publish_mart(
    mart: Mart,
    silver: Tables,
    lake: Lake,
    *,
    strict: bool = True,
    database: Database | None = None,
) -> Publication:
    """Run ``build_gold`` for a single mart."""
    return build_gold(silver, lake, [mart.name], strict=strict, database=database)[0]


def prepare_marts(
    silver: Tables,
    lake: Lake,
    names: Iterable[str] = MARTS,
    *,
    stop_at_repeated_key: bool = False,
) -> list[StagedMart]:
    """Write the marts to staging concurrently, audit them, and save their publication records.

    Each lookup key is checked once across all marts. Downstream marts read the staged output of their upstream marts.
    """
    names = set(names)
    if unknown_names := sorted(names - set(MARTS)):
        raise ValueError(f"Unknown marts {unknown_names}; choose from {list(MARTS)}")
    selected_marts = [mart for mart in MARTS.values() if mart.name in names]
    duplicate_counts = count_duplicate_keys(lookup_keys(silver, selected_marts))
    publications = {}
    buildable_names = []
    staged_versions = {}
    for mart in selected_marts:
        problems = [
            f"{key} has {duplicate_counts[key]} surplus row(s)"
            for key in mart.lookup_keys
            if key in duplicate_counts
        ]
        publications[mart.name] = Publication(
            mart.name,
            problems,
            [key for key in mart.lookup_keys if key in duplicate_counts],
        )
        if problems and stop_at_repeated_key:
            break
        buildable_names.append(mart.name)

    def stage_and_audit(name: str) -> StagedVersion:
        mart = MARTS[name]
        publication = publications[name]
        upstream_dfs = (
            staged_versions[source].rows if source in staged_versions else None
            for source in mart.upstream
        )
        staged_version = lake.warehouse.stage(name, mart.build(silver, *upstream_dfs))
        publication.audit = mart.audit(staged_version.rows, silver).first().asDict()
        publication.problems += mart.audit_failures(publication.audit)
        _save_publication(publication, lake)
        return staged_version

    for build_stage in build_waves(buildable_names):
        staged_versions.update(
            run_concurrently(lake.spark, stage_and_audit, build_stage)
        )
    return [
        StagedMart(publication, staged_versions.get(name))
        for name, publication in publications.items()
    ]


def publish_marts(
    staged_marts: Sequence[StagedMart],
    lake: Lake,
    *,
    strict: bool = True,
    database: Database | None = None,
) -> list[Publication]:
    """Publish, verify and export staged marts. Strict mode runs sequentially and raises on the first failure."""

    def publish(index: int) -> Publication:
        try:
            return _publish(staged_marts[index], lake, strict, database)
        finally:
            _save_publication(staged_marts[index].record, lake)

    indices = range(len(staged_marts))
    return list(
        map(publish, indices)
        if strict
        else run_concurrently(lake.spark, publish, indices).values()
    )


def _publish(
    staged_mart: StagedMart, lake: Lake, strict: bool, database: Database | None
) -> Publication:
    publication = staged_mart.record
    mart = MARTS[staged_mart.record.mart]
    if publication.problems and strict:
        raise PublishError(mart.name, publication.problems)
    published_df = lake.warehouse.publish(staged_mart.staged)
    publication.published_rows, publication.distinct_keys = _count_rows_and_keys(
        published_df, mart.key
    )
    if not publication.load_verified:
        publication.problems.append(
            f"{publication.published_rows} rows and {publication.distinct_keys} keys were read back"
        )
        if strict:
            raise PublishError(mart.name, publication.problems)
    for problem in publication.problems:
        log.warning("Published %s although %s", mart.name, problem)

    if database and publication.load_verified:
        database.load(published_df, mart.name, mart.key, publication.published_rows)
        publication.database_load = "loaded"
    elif database:
        log.warning(
            "The database keeps its earlier %s, because the new one cannot take a primary key",
            mart.name,
        )
        publication.database_load = "skipped"
    publication.exported_rows = lake.exports.copy(mart.name, published_df).count()
    return publication


def _save_publication(publication: Publication, lake: Lake) -> None:
    files.write_text(
        lake.spark,
        f"{lake.reports.root}/{PUBLICATIONS_FOLDER}/{publication.mart}.json",
        json.dumps(asdict(publication)),
    )


def _count_rows_and_keys(df: DataFrame, key: str) -> tuple[int, int]:
    """Return the row count and the number of distinct non-null keys."""
    counts = count_key_violations({0: Key(df, [key])}).first()
    if counts is None:
        return 0, 0
    return counts.row_count, counts.row_count - counts.duplicated_rows - min(
        counts.null_rows, 1
    )


def summarise_publications(
    spark: SparkSession, publications: Iterable[Publication]
) -> DataFrame:
    """Return one row per published mart with its expected, published and exported row counts."""
    rows = (
        (
            list(MARTS).index(publication.mart) + 1,
            publication.mart,
            MARTS[publication.mart].key,
            publication.audit["expected_rows"],
            publication.published_rows,
            publication.distinct_keys,
            publication.exported_rows,
            publication.load_verified,
            publication.audit["is_valid"],
        )
        for publication in publications
    )
    schema = (
        "sort_order int, table_name string, key_column string, expected_rows bigint, published_rows bigint, "
        "distinct_keys bigint, exported_rows bigint, load_verified boolean, audit_passed boolean"
    )
    return create_literal_table(spark, rows, schema)


def build_mart_inventory(marts: Tables, silver: Tables) -> DataFrame:
    """Report which of the seven marts exist and whether each matches the row count of its Silver table."""
    specs = []
    for name, mart in MARTS.items():
        labels = (name, name in marts)
        specs.append(
            CounterSpec(
                silver[mart.grain],
                labels,
                {"expected_rows": COUNT_ALL_ROWS, "found_rows": "0"},
            )
        )
        if name in marts:
            specs.append(
                CounterSpec(marts[name], labels, {"found_rows": COUNT_ALL_ROWS})
            )
    return project(
        compute_counters(specs, "table_name string, is_available boolean"),
        "table_name",
        "is_available",
        row_count="if(is_available, found_rows, NULL)",
        expected_rows="expected_rows",
        is_valid="is_available AND found_rows = expected_rows",
    )


def check_mart_relationships(warehouse: Warehouse) -> DataFrame:
    """For each mart in the catalog, count rows, columns, nulls, distinct keys and rows matched in its parent mart."""
    summary_dfs = []
    for name in (name for name in MARTS if name in warehouse):
        mart_df, (parent, join_key) = warehouse[name], PARENTS.get(name, (None, None))
        key_stats_df = count_key_violations({0: Key.of_join(mart_df, MARTS[name].key)})
        metric_dfs = [
            summarise(
                mart_df, row_count="count(*)", null_cells=total(null_cells(mart_df))
            ),
            summarise(key_stats_df, distinct_keys=total("row_count - duplicated_rows")),
        ]
        if parent and parent in warehouse:
            matched_counts_df = summarise(mart_df, join_key, held="count(*)").join(
                warehouse[parent], join_key, "left_semi"
            )
            metric_dfs.append(summarise(matched_counts_df, linked_rows=total("held")))
        summary_dfs += (
            derive(
                df, table_name=literal(name), column_count=f"{len(mart_df.columns)}L"
            )
            for df in metric_dfs
        )
    metric_names = (
        "row_count",
        "column_count",
        "null_cells",
        "distinct_keys",
        "linked_rows",
    )
    empty_df = create_literal_table(
        warehouse.spark,
        [],
        "table_name string, " + ", ".join(f"{c} bigint" for c in metric_names),
    )
    return merge_summaries([empty_df, *summary_dfs], ["table_name"])
