"""Registry of the seven marts in publishing order, with their build functions, key checks and audits."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from campuslake.functions.logic import all_of
from campuslake.functions.numbers import total
from campuslake.marts import academic, audits, billing, crm, students, subscriptions
from campuslake.model import TABLES
from campuslake.operators.frames import (
    derive,
    label_counts,
    prune_columns,
    project,
    merge_summaries,
    summarise,
)
from campuslake.operators.keys import Key, count_key_violations
from campuslake.runtime import run_concurrently, materialise
from campuslake.sources.tables import Tables, TableSet


@dataclass(frozen=True)
class Mart:
    """A Gold table with exactly one row per row of the Silver table ``grain``.

    ``build`` takes the Silver tables, optionally followed by the materialised ``upstream`` marts. ``lookup_keys``
    lists the many-to-one join keys that must be unique, as ``table.column``. If ``has_summaries`` is set, the mart
    joins aggregates one-to-one, so the grain table's primary key must be unique as well.
    """

    name: str
    grain: str
    build: Callable[..., DataFrame]
    checks: audits.Audit
    lookup_keys: tuple[str, ...] = ()
    upstream: tuple[str, ...] = ()
    has_summaries: bool = False

    @property
    def key(self) -> str:
        """The mart's primary key."""
        return TABLES[self.grain].key[0]

    @property
    def audited_expressions(self) -> list[str]:
        """All SQL expressions that the audit evaluates on the mart."""
        counters = (*self.checks.blocking.values(), *self.checks.informational.values())
        return [
            self.key,
            *counters,
            *(control.column for control in self.checks.control_totals),
        ]

    def audit(self, mart_df: DataFrame, silver: Tables) -> DataFrame:
        """Return a single row with the audit counters and ``is_valid``.

        The primary key is checked separately from the other counters, so only the key column is shuffled.
        """
        controls = self.checks.control_totals
        actual_df = summarise(
            mart_df,
            actual_rows="count(*)",
            **self.checks.blocking,
            **{control.name: total(control.column) for control in controls},
            **self.checks.informational,
        )
        key_violations_df = summarise(
            count_key_violations({0: Key(mart_df, [self.key])}), **self._grain_counters
        )
        expected_dfs = [summarise(silver[self.grain], expected_rows="count(*)")]
        expected_dfs += [
            summarise(c.source_rows(silver), **{c.expectation: "count(*)"})
            for c in controls
        ]
        return project(
            merge_summaries([actual_df, key_violations_df, *expected_dfs]),
            "actual_rows",
            "expected_rows",
            *self._grain_counters,
            *self.checks.blocking,
            *(
                name
                for control in controls
                for name in (control.name, control.expectation)
            ),
            *self.checks.informational,
            is_valid=all_of(
                f"{name} = {target or 0}" for name, target in self._targets.items()
            ),
        )

    def audit_failures(self, result: Mapping[str, object]) -> list[str]:
        """Return a message for each failed counter in an audit result."""
        return [
            f"{name} is {result[name]}, not {expected}"
            for name, expected in self.failed_counters(result).items()
        ]

    def failed_counters(self, result: Mapping[str, object]) -> dict[str, object]:
        """Map each failed counter in an audit result to its expected value."""
        expected = {
            name: result[target] if target else 0
            for name, target in self._targets.items()
        }
        return {
            name: target for name, target in expected.items() if result[name] != target
        }

    def blocking_total(self, result: Mapping[str, int]) -> int:
        """Sum the counters in an audit result that are required to be 0."""
        return sum(
            result[name] for name, target in self._targets.items() if target is None
        )

    @property
    def _grain_counters(self) -> dict[str, str]:
        return {
            f"null_{self.key}s": total("null_rows"),
            f"duplicated_{self.key}s": total("duplicated_rows"),
        }

    @property
    def _targets(self) -> dict[str, str | None]:
        """Mapping of each checked counter to the counter it must equal, or to None if it must be 0."""
        return {
            "actual_rows": "expected_rows",
            **dict.fromkeys([*self._grain_counters, *self.checks.blocking]),
            **{
                control.name: control.expectation
                for control in self.checks.control_totals
            },
        }


_MARTS = (
    Mart(
        "academic_performance",
        "enrollments",
        academic.academic_performance,
        audits.ACADEMIC_PERFORMANCE,
        (
            "courses.course_id",
            "professors.professor_id",
            "semesters.semester_id",
            "customers.external_ref",
        ),
        has_summaries=True,
    ),
    Mart(
        "invoice_financial",
        "invoices",
        billing.invoice_financial,
        audits.INVOICE_FINANCIAL,
        ("customers.customer_id",),
        has_summaries=True,
    ),
    Mart(
        "product_sales",
        "invoice_items",
        billing.product_sales,
        audits.PRODUCT_SALES,
        ("invoices.invoice_id", "products.product_id", "customers.customer_id"),
    ),
    Mart(
        "subscription_portfolio",
        "subscriptions",
        subscriptions.subscription_portfolio,
        audits.SUBSCRIPTION_PORTFOLIO,
        ("products.product_id", "customers.customer_id"),
    ),
    Mart(
        "crm_opportunity",
        "opportunities",
        crm.crm_opportunity,
        audits.CRM_OPPORTUNITY,
        ("accounts.account_id",),
        has_summaries=True,
    ),
    Mart("crm_lead", "leads", crm.crm_lead, audits.CRM_LEAD),
    Mart(
        "student_360",
        "students",
        students.student_360,
        audits.STUDENT_360,
        (
            "courses.course_id",
            "products.product_id",
            "customers.customer_id",
            "customers.external_ref",
        ),
        upstream=(
            "academic_performance",
            "invoice_financial",
            "subscription_portfolio",
        ),
        has_summaries=True,
    ),
)

MARTS = {mart.name: mart for mart in _MARTS}

# Maps each child mart to its parent mart and their many-to-one join key.
PARENTS = {
    "academic_performance": ("student_360", "student_id"),
    "subscription_portfolio": ("student_360", "student_id"),
    "invoice_financial": ("student_360", "student_id"),
    "product_sales": ("invoice_financial", "invoice_id"),
}


def build_mart_views(silver: Tables) -> TableSet:
    """Return the marts as views over Silver, for queries that do not justify publishing them."""
    return TableSet(
        "the marts",
        dict.fromkeys(MARTS, "gold"),
        lambda name: MARTS[name].build(silver),
    )


def materialise_marts(
    silver: Tables, exprs_by_mart: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Materialise each requested mart in the shared folder, pruned to the columns its expressions reference.

    This avoids recomputation when several queries read one mart, or when ``student_360`` aggregates marts that are
    also queried directly.
    """
    materialised: dict[str, DataFrame] = {}

    def materialise_mart(name: str) -> DataFrame:
        mart = MARTS[name]
        downstream_exprs = (
            students.UPSTREAM_INPUTS.get(name, ())
            if "student_360" in exprs_by_mart
            else ()
        )
        mart_df = mart.build(silver, *map(materialised.get, mart.upstream))
        return materialise(
            prune_columns(mart_df, [*exprs_by_mart[name], *downstream_exprs])
        )

    for stage in build_waves(exprs_by_mart):
        materialised.update(
            run_concurrently(
                silver[MARTS[stage[0]].grain].sparkSession, materialise_mart, stage
            )
        )
    return materialised


def build_waves(names: Collection[str]) -> list[list[str]]:
    """Group marts that can be built concurrently: Silver-only marts first, then those with upstream marts."""
    stages = (
        [name for name in names if bool(MARTS[name].upstream) == has_upstream]
        for has_upstream in (False, True)
    )
    return [stage for stage in stages if stage]


def lookup_keys(silver: Tables, marts: Iterable[Mart]) -> dict[str, Key]:
    """Return the join keys that these marts require to be unique, excluding nulls, indexed by ``table.column``."""
    keys = {}
    for name in dict.fromkeys(name for mart in marts for name in mart.lookup_keys):
        table, column = name.split(".")
        keys[name] = Key.of_join(silver[table], column)
    return keys


def build_lookup_key_report(silver: Tables) -> DataFrame:
    """Report the dependent marts and duplicate row count for each join key and ``cardinality``.

    Summaries are unique by key by construction, so one-to-one joins only need their left key checked.
    """
    marts_by_key = defaultdict(list)
    for mart in MARTS.values():
        for name in mart.lookup_keys:
            marts_by_key[(*name.split("."), "many_to_one")].append(mart.name)
        if mart.has_summaries:
            marts_by_key[mart.grain, mart.key, "one_to_one"].append(mart.name)
    keys = {
        position: Key.of_join(silver[table], column)
        for position, (table, column, _) in enumerate(marts_by_key)
    }
    report_df = label_counts(
        count_key_violations(keys).drop("null_rows"),
        [(*key, ", ".join(marts)) for key, marts in marts_by_key.items()],
        "table_name string, column_name string, cardinality string, marts string",
    )
    return derive(report_df, is_valid="duplicated_rows = 0")
