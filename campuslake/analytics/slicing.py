"""Evaluate measures with arbitrary groupings and filters.

Fields are written ``mart.column``. A field applies to its own mart and propagates from parent to child marts:
from students to their enrollments, subscriptions and invoices, and from invoices to their lines. Fields never
propagate from child to parent, and the two CRM marts have no relationships.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit

from campuslake.analytics.measures import MEASURES, get_formulas
from campuslake.errors import MixedCurrencyError
from campuslake.marts.registry import MARTS, PARENTS
from campuslake.operators.frames import derive, merge_summaries, summarise
from campuslake.operators.joins import lookup
from campuslake.sources.tables import Tables

Filters = Mapping[str, Sequence | Column]


def evaluate(
    marts: Tables,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Return one row per combination of the ``by`` fields (without the mart prefix), with a column per measure.

    ``filters`` maps a field to its allowed values, or to a predicate on its mart. If a ``by`` field does not
    propagate to a measure's mart, the measure is repeated for each value in that field's filter. Monetary
    measures must be grouped by currency or filtered to a single currency.
    """
    filters = _normalize_filters(filters or {})
    validate(measures, by, filters)
    columns = [_get_column_name(field) for field in by]

    summaries, defaults = [], {}
    for mart in dict.fromkeys(MEASURES[name].mart for name in measures):
        aggregates = get_formulas(
            *(name for name in measures if MEASURES[name].mart == mart)
        )
        group_columns = [
            _get_field_alias(field) for field in by if _propagates_to(field, mart)
        ]
        summary = summarise(
            _get_filtered_mart(marts, mart, by, filters), *group_columns, **aggregates
        )
        for field in by:
            if not _propagates_to(field, mart):
                values = array(*map(lit, dict.fromkeys(filters[field])))
                summary = summary.withColumn(_get_field_alias(field), explode(values))
        summaries.append(summary)
        defaults.update(
            {
                name: f"coalesce({name}, 0)"
                for name in aggregates
                if not MEASURES[name].is_mean
            }
        )

    merged = summaries[0]
    if len(summaries) > 1:
        merged = derive(
            merge_summaries(summaries, [_get_field_alias(field) for field in by]),
            **defaults,
        )
    return merged.selectExpr(
        *(f"{_get_field_alias(field)} AS {name}" for field, name in zip(by, columns)),
        *measures,
    )


def get_filtered_currency(filters: Filters) -> str | None:
    """Return the currency if a filter selects exactly one, otherwise None."""
    currency_filters = (
        allowed
        for field, allowed in _normalize_filters(filters).items()
        if _get_column_name(field) == "currency"
    )
    return next(
        (
            allowed[0]
            for allowed in currency_filters
            if not isinstance(allowed, Column) and len(set(allowed)) == 1
        ),
        None,
    )


def _normalize_filters(filters: Filters) -> Filters:
    """Wrap each bare string in a list so it is not treated as a sequence of characters."""
    return {
        field: [allowed] if isinstance(allowed, str) else allowed
        for field, allowed in filters.items()
    }


def _get_filtered_mart(
    marts: Tables, mart: str, by: Sequence[str], filters: Filters
) -> DataFrame:
    """Apply a mart's own and inherited filters, and add a column for each applicable ``by`` field."""
    df = marts[mart]
    for field, allowed in filters.items():
        if _get_mart_name(field) == mart:
            df = df.filter(
                allowed
                if isinstance(allowed, Column)
                else _isin_null_safe(_get_column_name(field), allowed)
            )
    df = derive(
        df,
        **{
            _get_field_alias(field): _get_column_name(field)
            for field in by
            if _get_mart_name(field) == mart
        },
    )

    parent, join_key = PARENTS.get(mart, (None, None))
    inherited_columns = [
        _get_field_alias(field) for field in by if _propagates_to(field, parent)
    ]
    is_parent_filtered = any(_propagates_to(field, parent) for field in filters)
    if inherited_columns or is_parent_filtered:
        parent_df = _get_filtered_mart(marts, parent, by, filters).select(
            join_key, *inherited_columns
        )
        df = lookup(df, parent_df, join_key, "inner" if is_parent_filtered else "left")
    return df


def _isin_null_safe(column: str, values: Sequence) -> Column:
    condition = col(column).isin([value for value in values if value is not None])
    return condition | isnull(column) if None in values else condition


def validate(measures: Sequence[str], by: Sequence[str], filters: Filters) -> None:
    """Raise if a request has invalid measures, fields or groupings, or would mix currencies."""
    filters = _normalize_filters(filters)
    if not measures:
        raise ValueError("Name at least one measure")
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"Unknown measures: {unknown}")
    for field in (*by, *filters):
        if (
            _get_mart_name(field) not in MARTS
            or not _get_column_name(field).isidentifier()
        ):
            raise ValueError(f"The field {field} is not written as mart.column")

    value_filters = {
        field: set(allowed)
        for field, allowed in filters.items()
        if not isinstance(allowed, Column)
    }
    single_value_fields = [
        *by,
        *(field for field, values in value_filters.items() if len(values) == 1),
    ]
    for name in measures:
        mart = MEASURES[name].mart
        has_currency = any(
            _get_column_name(field) == "currency" and _propagates_to(field, mart)
            for field in single_value_fields
        )
        if MEASURES[name].is_money and not has_currency:
            raise MixedCurrencyError(
                f"Group {name} by currency, or filter it to one currency"
            )
        if invalid_group_fields := [
            field
            for field in by
            if not _propagates_to(field, mart) and field not in value_filters
        ]:
            raise ValueError(
                f"{invalid_group_fields} cannot split {name}; list the values to repeat it for in a filter"
            )


def _propagates_to(field: str, mart: str | None) -> bool:
    return mart == _get_mart_name(field) or (
        mart in PARENTS and _propagates_to(field, PARENTS[mart][0])
    )


def _get_mart_name(field: str) -> str:
    return field.partition(".")[0]


def _get_column_name(field: str) -> str:
    return field.partition(".")[2]


def _get_field_alias(field: str) -> str:
    """Return an alias for a field that cannot collide with columns of the marts it propagates to."""
    return f"by_{_get_mart_name(field)}_{_get_column_name(field)}"
