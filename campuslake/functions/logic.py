"""Null-safe boolean expressions. Stored flags are true or false, never null."""

from collections.abc import Iterable, Mapping

from campuslake.functions.quoting import LiteralValue, literal


def holds(condition: str) -> str:
    """Coalesce a null condition to false so that it is safe to negate."""
    return f"coalesce({condition}, false)"


def is_one_of(value: str, *choices: LiteralValue) -> str:
    """Check whether the value exactly matches one of the choices; false for null."""
    return (
        holds(f"{value} IN ({', '.join(map(literal, choices))})")
        if choices
        else "false"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, treating null as false."""
    return "(" + (" OR ".join(map(holds, conditions)) or "false") + ")"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND, treating null as false."""
    return "(" + (" AND ".join(map(holds, conditions)) or "true") + ")"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first matching label from a label-to-condition mapping."""
    default = f"CAST({literal(otherwise)} AS string)"
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {cases} ELSE {default} END" if cases else default
