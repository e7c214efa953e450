"""Exceptions raised by jobs."""

from collections.abc import Sequence


class DataError(RuntimeError):
    """The data failed validation. Retrying with the same input will fail in the same way."""


class DuplicateKeyError(DataError):
    """A join key that must be unique has duplicate values."""


class QualityGateError(DataError):
    """Blocking rules failed, or numeric or boolean values could not be parsed, so no mart may be built."""

    def __init__(
        self, failed_rules: Sequence[str], unreadable_columns: Sequence[str] = ()
    ) -> None:
        failures = [*unreadable_columns, *failed_rules]
        super().__init__(
            f"{len(failures)} blocking rule(s) failed: {'; '.join(failures)}"
        )
        self.unreadable_columns = tuple(unreadable_columns)
        self.failed_rules = tuple(failed_rules)


class PublishError(DataError):
    """A mart failed its key checks, audit or post-load validation."""

    def __init__(self, mart: str, problems: Sequence[str]) -> None:
        super().__init__(f"Mart {mart} failed: {'; '.join(problems)}")
        self.mart = mart
        self.problems = tuple(problems)


class MissingTableError(KeyError):
    """A job requested a table that does not exist."""

    def __init__(self, table: str, place: str) -> None:
        super().__init__(table)
        self.table = table
        self.place = place

    def __str__(self) -> str:
        return f"Table {self.table} was not found in {self.place}"


class MixedCurrencyError(ValueError):
    """A request would aggregate amounts in different currencies."""
