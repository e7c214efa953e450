"""Collections of named tables that are passed between jobs."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame

from campuslake.errors import MissingTableError
from campuslake.functions.quoting import quoted
from campuslake.model import TABLES, Table
from campuslake.operators.cleansing import cleanse
from campuslake.operators.tally import COUNT_ALL_ROWS, Counter, null_cells
from campuslake.sources.counts import TableCounts, read_footer_counts

Tables = Mapping[str, DataFrame]


class TableSet(Mapping[str, DataFrame]):
    """A mapping of lazily loaded tables, each belonging to a domain.

    ``domains`` maps each table name to its domain; ``place`` is the location shown in error messages. Tables read
    directly from a Parquet directory can list it in ``folders`` to be counted from file footers without a scan.
    """

    def __init__(
        self,
        place: str,
        domains: Mapping[str, str],
        loader: Callable[[str], DataFrame],
        folders: Mapping[str, str] | None = None,
    ) -> None:
        self.place = place
        self.domains = dict(domains)
        self._opener = loader
        self._opened: dict[str, DataFrame] = {}
        self._folders = dict(folders or {})
        self._counts: dict[str, TableCounts] | None = None
        self._counting = Lock()

    def counts(self, name: str) -> TableCounts | None:
        """Return a table's footer counts, or None if it needs a scan. The first call loads counts for all tables."""
        with self._counting:
            if self._counts is None:
                self._counts = read_footer_counts(self, self._folders)
        return self._counts.get(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.domains:
            raise MissingTableError(name, self.place)
        if name not in self._opened:
            self._opened.setdefault(name, self._opener(name))
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self.domains

    def __iter__(self) -> Iterator[str]:
        return iter(self.domains)

    def __len__(self) -> int:
        return len(self.domains)


def row_counter(tables: Tables, name: str) -> Counter:
    """Return a counter for the rows in a table."""
    return counts.rows if (counts := _counts(tables, name)) else COUNT_ALL_ROWS


def value_counter(tables: Tables, name: str, column: str) -> Counter:
    """Return a counter for the non-null values in a column."""
    if (counts := _counts(tables, name)) and column in counts.filled:
        return counts.filled[column]
    return f"{quoted(column)} IS NOT NULL"


def null_counter(tables: Tables, name: str) -> Counter:
    """Return a counter for the null values across all columns of a table."""
    return (
        counts.null_cells
        if (counts := _counts(tables, name))
        else null_cells(tables[name])
    )


def _counts(tables: Tables, name: str) -> TableCounts | None:
    return tables.counts(name) if isinstance(tables, TableSet) else None


def cleanse_tables(
    bronze: TableSet, table_defs: Mapping[str, Table] = TABLES
) -> TableSet:
    """Return Silver tables as cleansed views over Bronze. Undeclared tables pass through unchanged."""

    def load_table(name: str) -> DataFrame:
        return (
            cleanse(bronze[name], table_defs[name])
            if name in table_defs
            else bronze[name]
        )

    return TableSet(bronze.place, bronze.domains, load_table)


def with_typed_numbers(
    bronze: TableSet, table_defs: Mapping[str, Table] = TABLES
) -> TableSet:
    """Cast Bronze string columns to the Parquet extract schema: numbers are typed and dates remain strings."""
    extract_defs = {
        name: replace(table, columns=table.delivered_types, repair=None)
        for name, table in table_defs.items()
    }
    return cleanse_tables(bronze, extract_defs)
