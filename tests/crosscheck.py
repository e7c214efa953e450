"""Load the DuckDB reference queries, which are written independently of the Spark code to cross-check it.

Each ``sql/<name>.sql`` file next to a library module contains one SELECT over the datasets in an extract. It can use
``$name`` to reference another file as a table, ``$date(column)`` to parse a date string as a timestamp, and
``$two_places(column)`` to round half-even to two decimal places.
"""

import re
from collections.abc import Iterable
from pathlib import Path

import campuslake

_SQL_MACROS = {
    "date": (
        "CASE WHEN regexp_full_match(@, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2})?')"
        " AND @ NOT LIKE '0000%' THEN TRY_CAST(@ AS TIMESTAMP) END"
    ),
    "two_places": (
        "round(@::DECIMAL(28, 10)"
        " - CASE WHEN abs(@::DECIMAL(28, 10)) % 0.02 = 0.005 THEN sign(@)::INTEGER * 0.001 ELSE 0 END, 2)"
    ),
}


def load_statement(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Load the SQL file ``name`` as a single statement, with its dependencies inlined as CTEs.

    ``<dir>/*/sql/`` is also searched for each of ``extra_dirs``; files there override those with the same name.
    """
    search_dirs = (Path(campuslake.__file__).parent, *extra_dirs)
    paths = {
        path.stem: path
        for search_dir in search_dirs
        for path in search_dir.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def expand_placeholder(match: re.Match) -> str:
        identifier, argument = match.groups()
        return (
            _SQL_MACROS[identifier].replace("@", argument)
            if argument
            else load_cte(identifier)
        )

    def load_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            template = paths[cte_name].read_text(encoding="utf-8")
            ctes[cte_name] = re.sub(
                r"\$(\w+)(?:\(([\w.]+)\))?", expand_placeholder, template
            )
        return cte_name

    load_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
