"""Generate and write test source data without Spark. All data, including the malformed text, is synthetic."""

import csv
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from campuslake import model
from campuslake.model import TABLES
from campuslake.sources.extract import BUNDLES

Rows = Mapping[str, Sequence[dict]]

_ARROW_TYPES = {
    model.STRING: pa.string(),
    model.BIGINT: pa.int64(),
    model.BOOLEAN: pa.bool_(),
    model.AMOUNT: pa.decimal128(18, 2),
    model.PRICE: pa.decimal128(18, 4),
    model.SCORE: pa.decimal128(9, 4),
}

EDGE_CASE_TEXTS = (
    *("", " ", "NA", " NA", "null", "Null", "nan", "true", "007", "#note", "${HOME}"),
    *(
        '"',
        '""',
        'say "hi"',
        "a,b",
        "back\\",
        '\\"',
        "tab\there",
        " padded ",
        'nul\0"byte',
    ),
    *(
        "two\nlines",
        "\n",
        "cr\ronly",
        "crlf\r\nends\r",
        '"\n"',
        "ñandú",
        "東京",
        "～",
        "😀",
        "long " * 9000,
    ),
)

_VALID_DATES = (
    *(
        "2022-06-01",
        "2023-01-01",
        "2023-01-01 00:00:00",
        "2023-12-31T23:59:59",
        "2024-02-29",
        "2024-03-10",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-03-10T15:00:00",
        "2024-03-11 14:59:59",
        "2025-01-01",
        "2025-09-30 23:59:59",
    ),
    *(
        "2025-10-01",
        "2026-06-01",
        "0001-01-01",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
    ),
)
INVALID_DATES = (
    *(
        "",
        "N/A",
        "2023-02-29",
        "2024-03",
        "2024-3-1",
        " 2024-03-10",
        "2024-03-10 ",
        "2024-03-10\n",
        "0000-01-01",
    ),
    *(
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
        "2024-03-10 10:00",
        "2024-03-10T10:00:00Z",
        "31/01/2024",
    ),
    *(
        "2024-03-10 10:00:00.5",
        "2024-03-10t10:00:00",
        "２０２４-03-10",
        "+2024-03-10",
        "12024-03-10",
        "today",
    ),
)

_TABLE_SIZES = {
    "professors": 6,
    "semesters": 4,
    "courses": 14,
    "products": 14,
    "accounts": 8,
    "students": 30,
}
_TABLES_WITH_DUPLICATES = ("grades", "invoice_items", "payments", "activities")

# (common values, occasional edge-case values), keyed by column or data type.
_CHOICES = {
    "enrollments.status": (model.ENROLLMENT_STATUSES, ("Dropped", "")),
    "subscriptions.status": (model.SUBSCRIPTION_STATUSES, ("active ", "😀", "～")),
    "invoices.status": (model.INVOICE_STATUSES, ("PAID", "void")),
    "leads.status": (model.LEAD_STATUSES, ("archived",)),
    "stage": (model.OPPORTUNITY_STAGES, ("Won", "NULL")),
    "type": (model.ACTIVITY_TYPES, ("sms", "None")),
    "currency": (("USD", "EUR", "CLP"), ("usd", "€")),
    "country": (("CL", "PE", "NA"), ("cl",)),
    "segment": (("individual", "institution"), ("",)),
    "category": (("tutoring", "lab access", "books"), ("n/a",)),
    "department": (("Arts", "Diseño", "Maths"), ("maths",)),
    "source": (("fair", "web form", "referral"), ("Fair", "😀", "～")),
    "email": (
        [f"person{i}@mail.example" for i in range(150)],
        ("", "none@mail.example"),
    ),
    "phone": ([f"+999 {i}" for i in range(150)], ("", "person1@mail.example")),
    "active": ((True, False), ()),
    "score": (
        ("100", "0", "75.545", "75.555", "61.3333"),
        ("-1", "100.0001", "99999.9999"),
    ),
    "weight": (("1", "0.5", "0.49", "0.51", "0"), ("-0.5", "1.01", "1.0101", "0.99")),
    model.BIGINT: ((1, 2, 2, 3), (0, -7, 1_000_000_000)),
    model.AMOUNT: (
        ("100", "100", "50", "50.01", "49.98", "0"),
        ("-100", "99.99", "9999999999999.99"),
    ),
    model.PRICE: (
        ("50", "50.005", "25.005", "50.015", "100"),
        ("-0.005", "-0.015", "9999999999.9999"),
    ),
    model.TIMESTAMP: (_VALID_DATES, INVALID_DATES),
    model.STRING: (EDGE_CASE_TEXTS, ()),
}


def generate_edge_case_rows(seed: int) -> Rows:
    """Generate small tables with frequent nulls, ties, boundary values, orphan rows, duplicates and extreme IDs."""
    rng = random.Random(seed)
    shared_ids = [-(2**63), 2**63 - 1, 2**53 + 1, *range(-200, 1000)]
    keys = {}
    for name, table in TABLES.items():
        row_count = _TABLE_SIZES.get(
            name, 160 if name in _TABLES_WITH_DUPLICATES else 70
        )
        if name == "students":
            keys["student_id"] = [f"S{i}" for i in range(row_count - 2)] + ["NA", "s1 "]
        elif name not in BUNDLES:
            keys[table.key[0]] = [-(2**63), 2**63 - 1, *range(-5, row_count - 7)]
        elif len(table.key) == 1:
            keys[table.key[0]] = [
                shared_ids.pop(0 if name == "contacts" else -1)
                for _ in range(row_count)
            ]
    keys["external_ref"] = keys["student_id"] + [None] * 20

    def generate_value(table: model.Table, column: str) -> object:
        dtype = table.columns[column]
        sample = rng.random()
        if column in keys:
            common_values = keys[column]
            edge_values = (
                ("s1", "gone") if dtype == model.STRING else (5_000, 999, -200)
            )
        else:
            common_values, edge_values = (
                _CHOICES.get(f"{table.name}.{column}")
                or _CHOICES.get(column)
                or _CHOICES[dtype]
            )
        if sample < 0.05:
            return None
        value = rng.choice(
            edge_values if edge_values and sample < 0.13 else common_values
        )
        return Decimal(value) if dtype.startswith("decimal") else value

    tables = {}
    for name, table in TABLES.items():
        primary_keys = (
            [{table.key[0]: key} for key in keys[table.key[0]]]
            if len(table.key) == 1
            else [{}] * 150
        )
        rows = [
            {
                **{column: generate_value(table, column) for column in table.columns},
                **key,
            }
            for key in primary_keys
        ]
        duplicates = (
            rng.choices(rows, k=20)
            if name in (*_TABLES_WITH_DUPLICATES, "opportunity_contacts")
            else []
        )
        tables[name] = rows + duplicates
    return tables


def write_extract(output_dir: Path, tables: Rows) -> str:
    """Write rows as a Parquet extract. Omitted tables are written empty."""
    column_types = defaultdict(dict)
    records = defaultdict(list)
    for name, table in TABLES.items():
        dataset = BUNDLES.get(name, name)
        primary_key = table.key[0] if len(table.key) == 1 else None
        for row_index, row in enumerate(tables.get(name, ())):
            if name in BUNDLES:
                row = {**row, "source_table": name}
                row["record_id"] = row.pop(primary_key, 10_000 + row_index)
            records[dataset].append(row)
        if name in BUNDLES:
            column_types[dataset].update(
                record_id=model.BIGINT, source_table=model.STRING
            )
        column_types[dataset].update(table.delivered_types)
    for bundle in set(BUNDLES.values()):
        records[bundle] += [
            {"record_id": 5_000, "source_table": None},
            {"record_id": 5_001, "source_table": "Leads"},
        ]

    for dataset, columns in column_types.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(records[dataset], schema),
            output_dir / f"{dataset}.parquet",
        )
    return str(output_dir)


def write_csv_delivery(raw_root: Path, tables: Rows) -> str:
    """Write rows as a CSV delivery with one file per table."""
    for name, rows in tables.items():
        path = raw_root / TABLES[name].domain / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(
                file, list(TABLES[name].columns), lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(rows)
    return str(raw_root)
