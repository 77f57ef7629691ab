"""Randomly generated test tables with far more data quality issues than real data.

Values are sampled from small pools around every threshold, so ties, rounding midpoints and boundary dates are common.
Each foreign key is skewed so that one value covers a third of the rows, any optional field may be null, and the
exports are deliberately corrupted.
"""

import random
from datetime import date

from provendor.sources import schemas
from provendor.sources.schemas import BASE_TABLES, CATEGORIES, TableSpec
from tests.support import rows
from tests.support.rows import TODAY, add_days

EDGE_CASE_STRINGS = (
    "",
    " ",
    " padded ",
    'say "hi"',
    '"',
    '"quoted"',
    "a,b",
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "ends in break\n",
    "back\\slash\\",
    '\\"',
    "#comment",
    "tab\tbed",
    "nul\x00byte",
    "it's ${x} 100%",
    "NULL",
    "Žürich",
    "\uff5e",
    "\U0001f600",
    "\ufeffmarked",
    "All",
)

_BOUNDARY_DATES = (
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2024, 2, 29),
    date(2026, 3, 31),
    date(2026, 4, 1),
    TODAY,
)
_RATES = (
    -2.5,
    -0.0,
    0,
    0.01,
    1.005,
    2,
    2.01,
    2.675,
    3,
    4.99,
    5,
    5.01,
    10,
    10.01,
    33.33,
    100,
    140,
)
_QUANTITIES = (-50, 0, 0.1, 0.2, 0.3, 2.5, 3, 16, 80, 100, 160, 333, 1e7)
_PRICES = (0, 0.005, 1.005, 2.675, 99.995, 100, 100.005, 101.25, 12345.675)
_HOURS = (0, 0.1, 0.2, 0.3, 0.125, 23.9, 24, 24.1, 47.99, 200, 1500.5, 1e13)
_MALFORMED_VALUES = (
    "2025-02-30",
    "2025-1-5",
    " 12",
    "1e3",
    "+4",
    ".5",
    "5.",
    "12.0",
    "99999999999",
    "NaN",
    "٣",
    "7\n",
)


def generate_messy_tables(seed: int, size: int = 900) -> dict[TableSpec, list[dict]]:
    """Generate all eight tables, with about ``size`` orders."""
    generator = _MessyDataGenerator(random.Random(seed), size)
    base_tables = generator.base_tables()
    return {
        **base_tables,
        schemas.ORDER_UPDATES: generator.updates(),
        schemas.EXPORT_LINES: generator.exports(generator.base_tables()),
    }


class _MessyDataGenerator:
    def __init__(self, source: random.Random, size: int):
        self.random = source
        self.pick = source.choice
        self.size = size
        self.suppliers = size // 20

    def base_tables(self) -> dict[TableSpec, list[dict]]:
        tables = {
            schemas.SUPPLIERS: [
                self.supplier(f"S{i}") for i in range(self.suppliers + 3)
            ],
            schemas.ORDERS: [self.order(f"P{i}") for i in range(self.size)],
            schemas.RECEIPTS: [self.receipt(f"R{i}") for i in range(self.size)],
            schemas.INSPECTIONS: [self.inspection(f"I{i}") for i in range(self.size)],
            schemas.COMMUNICATIONS: [self.contact() for _ in range(self.size // 3)],
            schemas.CONTRACTS: [
                self.contract(f"C{i}") for i in range(self.suppliers * 4)
            ],
        }
        tables = {
            spec: [self.spoil(row, spec) for row in table]
            for spec, table in tables.items()
        }
        tables[schemas.SUPPLIERS][0] = rows.supplier("S0")
        for spec in (schemas.RECEIPTS, schemas.INSPECTIONS, schemas.COMMUNICATIONS):
            tables[spec] = self.resend(tables[spec])
        return tables

    def supplier(self, key: str) -> dict:
        return rows.supplier(
            key,
            name=self.pick([f"Firm {key}", self.pick(EDGE_CASE_STRINGS)]),
            category=self.category(),
            baseline_price_index=self.pick([0, -4, 16, 80, 100, 100]),
            is_active=self.pick([1, 1, 1, 1, 1, 0, 2]),
        )

    def order(self, key: str) -> dict:
        quantity = self.pick(_QUANTITIES)
        price = self.pick(_PRICES)
        return rows.order(
            key,
            self.day(),
            promised=self.pick([-1, 0, 5, 10, 10, 20]),
            took=self.pick([None, -2, 0, 1, 5, 10, 11, 15, 22, 29, 90]),
            supplier_id=self.link("S", self.suppliers),
            material_name=self.pick(EDGE_CASE_STRINGS),
            category=self.category(unused="Packaging"),
            quantity=quantity,
            unit=self.pick(["units", "trips", "Units"]),
            unit_price=price,
            total_value=round(
                round(quantity * price, 2)
                + self.pick([0, 0, 0.01, 0.015, -0.015, 0.016]),
                3,
            ),
            status=self.pick(
                ["Delivered", "Delivered", "Delayed", "Delayed", "Pending", "Cancelled"]
            ),
        )

    def receipt(self, key: str) -> dict:
        quantity = self.pick(_QUANTITIES)
        return rows.receipt(
            key,
            self.link("P", self.size),
            received_date=self.day(),
            received_quantity=quantity,
        )

    def inspection(self, key: str) -> dict:
        return rows.inspection(
            key,
            self.link("R", self.size),
            self.pick(_RATES),
            inspection_date=self.day(),
            defect_type=self.pick([None, "Surface", "Missing", "Other"]),
            inspection_result=self.pick(["Pass", "Fail", "Conditional"]),
            remarks=self.pick(EDGE_CASE_STRINGS) * self.pick([1, 1, 500]),
        )

    def contact(self) -> dict:
        return rows.contact(
            self.pick(_HOURS),
            supplier_id=self.link("S", self.suppliers),
            comm_date=self.pick(
                [self.day(), self.day(), add_days(TODAY, self.pick([-3, -2, 1]))]
            ),
            channel=self.pick(["Email", "Call", "Portal"]),
            subject=self.pick(EDGE_CASE_STRINGS),
            priority=self.pick(["Low", "High", "Critical"]),
            resolved=self.pick(["Yes", "Yes", "No"]),
        )

    def contract(self, key: str) -> dict:
        start_date = add_days(TODAY, self.pick([-1, 0, 1, *range(-1500, 200, 100)]))
        end_dates = [
            add_days(start_date, self.pick([-1, 0, 98, 99, 100, 400])),
            add_days(TODAY, self.pick([-1, 0, 1, 30, 31, 90, 91])),
        ]
        return rows.contract(
            key,
            start_date if self.random.random() > 0.02 else date(1000, 1, 1),
            self.pick(end_dates) if self.random.random() > 0.02 else date.max,
            supplier_id=self.link("S", self.suppliers),
            sla_lead_time_days=self.pick([5, 10, 22]),
            renewal_status=self.pick(["Active", "Expired", "Renewed"]),
        )

    def updates(self) -> list[dict]:
        def make_update(update_id: int) -> dict:
            key = self.link("P", self.size)
            return {
                **rows.update(update_id, self.random.randrange(4), key),
                **self.spoil(self.order(key), schemas.ORDERS),
            }

        return self.resend(
            [make_update(update_id) for update_id in range(self.size // 2)]
        )

    def exports(self, base_tables: dict[TableSpec, list[dict]]) -> list[dict]:
        lines = rows.make_export_lines("invoices", "invoice_id", "1")
        for spec in reversed(BASE_TABLES):
            reordered_header = self.random.sample(
                [*spec.columns, "extra"], len(spec.columns) + 1
            ) + [spec.key]
            headers = [
                list(spec.columns),
                [name for name in spec.columns if name not in spec.defaults],
                reordered_header,
            ]
            duplicate_key_rows = [
                {
                    **self.pick(base_tables[spec]),
                    spec.key: self.pick(base_tables[spec])[spec.key],
                }
                for _ in range(9)
            ]
            for row in [*base_tables[spec], *duplicate_key_rows]:
                header = self.pick(headers)
                lines += rows.make_export_lines(
                    spec.name, ",".join(header), self.record(row, header)
                )
        return lines

    def record(self, row: dict, header: list[str]) -> str:
        fields = ["" if row.get(name) is None else str(row[name]) for name in header]
        if self.random.random() < 0.1:
            fields[self.random.randrange(len(fields))] = self.pick(_MALFORMED_VALUES)
        line = ",".join(map(self.quoted, fields))
        corrupted_lines = [
            "",
            line[:-9],
            f"{line},",
            f'"{line}',
            f'{line}"',
            line.replace(",", ', "', 1),
            ",".join(header),
        ]
        return self.pick(corrupted_lines) if self.random.random() < 0.05 else line

    def quoted(self, field: str) -> str:
        needs_quoting = any(character in field for character in '",\r\n')
        return (
            '"' + field.replace('"', '""') + '"'
            if needs_quoting or self.random.random() < 0.05
            else field
        )

    def spoil(self, row: dict, spec: TableSpec) -> dict:
        invalid_fields = {
            name: f"{row[name].lower()} "
            for name in spec.allowed
            if self.random.random() < 0.04
        }
        null_fields = {
            name: None
            for name in row
            if name != spec.key and self.random.random() < 0.03
        }
        return {**row, **invalid_fields, **null_fields}

    def resend(self, table: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            table
            + self.random.sample(table, len(table) // 10)
            + [table[0]] * (len(table) // 2)
        )
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def link(self, prefix: str, cardinality: int) -> str:
        draw = self.random.random()
        key_index = self.random.randrange(cardinality)
        return (
            f"{prefix}0"
            if draw < 1 / 3
            else f"{prefix}{key_index}" if draw < 0.95 else f"{prefix}{key_index % 5} "
        )

    def category(self, unused: str = "") -> str:
        return self.pick(
            [*(name for name in CATEGORIES * 3 if name != unused), "mro", "All", "it's"]
        )

    def day(self) -> date:
        is_boundary = self.random.random() < 0.2
        return (
            self.pick(_BOUNDARY_DATES)
            if is_boundary
            else add_days(TODAY, -5 * self.random.randrange(260))
        )
