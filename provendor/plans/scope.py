"""Dashboard filters and how they apply to each table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from provendor.operators.filters import ALL, filter_orders
from provendor.operators.joins import join_inspections_to_orders
from provendor.sources.schemas import COMMUNICATIONS, ORDERS
from provendor.sources.tables import Tables

# Use a fixed as-of date instead of the system clock so that runs are reproducible.
DEFAULT_TODAY = date(2026, 4, 9)


@dataclass(frozen=True)
class Scope:
    """An inclusive date range, an order category and an as-of date. A start or end of None is unbounded."""

    start: date | None = date(2023, 1, 1)
    end: date | None = date(2026, 3, 31)
    category: str | None = ALL
    today: date = DEFAULT_TODAY

    def orders(self, tables: Tables) -> DataFrame:
        """Return orders filtered by date range and category."""
        return filter_orders(
            self.orders_of_any_category(tables), category=self.category
        )

    def orders_of_any_category(self, tables: Tables) -> DataFrame:
        """Return orders filtered by date range only, for reports that compare categories or track single suppliers."""
        return tables.dated(ORDERS, self.start, self.end)

    def inspections(self, tables: Tables) -> DataFrame:
        """Return inspections joined to the orders in scope, regardless of inspection date."""
        return join_inspections_to_orders(
            tables.inspections, tables.receipts, self.orders(tables)
        )

    def communications(self, tables: Tables) -> DataFrame:
        """Return communications filtered by date range only, since they have no category."""
        return tables.dated(COMMUNICATIONS, self.start, self.end)

    def closed_range(self) -> tuple[date, date]:
        """Validate and return both date bounds, for reports that emit a row for every day or month in the range."""
        if self.start is None or self.end is None or self.start > self.end:
            raise ValueError("This report needs a start and an end, in that order")
        return self.start, self.end


DEFAULT_SCOPE = Scope()
ALL_HISTORY = Scope(start=None, end=None)
