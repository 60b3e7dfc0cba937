"""Builders for small input tables. All shops, products and amounts in the tests are synthetic."""

import calendar
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from profitloom.layout import SKU_SHEET_HEADERS, SUMMARY_LABELS

_ID = pa.int64()
_TEXT = pa.string()
_DAY = pa.date32()
_TIME = pa.timestamp("us")
_FILE_COLUMNS = {"shop_id": _ID, "file_id": _ID}
_MONTH_COLUMNS = {"shop_id": _ID, "period_start": _DAY, "period_end": _DAY}
_COLUMNS = {
    "landed_files": _FILE_COLUMNS
    | {"file_name": _TEXT, "is_file": pa.bool_(), "size_bytes": _ID, "landed_at": _TIME}
    | {"sheet_names": pa.list_(_TEXT), "note_text": _TEXT},
    "sheet_rows": _FILE_COLUMNS
    | {"sheet": _TEXT, "row_idx": _ID, "cells": pa.list_(_TEXT)},
    "sku_rows": _FILE_COLUMNS
    | {"row_idx": _ID}
    | dict.fromkeys(SKU_SHEET_HEADERS, _TEXT),
    "quality_rows": _FILE_COLUMNS
    | dict.fromkeys(["sheet", "period_no", "order_ref", "seller_sku", "amount"], _TEXT),
    "run_manifest": {"shop_id": _ID, "period": _DAY, "generated_at": _TIME}
    | dict.fromkeys(
        ["status", "package_dir", "mom_file", "yoy_file", "schema_version"], _TEXT
    ),
    "run_history": {"run_id": _ID}
    | _MONTH_COLUMNS
    | {"source_file": _TEXT, "ingested_at": _TIME, "schema_version": _TEXT},
    "sku_period_metrics": {"row_id": _ID}
    | _MONTH_COLUMNS
    | {
        "sku": _TEXT,
        "theme": _TEXT,
        "units": pa.int32(),
        "profit_margin_pct": pa.decimal128(12, 4),
    }
    | dict.fromkeys(["gross", "profit", "ad_cost"], pa.decimal128(12, 2)),
    "channel_period_metrics": {"row_id": _ID}
    | _MONTH_COLUMNS
    | {"line_item": _TEXT, "amount": pa.decimal128(14, 2)},
    "package_files": {
        "shop_id": _ID,
        "period": _DAY,
        "file_name": _TEXT,
        "content": _TEXT,
    },
    "season_calendar": {
        "event_id": _ID,
        "event_name": _TEXT,
        "start_date": _DAY,
        "end_date": _DAY,
    }
    | {"themes": pa.list_(_TEXT)},
}

APRIL = date(2025, 4, 1)
MARCH = date(2025, 3, 1)
LAST_APRIL = date(2024, 4, 1)


def add_months(period: date, months: int) -> date:
    year, month = divmod(period.year * 12 + period.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_end(period: date) -> date:
    return period.replace(day=calendar.monthrange(period.year, period.month)[1])


def format_month_range(period: date) -> str:
    return f"{period:%m/%d/%Y} - {month_end(period):%m/%d/%Y}"


def sale(
    sku: str | None, units: object, gross: object, profit: object, **cells: object
) -> dict:
    """Build a SKU sheet row without its date range."""
    return {"sku": sku, "units": units, "gross": gross, "profit": profit, **cells}


def _format_cell(value: object) -> str | None:
    return None if value is None else str(value)


class Portfolio:
    """Test data builder that accumulates rows for all input tables."""

    def __init__(self):
        self.rows = defaultdict(list)
        self._ids = count(1)

    def add(self, table: str, **row: object) -> None:
        self.rows[table].append(row)

    def file(self, shop: int, name: str, **details: object) -> int:
        """Add a landed file with no contents and return its file ID."""
        file_id = next(self._ids)
        defaults = {
            "is_file": True,
            "size_bytes": 1,
            "landed_at": datetime(2025, 1, 1) + timedelta(hours=file_id),
        }
        self.add(
            "landed_files",
            shop_id=shop,
            file_id=file_id,
            file_name=name,
            **defaults | details,
        )
        return file_id

    def grid(
        self,
        shop: int,
        file_id: int,
        sheet: str,
        rows: Iterable[Sequence],
        first_row: int = 0,
    ) -> None:
        for row_idx, cells in enumerate(rows, first_row):
            formatted_cells = [_format_cell(cell) for cell in cells]
            self.add(
                "sheet_rows",
                shop_id=shop,
                file_id=file_id,
                sheet=sheet,
                row_idx=row_idx,
                cells=formatted_cells,
            )

    def sales(
        self, shop: int, file_id: int, period: date, rows: Iterable[Mapping]
    ) -> None:
        for row in rows:
            cells = {"date_range": format_month_range(period)} | {
                name: _format_cell(value) for name, value in row.items()
            }
            self.add(
                "sku_rows",
                shop_id=shop,
                file_id=file_id,
                row_idx=next(self._ids),
                **cells,
            )

    def workbook(
        self,
        shop: int,
        lens: str = "mom",
        period: date = APRIL,
        *,
        now: Iterable[Mapping] = (),
        before: Iterable[Mapping] = (),
        lines: Mapping[str, tuple] | None = None,
        summary: Iterable[Sequence] | None = None,
        quality: Mapping[str, Iterable[tuple]] | None = None,
        header: Sequence[str | None] = tuple(SKU_SHEET_HEADERS.values()),
        header_row: int = 2,
        name: str | None = None,
        **details: object,
    ) -> int:
        """Add a workbook, valid by default, and return its file ID.

        ``lines`` sets Summary amounts as ``{column: (baseline, current)}``; ``summary`` replaces the whole grid.
        ``quality`` maps each optional sheet to its ``(period_no, order_ref, amount)`` rows.
        """
        baseline = add_months(period, -1 if lens == "mom" else -12)
        quality = quality or {}
        details.setdefault("sheet_names", ["Summary", "Profit Margin", *quality])
        file_id = self.file(
            shop, name or f"P&L {baseline:%Y.%m} vs {period:%Y.%m}.xlsm", **details
        )
        if summary is None:
            amounts = {"gross": (1000, 1000), "profit": (300, 300)} | dict(lines or {})
            summary = [
                [
                    "Summaries",
                    format_month_range(baseline),
                    format_month_range(period),
                    "Note",
                ]
            ]
            summary += [
                [SUMMARY_LABELS[column], *cells] for column, cells in amounts.items()
            ]
        self.grid(shop, file_id, "Summary", summary)
        self.grid(
            shop, file_id, "Profit Margin", [["Item profit"]] * header_row + [header]
        )
        self.sales(shop, file_id, baseline, before)
        self.sales(shop, file_id, period, now)
        for sheet, rows in quality.items():
            for row in rows:
                cells = dict(
                    zip(("period_no", "order_ref", "amount"), map(_format_cell, row))
                )
                self.add(
                    "quality_rows", shop_id=shop, file_id=file_id, sheet=sheet, **cells
                )
        return file_id

    def stored_month(
        self,
        shop: int,
        period: date,
        skus: Iterable[Mapping] = (),
        lines: Mapping | None = None,
    ) -> None:
        """Add a previously closed month to all three history tables."""
        month_key = {
            "shop_id": shop,
            "period_start": period,
            "period_end": month_end(period),
        }
        lineage = {
            "source_file": "earlier.xlsm",
            "ingested_at": datetime(2025, 1, 1),
            "schema_version": "0.9.0",
        }
        self.add("run_history", run_id=next(self._ids), **month_key, **lineage)
        for row in skus:
            amounts = {
                name: Decimal(str(row.get(name, 0)))
                for name in ("gross", "profit", "ad_cost")
            }
            margin = (
                round(100 * amounts["profit"] / amounts["gross"], 4)
                if amounts["gross"]
                else None
            )
            self.add(
                "sku_period_metrics",
                row_id=next(self._ids),
                profit_margin_pct=margin,
                **month_key | row | amounts,
            )
        for label, amount in (lines or {}).items():
            decimal_amount = None if amount is None else Decimal(str(amount))
            self.add(
                "channel_period_metrics",
                row_id=next(self._ids),
                line_item=label,
                amount=decimal_amount,
                **month_key,
            )

    def package(self, shop: int, period: date, files: Mapping[str, str]) -> None:
        for name, content in files.items():
            self.add(
                "package_files",
                shop_id=shop,
                period=period,
                file_name=name,
                content=content,
            )

    def save(self, data_dir: Path) -> str:
        """Write each table as a single Parquet file and return the directory path."""
        data_dir.mkdir(exist_ok=True)
        for name in _COLUMNS:
            pq.write_table(
                self._table(name, self.rows[name]), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    @classmethod
    def append(cls, data_dir: Path, name: str, rows: list[dict]) -> None:
        """Append a Parquet file to a table directory, simulating a streaming file source."""
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        temp_path = data_dir / f"{name}.parquet" / ".unfinished"
        pq.write_table(cls._table(name, rows), temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))

    @staticmethod
    def _table(name: str, rows: list[dict]) -> pa.Table:
        return pa.Table.from_pylist(rows, pa.schema(_COLUMNS[name]))
