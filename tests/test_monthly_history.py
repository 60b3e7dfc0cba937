"""Tests for the month-partitioned history store.

Writes, compaction and trailing-window reads touch only the relevant partitions, and migration is lossless.
"""

import re
from datetime import date
from pathlib import Path

import pytest
from profitloom.layout import STORED_MONTH_KEY
from profitloom.plans.migration import PortableHistory, migrate
from profitloom.sources.store import Store
from tests.portfolio import APRIL, MARCH, Portfolio, sale
from tests.support import collect_rows

FEBRUARY = date(2025, 2, 1)
SCHEMA = "shop_id BIGINT, period_start DATE, value STRING"


@pytest.fixture
def rows(spark):
    def build_df(*values: tuple):
        values_sql = ", ".join(
            f"({shop_id}L, DATE '{month}', '{value}')"
            for shop_id, month, value in values
        )
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS rows(shop_id, period_start, value)"
        )

    return build_df


def files_by_month(root: Path) -> dict[str, set[Path]]:
    partition_files = {}
    for file in root.rglob("*.parquet"):
        partition_files.setdefault(
            file.parent.name.removeprefix("period_start="), set()
        ).add(file)
    return partition_files


def test_writing_and_compacting_one_partition_leaves_others_untouched(
    spark, tmp_path, rows
):
    base_tables = {
        "only": rows((1, FEBRUARY, "base"), (1, APRIL, "base"), (9, APRIL, "base"))
    }
    store = Store(
        spark,
        str(tmp_path),
        STORED_MONTH_KEY,
        {"only": SCHEMA},
        base_tables,
        month="period_start",
        max_batches=4,
    )
    march_df = rows((1, MARCH, "once"))
    store.replace(march_df, {"only": march_df})
    files_before = files_by_month(tmp_path)

    for batch in range(12):
        april_df = rows((batch % 3, APRIL, batch))
        store.replace(april_df, {"only": april_df})
        assert (
            len(
                {
                    file.split("batch=")[1][:8]
                    for file in store.read("only").inputFiles()
                }
            )
            <= 4 + 1
        )
    store.replace(rows((2, APRIL, "")), {"only": store.empty("only")})

    files_after = files_by_month(tmp_path)
    assert files_after.pop(str(APRIL)) and files_after == files_before
    assert collect_rows(store.read("only")) == [
        (0, APRIL, "9"),
        (1, FEBRUARY, "base"),
        (1, MARCH, "once"),
        (1, APRIL, "10"),
        (9, APRIL, "base"),
    ]


def test_emptied_partition_stays_empty_after_compaction(spark, tmp_path, rows):
    base_tables = {"only": rows((1, MARCH, "base"), (1, APRIL, "base"))}
    store = Store(
        spark,
        str(tmp_path),
        STORED_MONTH_KEY,
        {"only": SCHEMA},
        base_tables,
        month="period_start",
    )
    store.replace(rows((1, APRIL, "")), {"only": store.empty("only")})
    store.compact()
    assert collect_rows(store.read("only")) == [(1, MARCH, "base")]


def test_only_compacted_partition_of_batch_becomes_unused(spark, tmp_path, rows):
    store = Store(
        spark, str(tmp_path), STORED_MONTH_KEY, {"only": SCHEMA}, month="period_start"
    )
    store.reset({"only": rows((1, MARCH, "old"), (1, APRIL, "old"))})
    store.replace(rows((1, APRIL, "")), {"only": rows((1, APRIL, "new"))})
    store.compact()

    unused_paths = [
        re.sub(r".*batch=0*(\d)-\w+", r"\1", path) for path in store.unused_folders()
    ]
    assert unused_paths == [f"1/table=only/period_start={APRIL}", "2"]
    assert collect_rows(store.read("only")) == [(1, MARCH, "old"), (1, APRIL, "new")]


def build_mixed_history() -> Portfolio:
    """Build a history with valid and invalid shops.

    Shop 1 is just within the limits. Every other shop violates a constraint, and some also violate a later one.
    """
    portfolio = Portfolio()
    boundary_sale = sale("😀" * 128, 2, "10000", "-99999.99", theme=None)
    portfolio.stored_month(
        1,
        APRIL,
        [boundary_sale, sale("CAP", 1, 0, 5), sale("cap", 3, 10, 5)],
        {"Rent": None, "Fee": -2},
    )
    portfolio.stored_month(2, APRIL, [sale("CAP", 1, 1, 10)] * 2)
    portfolio.rows["run_history"].pop()
    portfolio.stored_month(3, APRIL, [sale("C" * 129, 1, 10, 5)] * 2)
    portfolio.stored_month(4, APRIL, [sale("CAP", 1, 1, 10)], {"R" * 129: 1})
    portfolio.stored_month(5, APRIL, [sale("CAP", 1, 1, -10)], {"Rent": 1})
    portfolio.stored_month(6, APRIL)
    portfolio.stored_month(6, APRIL)
    portfolio.stored_month(6, MARCH)
    return portfolio
