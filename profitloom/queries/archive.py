"""Queries on archived analysis packages: their records, their flaws, their short lists and their charts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from profitloom.layout import HEADLINE_AMOUNTS, RUN_KEY
from profitloom.operators import (
    audit,
    charts,
    findings,
    package_checks,
    package_reader,
    rankings,
    schema_drift,
)
from profitloom.operators.documents import longest_series
from profitloom.operators.package_reader import channel_metrics, read_tables
from profitloom.package_format import LIST_FIELDS, TABLE_FIELDS
from profitloom.plans.landing import Landing
from profitloom.plans.loader import LoadedPackages
from profitloom.queries.result import conform_to_schema
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage
from profitloom.sources.tables import Tables

log = logging.getLogger(__name__)


def read_package_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all table components, from CSV or JSON. Broken files have none and are logged."""
    fields = ("sku", "name", "theme", "units", "gross", "profit", "profit_delta")
    components = stage(
        package_reader.read_components(
            Tables(spark, data_dir).package_files, fields, TABLE_FIELDS
        )
    )
    if broken := package_checks.find_malformed_components(components).count():
        log.warning(
            "%d table components do not parse; the query broken_package_components names them.",
            broken,
        )
    return conform_to_schema(
        package_reader.select_entries(components, "record"),
        """shop_id BIGINT, period DATE, component STRING, position BIGINT, source_format STRING, sku STRING,
        name STRING, theme STRING, units DOUBLE, gross DOUBLE, profit DOUBLE, profit_delta DOUBLE""",
    )


def broken_package_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files of archived packages that are cut off or otherwise do not parse to their shape."""
    components = package_reader.read_components(
        Tables(spark, data_dir).package_files, ["sku"]
    )
    return conform_to_schema(
        package_checks.find_malformed_components(components),
        "shop_id BIGINT, period DATE, file_name STRING",
    )


def package_flag_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived anomaly flag, and whether its evidence is ``structured``, mere ``text`` or ``none``."""
    return conform_to_schema(
        package_reader.read_list(Tables(spark, data_dir).package_files, "flag"),
        "shop_id BIGINT, period DATE, position BIGINT, sku STRING, kind STRING, severity STRING, evidence_kind STRING",
    )


def package_warning_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived data quality warning, and whether the package format knows its code."""
    return conform_to_schema(
        package_reader.read_list(Tables(spark, data_dir).package_files, "warning"),
        "shop_id BIGINT, period DATE, position BIGINT, code STRING, severity STRING, message STRING, known BOOLEAN",
    )


def package_loader_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each loadable package lacks or gets wrong: components, version, evidence, codes, consistency."""
    return conform_to_schema(
        LoadedPackages(
            Tables(spark, data_dir).package_files, table_fields=["sku"]
        ).flags,
        "shop_id BIGINT, period DATE, code STRING, subject STRING, severity STRING, occurrences BIGINT",
    )


def package_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where archived records depart from the format: unknown or absent fields, non-numbers, null or repeated SKUs."""
    files = Tables(spark, data_dir).package_files
    components = stage(
        package_reader.read_components(
            files, schema_drift.FIELDS, only=TABLE_FIELDS | LIST_FIELDS
        )
    )
    return conform_to_schema(
        schema_drift.detect_schema_drift(components),
        """shop_id BIGINT, period DATE, component STRING, field STRING, finding STRING, records BIGINT,
        first_position BIGINT""",
    )


def package_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each package's stated changes agree with its own current and baseline totals."""
    return conform_to_schema(
        package_checks.check_consistency(
            channel_metrics(Tables(spark, data_dir).package_files)
        ),
        "shop_id BIGINT, period DATE, lens STRING, field STRING, stated DOUBLE, implied DOUBLE, consistent BOOLEAN",
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package's eight biggest material winners and losers, per lens."""
    files = Tables(spark, data_dir).package_files
    records = read_tables(
        files, rankings.TABLE_TO_LENS, ("sku", "theme", "profit_delta", "materiality")
    )
    return conform_to_schema(
        rankings.top_movers(records),
        """shop_id BIGINT, period DATE, lens STRING, list_name STRING, list_rank BIGINT, sku STRING, theme STRING,
        profit_delta DOUBLE""",
    )


def top_profit_and_loss_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package's ten most profitable SKUs and all of its loss makers."""
    files = Tables(spark, data_dir).package_files
    records = stage(
        read_tables(files, [rankings.METRICS_TABLE], ("sku", "name", "profit"))
    )
    return conform_to_schema(
        rankings.get_top_profit_and_losses(records),
        "shop_id BIGINT, period DATE, list_name STRING, list_rank BIGINT, sku STRING, name STRING, profit DOUBLE",
    )


def ranked_structural_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package's eight largest yearly profit changes that the monthly change contradicts."""
    files = Tables(spark, data_dir).package_files
    records = read_tables(
        files, rankings.TABLE_TO_LENS, ("sku", "theme", "profit_delta")
    )
    return conform_to_schema(
        rankings.find_diverging_movers(records),
        "shop_id BIGINT, period DATE, list_rank BIGINT, sku STRING, theme STRING, mom_delta DOUBLE, yoy_delta DOUBLE",
    )


def _series(tables: Tables) -> DataFrame:
    fields = ("sku", "theme", "period_label", "period_end", "profit")
    return rankings.build_history_series(
        read_tables(tables.package_files, [rankings.TRENDS_TABLE], fields)
    )


def package_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package's trend records as one time series per SKU."""
    series = stage(_series(Tables(spark, data_dir)))
    return conform_to_schema(
        join_lookup(series, longest_series(series), RUN_KEY),
        """shop_id BIGINT, period DATE, position BIGINT, sku STRING, point_no BIGINT, period_label STRING,
        profit DOUBLE, series_length BIGINT, n_periods BIGINT""",
    )


def trend_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend chart's lines: the whole series of each package's five most profitable SKUs."""
    return conform_to_schema(
        charts.trend_lines(_series(Tables(spark, data_dir))),
        """shop_id BIGINT, period DATE, series_rank BIGINT, point_no BIGINT, sku STRING, legend STRING,
        period_label STRING, profit DOUBLE""",
    )


def profit_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars of each package's profit waterfall, per lens."""
    return conform_to_schema(
        charts.waterfall_bars(channel_metrics(Tables(spark, data_dir).package_files)),
        """shop_id BIGINT, period DATE, lens STRING, bar_no BIGINT, kind STRING, line STRING, delta DOUBLE,
        bottom DOUBLE, height DOUBLE, running_total DOUBLE""",
    )


def raw_vs_package_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package's headline totals against the last workbook that reports the same month."""
    tables = Tables(spark, data_dir)
    landing = Landing(tables)
    workbooks = landing.with_statements(landing.workbooks, HEADLINE_AMOUNTS)
    return conform_to_schema(
        package_checks.find_workbook_conflicts(
            channel_metrics(tables.package_files), workbooks
        ),
        """shop_id BIGINT, period DATE, metric STRING, file_id BIGINT, package_value DOUBLE, raw_value DOUBLE,
        conflict BOOLEAN""",
    )


def report_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SKU that a report should watch, with why, whether its decline lasts, and whether it sold only a few."""
    return conform_to_schema(
        LoadedPackages(
            Tables(spark, data_dir).package_files, rankings.FIELDS
        ).watchlist,
        """shop_id BIGINT, period DATE, sku STRING, reasons STRING, name STRING, units DOUBLE, profit DOUBLE,
        mom_delta DOUBLE, yoy_delta DOUBLE, pattern STRING, low_volume BOOLEAN""",
    )


def report_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's eight actions, chosen by severity and money at stake, and how many flags are left out."""
    return conform_to_schema(
        LoadedPackages(
            Tables(spark, data_dir).package_files, rankings.FIELDS
        ).action_plan,
        """shop_id BIGINT, period DATE, action_no BIGINT, basis STRING, sku STRING, kind STRING, severity STRING,
        stake DOUBLE, low_volume BOOLEAN, not_shown BIGINT, what_we_saw STRING, do_this STRING, owner_hint STRING,
        expected_impact STRING""",
    )


def report_caveats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that a report must disclose: warnings, loader findings, conflicts, small samples and a thin history."""
    landing = Landing(Tables(spark, data_dir))
    packages = LoadedPackages(landing.tables.package_files, rankings.FIELDS)
    channel = channel_metrics(packages.components).join(
        packages.loaded, list(RUN_KEY), "left_semi"
    )
    conflicts = package_checks.find_workbook_conflicts(
        channel, landing.with_statements(landing.workbooks, HEADLINE_AMOUNTS)
    )
    return conform_to_schema(
        findings.stacked([packages.caveats, findings.conflict_caveats(conflicts)]),
        """shop_id BIGINT, period DATE, source STRING, code STRING, subject STRING, severity STRING, affects STRING,
        message STRING""",
    )


def close_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where manifest, history, archive and landed workbooks disagree about a month, so that it can be repaired."""
    tables = Tables(spark, data_dir)
    packages = LoadedPackages(tables.package_files, ["sku", *HEADLINE_AMOUNTS])
    months = audit.build_monthly_audit(
        audit.check_manifest_entries(tables.run_manifest, Landing(tables).runs),
        tables.run_history,
        packages.inventory,
        audit.compute_total_differences(
            channel_metrics(packages.components),
            tables.read("channel_period_metrics", "row_id BIGINT"),
        ),
        audit.count_sku_differences(packages.records, tables.sku_period_metrics),
    )
    return conform_to_schema(
        months,
        """shop_id BIGINT, period DATE, complete BOOLEAN, recorded BOOLEAN, package_outcome STRING, superseded BOOLEAN,
        gross_gap DOUBLE, profit_gap DOUBLE, package_only_skus BIGINT, history_only_skus BIGINT,
        differing_skus BIGINT""",
    )
