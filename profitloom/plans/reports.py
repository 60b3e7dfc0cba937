"""Generate each shop's monthly report and charts from its analysis package."""

from pyspark.sql import DataFrame

from profitloom.concurrency import run_concurrently
from profitloom.layout import RUN_KEY
from profitloom.operators import drawing, narrative, rankings
from profitloom.plans.loader import LoadedPackages
from profitloom.sources.folders import FolderStore
from profitloom.sources.scratch import stage

REPORT_FILE = "report.md"


def write_reports(files: DataFrame, output: FolderStore) -> DataFrame:
    """Write a Markdown report and SVG charts for each successfully loaded package, and return the reports."""
    packages = LoadedPackages(files, rankings.FIELDS)
    movers, profits, _ = packages.rankings
    charts, actions = run_concurrently(
        files.sparkSession, lambda: stage(packages.charts), lambda: packages.action_plan
    )
    contents = narrative.collect_report_contents(
        movers=movers,
        profits=profits,
        series=packages.series,
        flags=packages.anomalies,
        watchlist=packages.watchlist,
        actions=actions,
        caveats=packages.caveats,
        charts=charts,
    )
    reports = stage(narrative.render_reports(packages.loaded, stage(contents)))
    output.publish(
        reports.selectExpr(
            *RUN_KEY, f"'{REPORT_FILE}' AS file_name", "report AS content"
        )
        .union(
            drawing.render_charts(charts).selectExpr(
                *RUN_KEY, "concat(chart, '.svg')", "svg"
            )
        )
        .unionByName(packages.quarantine_notes)
    )
    return reports
