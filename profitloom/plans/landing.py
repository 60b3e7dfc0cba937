"""Validation results, statements and runs derived from the landed workbooks ahead of monthly analysis."""

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from profitloom.layout import HEADLINE_AMOUNTS, WORKBOOK_KEY
from profitloom.operators import landing, summary
from profitloom.operators.notes import extract_note_figures, with_note_figures
from profitloom.operators.runs import pair_lenses, explode_sides
from profitloom.operators.sku_sheet import build_side_facts
from profitloom.policy import DEFAULT_POLICY, Policy
from profitloom.sources.scratch import stage
from profitloom.sources.tables import Tables


def inspected_runs(workbooks: DataFrame, statements: DataFrame) -> DataFrame:
    """Pair validated workbooks into runs, including each file's ``statements`` and ``outcome``."""
    inspected = landing.with_sheet_outcome(workbooks).join(
        statements, list(WORKBOOK_KEY), "left"
    )
    return pair_lenses(inspected, carry=["statements", "outcome"])


class Landing:
    """The landed workbooks of all shops.

    Workbook-level columns are added before the workbooks are paired, so they propagate to the run without another
    join. The ``lines`` arguments select the Summary lines that a step needs, by their keys in ``SUMMARY_LABELS``.

    Args:
        tables: The input tables.
        policy: The thresholds to apply.
        read_notes: Whether to fall back to figures in the Summary's notes for missing Summary lines.
    """

    def __init__(
        self, tables: Tables, policy: Policy = DEFAULT_POLICY, read_notes: bool = False
    ):
        self.spark = tables.spark
        self.tables = tables
        self.policy = policy
        self.read_notes = read_notes

    @cached_property
    def workbooks(self) -> DataFrame:
        """Every landed file with its validation status."""
        return landing.validate_workbooks(
            self.tables.landed_files, self.tables.sheet_rows
        )

    @cached_property
    def load_outcomes(self) -> DataFrame:
        """Every landed file with its validation status and load outcome."""
        return landing.with_load_outcome(self.workbooks, self.tables.sku_rows)

    @cached_property
    def notes(self) -> DataFrame:
        """Each shop's operator note."""
        return landing.get_operator_notes(self.tables.landed_files)

    @cached_property
    def runs(self) -> DataFrame:
        """All runs without statements, staged so that their size is known when planning the join to the SKU rows."""
        return stage(pair_lenses(self.workbooks))

    def statements(self, lines: Collection[str]) -> DataFrame:
        """Return the ``statements`` of every workbook that has a Summary sheet."""
        statements = summary.build_workbook_statements(self.tables.sheet_rows, lines)
        return (
            with_note_figures(statements, extract_note_figures(self.tables.sheet_rows))
            if self.read_notes
            else statements
        )

    def with_statements(
        self, workbooks: DataFrame, lines: Collection[str]
    ) -> DataFrame:
        """Add each workbook's ``statements``."""
        return workbooks.join(self.statements(lines), list(WORKBOOK_KEY), "left")

    def stated_runs(self, lines: Collection[str]) -> DataFrame:
        """Return all runs with their files' statements."""
        return pair_lenses(
            self.with_statements(self.workbooks, lines), carry=["statements"]
        )

    def inspected_runs(self, lines: Collection[str]) -> DataFrame:
        """Return all runs with their files' statements and the outcomes that can be determined without SKU rows."""
        return inspected_runs(self.workbooks, self.statements(lines))

    def narrowed_to(self, files: DataFrame) -> "Landing":
        """Return a copy for processing only the workbooks in the staged ``files``, so that scans can skip the others."""
        narrowed = Landing(self.tables.narrowed_to(files), self.policy, self.read_notes)
        narrowed.notes = self.notes
        return narrowed

    def facts(
        self,
        sides: Sequence[str] = ("current",),
        amounts: Collection[str] = HEADLINE_AMOUNTS,
        descriptive: Collection[str] = (),
        runs: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per run, side and SKU for the given ``runs``, or for all runs by default."""
        run_sides = explode_sides(self.runs if runs is None else runs, sides)
        return build_side_facts(self.tables.sku_rows, run_sides, amounts, descriptive)
