"""Analysis of a set of runs: the SKU panel, run-level metrics, and the anomaly flags derived from both."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import DataFrame

from profitloom.layout import HEADLINE_AMOUNTS, LENSES, LOGISTICS_COSTS, RUN_KEY
from profitloom.operators import anomalies, comparisons, metrics, preflight
from profitloom.operators.rules import TRAILING_RULES, build_close_rules
from profitloom.operators.runs import ANCHOR_SIDE, UNDATED_SIDES, explode_paired_files
from profitloom.plans.landing import Landing
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage

# Inputs to the anomaly rules: Summary lines, and SKU sheet amounts in addition to units, gross and profit.
RULE_LINES = ("profit", "ad_cost")
RULE_AMOUNTS = ("ad_cost", *LOGISTICS_COSTS)


@dataclass(frozen=True)
class Analysis:
    """A set of runs with their statements and SKU panel.

    Building the panel is the only pass over the SKU rows. The panel is staged because it is read twice: to compute
    run totals, and to compare each SKU with those totals.
    """

    landing: Landing
    runs: DataFrame
    panel: DataFrame

    @classmethod
    def of(
        cls,
        landing: Landing,
        amounts: Collection[str] = (),
        descriptive: Collection[str] = (),
    ) -> Self:
        """Analyse all runs without preflight checks, including the given extra columns in the panel."""
        runs = stage(landing.stated_runs(RULE_LINES))
        return cls(
            landing,
            runs,
            stage(
                comparisons.build_sku_panel(
                    landing.tables.sku_rows, runs, amounts, descriptive
                )
            ),
        )

    @classmethod
    def checked(
        cls,
        landing: Landing,
        runs: DataFrame,
        amounts: Collection[str],
        descriptive: Collection[str],
        lenses: Sequence[str] = LENSES,
    ) -> Self:
        """Analyse staged ``inspected_runs`` and add each run's preflight ``verdict``, in one pass over only their SKU rows."""
        landing = landing.narrowed_to(explode_paired_files(runs))
        sides = (*preflight.ANCHOR_SIDES, *lenses, *UNDATED_SIDES)
        panel = stage(
            comparisons.build_sku_panel(
                landing.tables.sku_rows, runs, amounts, descriptive, sides
            )
        )
        runs = stage(
            preflight.with_verdict(
                preflight.check_anchor_totals(runs, panel, landing.policy)
            )
        )
        return cls(
            landing,
            runs,
            panel.drop(
                *UNDATED_SIDES,
                *(f"{ANCHOR_SIDE}_{amount}" for amount in HEADLINE_AMOUNTS),
            ),
        )

    @cached_property
    def cut_points(self) -> DataFrame:
        """Each run's quartiles of gross and margin."""
        return metrics.cut_points(self.panel, RUN_KEY)

    def scored(self, *extra_metrics: DataFrame) -> DataFrame:
        """Return the input for rule evaluation: SKU rows and one row per shop, each enriched with its run's metrics.

        The run totals, materiality threshold and any ``extra_metrics`` are combined before the join to the SKU rows.
        """
        totals = self.runs.join(
            comparisons.compute_run_totals(self.panel), list(RUN_KEY), "left"
        )
        run_metrics = anomalies.compute_run_metrics(
            comparisons.with_materiality_threshold(totals, self.landing.policy)
        )
        run_metrics = reduce(
            lambda acc, df: acc.join(df, list(RUN_KEY), "left"),
            extra_metrics,
            run_metrics,
        )
        enriched = join_lookup(
            anomalies.with_shop_rows(self.panel, self.runs),
            run_metrics,
            RUN_KEY,
            "left",
        )
        return metrics.with_margin(comparisons.with_deltas(enriched))

    def evidence(self, scored: DataFrame, *rule_ids: str) -> DataFrame:
        """Return the rows that match the given rules, with the evaluated metrics as columns."""
        return anomalies.get_rule_evidence(scored, rule_ids, self.landing.policy)

    def flags(
        self, scored: DataFrame | None = None, sku_history: DataFrame | None = None
    ) -> DataFrame:
        """Evaluate all rules and return the anomaly flags. The panel must include ``RULE_AMOUNTS``.

        If ``sku_history`` is given, each SKU is also compared with its own trailing months.
        """
        policy = self.landing.policy
        scored = self.scored(self.cut_points) if scored is None else scored
        rules = build_close_rules(policy)
        if sku_history is not None:
            scored = anomalies.with_trailing_metrics(scored, sku_history, policy)
            rules = rules | TRAILING_RULES
        return anomalies.build_flags(scored, rules)
