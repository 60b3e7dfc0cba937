"""Declarative anomaly rules: the condition, classification and explanation of each flag.

A rule is SQL evaluated on a scored row, which is either a SKU's panel row or the shop-level ``is_shop`` row, together
with the metrics of its run.
"""

from dataclasses import dataclass

from profitloom.functions.arithmetic import safe_ratio, multiply_by_share
from profitloom.functions.sql import only_if, case_when
from profitloom.layout import LENSES, LOGISTICS_COSTS
from profitloom.operators.metrics import SEGMENT_CONDITIONS
from profitloom.policy import Policy

SHOP_LEVEL_SKU = "channel"
LOW_VOLUME_RULE_ID = "H"
CATEGORIES = ("trend", "ad", "margin", "data_integrity", "caution")
SEVERITIES = ("high", "medium", "low")


@dataclass(frozen=True)
class Rule:
    """An anomaly rule definition.

    Attributes:
        kind: The rule's name in a package.
        category: One of ``CATEGORIES``.
        severity: SQL expression that evaluates to one of ``SEVERITIES``.
        direction: The direction of the metric's change, if applicable.
        test: SQL condition, evaluated once per entry of ``details`` with that entry substituted for ``{detail}``.
        evidence: SQL expressions for the tested metrics, by name; ``{detail}`` is substituted as in ``test``.
        reason: Message template, formatted with the evidence.
        details: The lenses or cost components for which a row can be flagged separately.
        lenses: SQL expression listing the lenses that the flag is based on.
    """

    kind: str
    category: str
    severity: str
    direction: str | None
    test: str
    evidence: dict[str, str]
    reason: str
    details: tuple[str, ...] = ("",)
    lenses: str = "''"

    def figure(self, name: str) -> str:
        """Return SQL for the named evidence value, to evaluate on a flagged row with a ``detail`` column."""
        sql = self.evidence[name]
        if "{detail}" not in sql:
            return sql
        return case_when(
            "detail", {detail: sql.format(detail=detail) for detail in self.details}
        )


def _map_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _map_lens_columns(*names: str) -> dict[str, str]:
    return {name: name + "_{detail}" for name in names}


def build_close_rules(policy: Policy) -> dict[str, Rule]:
    """Build the rules applied in every close, keyed by ID. ``LOW_VOLUME_RULE_ID`` only fires alongside another flag."""
    delta_evidence = _map_columns("profit_delta_mom", "profit_delta_yoy", "gate")
    ad_share = only_if("total_ad_cost < 0", safe_ratio("ad_cost", "total_ad_cost"))
    ad_evidence = {"ad_spend": "-ad_cost", "ad_share": ad_share, "profit": "profit"}
    return {
        "A": Rule(
            kind="both_lenses_down",
            category="trend",
            severity="'high'",
            direction="down",
            test="profit_delta_yoy <= -gate AND profit_delta_mom <= -gate",
            evidence=delta_evidence,
            reason="Profit moved {profit_delta_mom:+money} on the month and {profit_delta_yoy:+money} on the year; "
            "both falls reach the gate of {gate:money}.",
            lenses="'mom,yoy'",
        ),
        "B": Rule(
            kind="lens_divergence",
            category="trend",
            severity="'medium'",
            direction="diverging",
            test="""signum(profit_delta_mom) * signum(profit_delta_yoy) < 0
                AND greatest(abs(profit_delta_mom), abs(profit_delta_yoy)) >= gate""",
            evidence=delta_evidence
            | {"divergence": "abs(profit_delta_yoy - profit_delta_mom)"},
            reason="The month says {profit_delta_mom:+money} and the year says {profit_delta_yoy:+money}, "
            "{divergence:money} apart; read both before acting.",
            lenses="'mom,yoy'",
        ),
        "C": Rule(
            kind="quiet_yoy_decline",
            category="trend",
            severity="'high'",
            direction="down",
            test="profit_delta_yoy <= -gate AND profit_delta_mom > -gate",
            evidence=delta_evidence,
            reason="A calm month ({profit_delta_mom:+money}) hides a profit move of {profit_delta_yoy:+money} "
            "on the year.",
            lenses="'mom,yoy'",
        ),
        "D1": Rule(
            kind="profit_margin_drop",
            category="margin",
            severity="'medium'",
            direction="down",
            test="is_shop AND profit_change_{detail} <= -gate AND gross_change_{detail} >= -gate",
            evidence=_map_lens_columns("profit_change", "gross_change")
            | _map_columns("gate"),
            reason="The shop's profit moved {profit_change:+money} against {detail:lens} although gross moved "
            "{gross_change:+money}, so look at costs before demand.",
            details=LENSES,
        ),
        "D2": Rule(
            kind="profit_margin_drop",
            category="margin",
            severity="'medium'",
            direction="down",
            test="profit_delta_{detail} <= -gate AND gross_delta_{detail} >= -gate",
            evidence={
                "profit_change": "profit_delta_{detail}",
                "gross_change": "gross_delta_{detail}",
                "gate": "gate",
            },
            reason="Profit moved {profit_change:+money} against {detail:lens} although gross moved "
            "{gross_change:+money}, so look at costs before demand.",
            details=LENSES,
            lenses="detail",
        ),
        "E1": Rule(
            kind="ad_efficiency",
            category="ad",
            severity="'medium'",
            direction="down",
            test="is_shop AND ad_cost_change_{detail} <= -gate AND profit_change_{detail} <= -gate",
            evidence=_map_lens_columns("ad_cost_change", "profit_change")
            | _map_columns("gate"),
            reason="Against {detail:lens}, higher ad cost moved the shop's profit by {ad_cost_change:+money} and did "
            "not pay back: profit moved {profit_change:+money} in all.",
            details=LENSES,
        ),
        "E2": Rule(
            kind="ad_efficiency",
            category="ad",
            severity="'high'",
            direction="down",
            test=f"active AND {SEGMENT_CONDITIONS['PauseAds']}",
            evidence=ad_evidence | {"profit_before_ads": "profit - ad_cost"},
            reason="It earns {profit_before_ads:money} before ads, and {ad_spend:money} of ads leave {profit:money}.",
        ),
        "E3": Rule(
            kind="ad_efficiency",
            category="ad",
            severity="'high'",
            direction="down",
            # greatest() ignores nulls, so a lens missing from the run is skipped.
            test=f"""active AND total_ad_cost < 0
                AND -ad_cost >= {multiply_by_share("-total_ad_cost", policy.ad_concentration_share)}
                AND greatest(profit_delta_mom, profit_delta_yoy) <= -gate""",
            evidence=ad_evidence
            | {"total_ad_spend": "-total_ad_cost"}
            | delta_evidence,
            reason="It takes {ad_share:share} of the shop's SKU ad money ({ad_spend:money}) while its profit is "
            "materially down on every lens.",
        ),
        "F": Rule(
            kind="high_gross_low_margin",
            category="margin",
            severity="IF(profit_margin_pct < 0 OR profit <= 0, 'high', 'medium')",
            direction=None,
            test="active AND gross >= gross_p75 AND profit_margin_pct < margin_p25",
            evidence={"margin_pct": "profit_margin_pct"}
            | _map_columns("gross", "profit", "gross_p75", "margin_p25"),
            reason="Gross of {gross:money} is in the shop's top quarter, but the margin of {margin_pct:pct} is in "
            "the bottom one, below {margin_p25:pct}.",
        ),
        "G": Rule(
            kind="cost_setup_error",
            category="data_integrity",
            severity="'medium'",
            direction=None,
            test="gross > 0 AND abs({detail}) > gross",
            evidence={
                "cost": "{detail}",
                "gross": "gross",
                "ratio_to_gross": safe_ratio("abs({detail})", "gross"),
            },
            reason="The {detail:words} line alone ({cost:money}) outweighs the gross of {gross:money}; "
            "check the unit cost that was keyed in.",
            details=LOGISTICS_COSTS,
        ),
        LOW_VOLUME_RULE_ID: Rule(
            kind="low_volume_caution",
            category="caution",
            severity="'low'",
            direction=None,
            test=f"active AND units < {policy.low_volume_units}",
            evidence={"units": "units", "threshold": str(policy.low_volume_units)},
            reason="Its other flags rest on only {units:count} units sold, fewer than {threshold:count}.",
        ),
    }


# Averaging ratios introduces floating-point error. Differences within this tolerance are not treated as an increase.
_MEAN_EPSILON = "1e-14"

TRAILING_RULES = {
    "I1": Rule(
        kind="below_historical_avg",
        category="margin",
        severity="'medium'",
        direction="down",
        # margin < mean of stored margins, cross-multiplied and scaled to integers to keep the comparison exact.
        test="active AND gross >= gate AND 1000000 * profit * trailing_margins < 10000 * trailing_margin_sum * gross",
        evidence={
            "current_pct": "profit_margin_pct",
            "trailing_pct": safe_ratio("trailing_margin_sum", "trailing_margins"),
            "trail_rows": "trail_rows",
        },
        reason="The margin of {current_pct:pct} is under its own recent average of {trailing_pct:pct}.",
    ),
    "I2": Rule(
        kind="below_historical_avg",
        category="ad",
        severity="'medium'",
        direction="up",
        test=f"active AND gross >= gate AND ad_pct - trailing_ad_pct > {_MEAN_EPSILON} * greatest(1, abs(ad_pct))",
        evidence={
            "current_pct": "ad_pct",
            "trailing_pct": "trailing_ad_pct",
            "trail_rows": "trail_rows",
        },
        reason="Ads take {current_pct:pct} of its gross, over its own recent average of {trailing_pct:pct}.",
    ),
}
