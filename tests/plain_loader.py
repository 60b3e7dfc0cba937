"""Pure-Python reference implementation of the Spark loader, processing one archived package at a time."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction

from tests.support import read_table_rows

TABLES = (
    "sku_metrics_current",
    "sku_comparisons_mom",
    "sku_comparisons_yoy",
    "sku_historical_trends",
)
LIST_COMPONENTS = ("anomaly_flags", "data_quality_warnings")
OPTIONAL_COMPONENTS = ("run_metadata", *TABLES, *LIST_COMPONENTS, "report_context")
KNOWN_CODES = (
    "unsettled_payouts unmapped_ads canceled_shipping unallocated_credit missing_history low_volume "
    "raw_vs_package_conflict ad_cost_mapping_gap yoy_bridge_residual"
).split()
COMPARISON_FIELDS = (
    "sku theme profit_current profit_baseline profit_delta profit_delta_pct units_delta materiality",
    "",
)
# The (required, optional) fields of each component.
FIELDS = {
    "sku_metrics_current": (
        "sku name theme units gross profit profit_margin_pct ad_cost profit_before_ads break_even_roas segment",
        "",
    ),
    "sku_comparisons_mom": COMPARISON_FIELDS,
    "sku_comparisons_yoy": COMPARISON_FIELDS,
    "sku_historical_trends": (
        "sku theme period_label period_end units gross profit profit_margin_pct",
        "trailing_3m_profit trailing_6m_avg_units trend_direction",
    ),
    "anomaly_flags": (
        "sku theme kind severity evidence lenses",
        "pipeline_rule_id suggested_context",
    ),
    "data_quality_warnings": ("code severity message affects", ""),
}
TEXT_FIELDS = "sku name theme segment materiality period_label period_end".split()


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def text(value: object) -> str | None:
    return json.dumps(value) if isinstance(value, bool) else value


def number(value: object) -> Fraction | None:
    match = isinstance(value, str) and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value, re.ASCII
    )
    return round(Fraction(value), 6) if match and abs(float(value)) < 1e12 else None


def is_material(value: object) -> bool:
    return value is None or text(value).lower() in ("material", "true", "1")


def _parse_json(content: str) -> object:
    try:
        return json.loads(
            content,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=lambda _: None,
        )
    except json.JSONDecodeError:
        return None


def _as_object_list(value: object) -> list[dict] | None:
    return (
        value
        if isinstance(value, list) and all(isinstance(entry, dict) for entry in value)
        else None
    )


def _parse_csv(content: str) -> list[dict]:
    header, *rows = [
        row for row in csv.reader(io.StringIO(content, newline="")) if row
    ] or [[]]
    return [
        {field: cell or None for field, cell in zip(header, row + [""] * len(header))}
        for row in rows
    ]


class Package:
    """A parsed package. Methods named after a query yield its expected rows, excluding the shop and period columns."""

    def __init__(self, files: dict[str, str]):
        self.files = files
        parsed = {}
        for name in ("channel_metrics", "run_metadata", *TABLES, *LIST_COMPONENTS):
            if f"{name}.json" in files:
                value = _parse_json(files[f"{name}.json"])
                if name in TABLES or name in LIST_COMPONENTS:
                    parsed[name] = _as_object_list(
                        value.get("rows")
                        if name in TABLES and isinstance(value, dict)
                        else value
                    )
                else:
                    parsed[name] = value if isinstance(value, dict) else None
            elif name in TABLES and f"{name}.csv" in files:
                parsed[name] = _parse_csv(files[f"{name}.csv"])
        self.broken = [name for name, value in parsed.items() if value is None]
        self.parts = defaultdict(
            dict, {name: value for name, value in parsed.items() if value}
        )
        self.parts["report_context"] = files.get("report_context.md", "")
        self.channel = self.parts["channel_metrics"]
        self.version = text(self.parts["run_metadata"].get("package_schema_version"))
        self.outcome = "unreadable" if self.broken else "loaded"
        if "channel_metrics" not in parsed:
            self.outcome = "no_channel_metrics"

    def broken_package_components(self) -> Iterator[tuple]:
        return ((f"{name}.json",) for name in self.broken)

    def read_package_tables(self) -> Iterator[tuple]:
        for table in TABLES:
            for position, record in enumerate(self.parts[table], 1):
                texts = (text(record.get(field)) for field in ("sku", "name", "theme"))
                numbers = (
                    number(record.get(field))
                    for field in ("units", "gross", "profit", "profit_delta")
                )
                yield table, position, (
                    "json" if f"{table}.json" in self.files else "csv"
                ), *texts, *numbers

    def package_flag_evidence(self) -> Iterator[tuple]:
        for position, flag in enumerate(self.parts["anomaly_flags"], 1):
            evidence_kind = {dict: "structured", str: "text"}.get(
                type(flag.get("evidence")), "none"
            )
            yield position, *map(flag.get, ("sku", "kind", "severity")), evidence_kind

    def package_warning_codes(self) -> Iterator[tuple]:
        for position, warning in enumerate(self.parts["data_quality_warnings"], 1):
            yield position, *map(
                warning.get, ("code", "severity", "message")
            ), warning.get("code") in KNOWN_CODES

    def package_consistency_check(self) -> Iterator[tuple]:
        for lens in ("mom", "yoy"):
            comparison = self.channel.get(lens, {})
            for field, metric in (
                ("gross_pct", "gross"),
                ("profit_pct", "profit"),
                ("margin_pts", "profit_margin_pct"),
            ):
                reported = number(comparison.get(field))
                current = number(self.channel.get("current", {}).get(metric))
                baseline = number(comparison.get("baseline", {}).get(metric))
                if None not in (reported, current, baseline) and (
                    baseline or field == "margin_pts"
                ):
                    computed = (
                        current - baseline
                        if field == "margin_pts"
                        else 100 * (current - baseline) / abs(baseline)
                    )
                    yield lens, field, reported, computed, abs(
                        reported - computed
                    ) <= Fraction(1, 10)

    def package_loader_flags(self) -> Iterator[tuple]:
        if self.outcome != "loaded":
            return
        issues = [
            ("missing_component", name, "info")
            for name in OPTIONAL_COMPONENTS
            if not self.parts[name]
        ]
        if self.version != "1.0.0":
            code = (
                "schema_version_unsupported"
                if self.version
                else "schema_version_missing"
            )
            issues.append((code, self.version, "warn"))
        for flag in self.parts["anomaly_flags"]:
            if type(flag.get("evidence")) is str:
                issues.append(("anomaly_evidence_text", flag.get("sku"), "info"))
        for warning in self.parts["data_quality_warnings"]:
            if warning.get("code") not in KNOWN_CODES:
                issues.append(("unknown_dq_code", warning.get("code"), "info"))
        for lens, field, *_, consistent in self.package_consistency_check():
            if not consistent:
                issues.append(("internal_inconsistency", f"{lens}.{field}", "warn"))
        for issue, count in Counter(
            (code, subject or "", severity) for code, subject, severity in issues
        ).items():
            yield *issue, count

    def package_schema_drift(self) -> Iterator[tuple]:
        positions_by_issue = defaultdict(list)
        for name in (*TABLES, *LIST_COMPONENTS):
            required, optional = (fields.split() for fields in FIELDS[name])
            seen_keys = set()
            for position, record in enumerate(self.parts[name], 1):
                issues = [
                    (field, "unknown")
                    for field in record
                    if field not in required + optional
                ]
                issues += [
                    (field, "absent") for field in required if field not in record
                ]
                if name in TABLES:
                    numeric_fields = [
                        field
                        for field in required
                        if field not in TEXT_FIELDS and record.get(field) is not None
                    ]
                    issues += [
                        (field, "not_a_number")
                        for field in numeric_fields
                        if number(record[field]) is None
                    ]
                    key = text(record.get("sku")), (
                        text(record.get("period_end")) if name == TABLES[3] else ""
                    )
                    issues += [("sku", "null_key")] * (key[0] is None)
                    issues += [("sku", "repeated_key")] * (
                        None not in key and key in seen_keys
                    )
                    seen_keys.add(key)
                for issue in issues:
                    positions_by_issue[name, *issue].append(position)
        return (
            (*issue, len(positions), positions[0])
            for issue, positions in positions_by_issue.items()
        )

    def load_analysis_packages(self) -> Iterator[tuple]:
        flags = self.parts["anomaly_flags"]
        summary = [
            self.version,
            sum(bool(self.parts[name]) for name in OPTIONAL_COMPONENTS),
            *(len(self.parts[table]) for table in TABLES[:3]),
            len(flags),
            sum(isinstance(flag.get("evidence"), dict) for flag in flags),
            len(self.parts["data_quality_warnings"]),
            sum(count for *_, count in self.package_loader_flags()),
        ]
        yield self.outcome, *(
            value if self.outcome == "loaded" else None for value in summary
        )

    def top_movers(self) -> Iterator[tuple]:
        for lens in ("mom", "yoy"):
            material_movers = [
                (
                    record.get("sku"),
                    record.get("theme"),
                    number(record.get("profit_delta")),
                )
                for record in self.parts[f"sku_comparisons_{lens}"]
                if number(record.get("profit_delta")) is not None
                and is_material(record.get("materiality"))
            ]
            for list_name in ("winners", "losers"):
                ranked = sorted(
                    material_movers,
                    key=lambda mover: mover[2],
                    reverse=list_name == "winners",
                )
                yield from (
                    (lens, list_name, rank, *mover)
                    for rank, mover in enumerate(ranked[:8], 1)
                )

    def top_profit_and_loss_makers(self) -> Iterator[tuple]:
        skus = [
            (row.get("sku"), row.get("name"), number(row.get("profit")))
            for row in self.parts[TABLES[0]]
        ]
        skus = [sku for sku in skus if sku[2] is not None]
        top_profit = sorted(skus, key=lambda sku: -sku[2])[:10]
        loss_makers = [sku for sku in skus if sku[2] < 0]
        for list_name, entries in (
            ("top_profit", top_profit),
            ("loss_makers", loss_makers),
        ):
            yield from ((list_name, rank, *sku) for rank, sku in enumerate(entries, 1))

    def ranked_structural_movers(self) -> Iterator[tuple]:
        mom_by_sku, yoy_by_sku = (
            {row.get("sku"): row for row in self.parts[table]} for table in TABLES[1:3]
        )
        movers = []
        for sku, mom_row in mom_by_sku.items():
            yoy_row = yoy_by_sku.get(sku, {})
            deltas = [
                number(record.get("profit_delta")) for record in (mom_row, yoy_row)
            ]
            if None not in deltas and sum(delta < 0 for delta in deltas) == 1:
                movers.append(
                    (sku, mom_row.get("theme") or yoy_row.get("theme"), *deltas)
                )
        return (
            (rank, *mover)
            for rank, mover in enumerate(
                sorted(movers, key=lambda mover: -abs(mover[3]))[:8], 1
            )
        )

    def _series(self) -> list[list[tuple[int, dict]]]:
        series = defaultdict(list)
        for position, record in enumerate(self.parts["sku_historical_trends"], 1):
            period_key = record.get("period_end") or record.get("period_label") or ""
            series[record.get("sku")].append((period_key, position, record))
        return [
            [(position, record) for _, position, record in sorted(points)]
            for points in series.values()
        ]

    def package_history_series(self) -> Iterator[tuple]:
        max_length = max(map(len, self._series()), default=0)
        for points in self._series():
            for point_no, (position, point) in enumerate(points, 1):
                values = point.get("period_label"), number(point.get("profit"))
                yield position, point.get("sku"), point_no, *values, len(
                    points
                ), max_length

    def trend_top_skus(self) -> Iterator[tuple]:
        series = [[point for _, point in points] for points in self._series()]
        series.sort(key=lambda points: -(number(points[-1].get("profit")) or 0))
        for rank, points in enumerate(series[:5], 1):
            legend = points[-1].get("theme") or points[-1].get("sku")
            for point_no, point in enumerate(points, 1):
                yield rank, point_no, point.get("sku"), legend, point.get(
                    "period_label"
                ), number(point.get("profit"))

    def profit_waterfall(self) -> Iterator[tuple]:
        current_profit = number(self.channel.get("current", {}).get("profit"))
        for lens in ("mom", "yoy"):
            bridge = self.channel.get(f"bridge_{lens}")
            running_total = number(
                self.channel.get(lens, {}).get("baseline", {}).get("profit")
            )
            if not bridge or None in (running_total, current_profit):
                continue
            steps = [
                (entry["line"], number(entry.get("delta")) or 0)
                for entry in bridge
                if entry.get("line")
            ]
            gross_steps = [step for step in steps if "Gross" in step[0]]
            steps = gross_steps[:1] + [
                step for step in steps if not re.search("Gross|Profit", step[0])
            ]
            yield lens, 0, "start", None, None, 0, running_total, running_total
            for bar_no, (line, delta) in enumerate(steps, 1):
                yield lens, bar_no, "step", line, delta, min(
                    running_total, running_total + delta
                ), abs(delta), running_total + delta
                running_total += delta
            yield lens, len(
                steps
            ) + 1, "end", None, None, 0, current_profit, current_profit

    def _last(self, table: str, sku: str) -> dict:
        return {record.get("sku"): record for record in self.parts[table]}.get(sku, {})

    def _flagged(self, kind: str) -> set:
        return {
            flag.get("sku")
            for flag in self.parts["anomaly_flags"]
            if flag.get("kind") == kind
        }

    def _sold_little(self, sku: str | None) -> bool:
        units = number(self._last(TABLES[0], sku).get("units")) or 0
        return sku is not None and (
            sku in self._flagged("low_volume_caution") or 0 < units < 10
        )

    def report_watchlist(self) -> Iterator[tuple]:
        if self.outcome != "loaded":
            return
        losers = [
            mover
            for mover in self.top_movers()
            if mover[1] == "losers" and mover[-1] < 0
        ]
        skus_by_reason = {
            f"{lens}_loser": {mover[3] for mover in losers if mover[0] == lens}
            for lens in ("mom", "yoy")
        }
        skus_by_reason["loss_maker"] = {
            row[2]
            for row in self.top_profit_and_loss_makers()
            if row[0] == "loss_makers"
        }
        skus_by_reason["structural_decliner"] = {
            mover[1] for mover in self.ranked_structural_movers() if mover[-1] < 0
        }
        skus_by_reason |= {
            kind: self._flagged(kind)
            for kind in ("both_lenses_down", "lens_divergence", "quiet_yoy_decline")
        }
        patterns = {
            (1, 1): "lasting_decline",
            (1, 0): "soft_month",
            (0, 1): "yearly_decline",
            (0, 0): "no_decline",
        }
        for sku in set().union(*skus_by_reason.values()) - {None}:
            current = self._last(TABLES[0], sku)
            deltas = [
                number(self._last(table, sku).get("profit_delta"))
                for table in TABLES[1:3]
            ]
            pattern = (
                "unknown" if None in deltas else patterns[deltas[0] < 0, deltas[1] < 0]
            )
            reasons = ",".join(
                reason for reason, skus in skus_by_reason.items() if sku in skus
            )
            values = (
                current.get("name"),
                number(current.get("units")),
                number(current.get("profit")),
            )
            yield sku, reasons, *values, *deltas, pattern, self._sold_little(sku)

    def report_action_plan(self) -> Iterator[tuple]:
        if self.outcome != "loaded":
            return
        fields = "profit_delta_mom profit_delta_yoy profit_delta profit_change profit ad_cost_delta ad_spend cost"
        candidates = []
        for flag in self.parts["anomaly_flags"]:
            evidence = (
                flag["evidence"] if isinstance(flag.get("evidence"), dict) else {}
            )
            amounts = [
                abs(amount)
                for name in fields.split()
                if (amount := number(evidence.get(name))) is not None
            ]
            if flag.get("kind") != "low_volume_caution":
                candidates.append(
                    (
                        *map(flag.get, ("sku", "kind", "severity")),
                        max(amounts, default=None),
                    )
                )
        severity_order = {"high": 0, "medium": 1, "low": 2}
        candidates.sort(
            key=lambda flag: (
                severity_order.get(flag[2], 3),
                1 if flag[3] is None else -flag[3],
            )
        )
        for rank, flag in enumerate(candidates[:8], 1):
            yield rank, "flag", *flag, self._sold_little(flag[0]), len(candidates[8:])
        if not candidates:
            yield 0, (
                "no_candidates"
                if "anomaly_flags.json" in self.files
                else "flags_absent"
            ), *[None] * 5, 0

    def report_caveats(self) -> Iterator[tuple]:
        """Yield all report caveats except conflicts between the package and its workbooks."""
        if self.outcome != "loaded":
            return
        for position, warning in enumerate(self.parts["data_quality_warnings"], 1):
            yield "package", warning.get("code") or "", str(position), warning.get(
                "severity"
            ), warning.get("affects")
        yield from (
            ("loader", *issue[:3], None) for issue in self.package_loader_flags()
        )
        reported_skus = {row[0] for row in self.report_watchlist()} | {
            row[2] for row in self.report_action_plan()
        }
        yield from (
            ("report", "low_volume", sku, None, None)
            for sku in reported_skus
            if self._sold_little(sku)
        )
        if (
            len({record.get("period_end") for record in self.parts[TABLES[3]]} - {None})
            < 2
        ):
            yield "report", "missing_history", "", None, None

    def prepare_report_inputs(self) -> Iterator[tuple]:
        if self.outcome == "loaded":
            rankings = (
                self.top_movers(),
                self.top_profit_and_loss_makers(),
                self.ranked_structural_movers(),
            )
            charts = sorted({f"bridge_{bar[0]}" for bar in self.profit_waterfall()}) + [
                "trend"
            ] * bool(self._series())
            yield *(len(list(rows)) for rows in rankings), max(
                map(len, self._series()), default=0
            ), ",".join(charts)


def read_packages(data_dir: str) -> dict[tuple, Package]:
    """Return all archived packages, keyed by (shop_id, period)."""
    files = defaultdict(dict)
    for row in read_table_rows(data_dir, "package_files"):
        files[row["shop_id"], row["period"]][row["file_name"]] = row["content"]
    return {key: Package(contents) for key, contents in files.items()}


def expected_rows(query: str, data_dir: str) -> list[tuple]:
    return [
        (*key, *row)
        for key, package in read_packages(data_dir).items()
        for row in getattr(package, query)()
    ]
