"""A small synthetic portfolio made up mostly of edge cases, including corrupt files.

Values are sampled from short lists, so ties, exact halves and threshold boundary values occur frequently.
"""

import csv
import io
import json
from datetime import date, datetime
from random import Random

from profitloom.layout import (
    LOGISTICS_COSTS,
    QUALITY_SHEETS,
    SKU_SHEET_HEADERS,
    SUMMARY_LABELS,
)
from profitloom.package_format import TABLE_FIELDS, TEXT_FIELDS
from tests.portfolio import Portfolio, format_month_range, add_months, sale

SEPTEMBER = date(2025, 9, 1)

_SKUS = [
    "A",
    "a",
    " A",
    "A ",
    "",
    "007",
    "7",
    "channel",
    'q"x',
    "x,y",
    "#1",
    "é",
    "é",
    "～",
    "😀",
    "NULL",
]
_NAMES = [
    None,
    "",
    " padded ",
    "a, b",
    'say "hi"',
    "two\nlines",
    "dos\r\nline",
    "old\rmac",
    "back\\slash\\",
    '"',
    "桜",
]
_THEMES = [None, "", "Fox", "fox", "Pine", "(none)", "<Pine> & | co"]
_INVALID_NUMBERS = [
    None,
    "",
    " \t",
    *"n/a #REF! NaN 1,200.50 $5 (3.20) 1e12 ١٢ 5d 0x10 Infinity -".split(),
]
_UNITS = [
    "0",
    "0",
    "1",
    "1",
    "2",
    "3",
    "0.5",
    "2.5",
    "9.999999",
    "10",
    "32",
    "-1",
    " +12 ",
    "1E1",
]
_GROSS = [
    "0",
    "0.3",
    "0.9",
    "8",
    "100",
    "200",
    "300",
    "400.005",
    "800",
    "1600",
    "-50",
    "125E-3",
    "1000.015",
]
_PROFIT = [
    "0",
    "-0",
    "0.1",
    "0.3",
    "1",
    "50",
    "100",
    "200",
    "300",
    "-100",
    "-200",
    "100.005",
    "-0.015",
    ".5",
    "150.",
]
_ADS = ["0", "0", "-10", "-20", "-40", "-100", "-150", "5", "-0.025"]
_TOTALS = [
    "0",
    "100",
    "200",
    "-100",
    "-200",
    "800",
    "1000",
    "1001",
    "1000.005",
    "2.5",
    "20000",
    "-30000",
]


def build_edge_case_portfolio(seed: int = 1) -> Portfolio:
    rng, portfolio = Random(seed), Portfolio()
    for shop_id in range(1, 9):
        for period in (add_months(SEPTEMBER, -months_ago) for months_ago in range(4)):
            _add_month(rng, portfolio, shop_id, period)
        _add_history(rng, portfolio, shop_id)
        note = rng.choice([None, " \n", 'Stock-out, "twice".\r\n桜 <b>', "Promotion."])
        portfolio.file(shop_id, "report_context.md", note_text=note)
        for months_ago in range(6):
            portfolio.package(
                shop_id, add_months(SEPTEMBER, -months_ago), _random_package(rng)
            )
    _add_invalid_files(portfolio)
    _add_calendar(portfolio)
    return portfolio


def _random_numeric_cell(rng: Random, valid_values: list[str]) -> str | None:
    return rng.choice(_INVALID_NUMBERS if rng.random() < 0.08 else valid_values)


def _random_sales(rng: Random) -> list[dict]:
    return [
        sale(
            sku,
            *(
                _random_numeric_cell(rng, valid_values)
                for valid_values in (_UNITS, _GROSS, _PROFIT)
            ),
            ad_cost=_random_numeric_cell(rng, _ADS),
            cogs=_random_numeric_cell(rng, _ADS),
            returned_units=_random_numeric_cell(rng, _UNITS),
            product_name=rng.choice(_NAMES),
            theme=rng.choice(_THEMES),
            listing_ref=(
                f"L{rng.randrange(60)}"
                if rng.random() < 0.2
                else rng.choice([None, "", " "])
            ),
            **{
                rng.choice(LOGISTICS_COSTS[:2] * 3 + LOGISTICS_COSTS): rng.choice(
                    ["-8", "-100", "-301", "301"]
                )
            },
        )
        for sku in rng.choices([*_SKUS, None], k=rng.choice([0, 2, 14, 20, 26, 26]))
    ]


def _random_summary(rng: Random, baseline: date, period: date) -> list[list]:
    months = [baseline, period] + rng.choice(
        [[], [], [period], [add_months(period, -12)]]
    )
    rng.shuffle(months)
    labels = [label for label in SUMMARY_LABELS.values() if rng.random() < 0.95]
    labels += rng.choices(
        [" Total Profit\t", "total profit", "Rent", "", None, "Total AD Cost"], k=2
    )
    rows = [
        [label, *(_random_numeric_cell(rng, _TOTALS) for _ in months)][
            : rng.choice([9] * 30 + [0, 2])
        ]
        for label in labels
    ]
    return [
        [
            "Summaries",
            *(f"Month {format_month_range(month)}" for month in months),
            "Note",
        ],
        *rows,
    ]


def _random_quality_sheets(rng: Random) -> dict[str, list[tuple]]:
    sheets = {}
    for sheet in (sheet for sheet in QUALITY_SHEETS if rng.random() < 0.85):
        numbers = rng.choice(
            [["1", "2", "2.0", "1.5", " 2 ", "3", "P2", None, "-1", "0.9"]] * 4
            + [["3"], ["P2"]]
        )
        sheets[sheet] = [
            (
                rng.choice(numbers),
                rng.choice(["O1", "O2", "o1", "", None]),
                _random_numeric_cell(rng, ["10", "20", "80", "100"]),
            )
            for _ in range(rng.choice([0, 3, 9, 9]))
        ]
    return sheets


def _add_month(rng: Random, portfolio: Portfolio, shop_id: int, period: date) -> None:
    current_sales = _random_sales(rng)
    for index, comparison in enumerate(
        rng.choice([["mom", "yoy"]] * 5 + [["mom"], ["yoy"], ["yoy", "mom", "mom"], []])
    ):
        baseline = add_months(period, -1 if comparison == "mom" else -12)
        late_refund = (
            [sale("late", 0, 0, rng.choice(["0", "0", "0", "0.01", "0.010001"]))]
            if comparison == "yoy"
            else []
        )
        name_template = rng.choice(
            ["{0} {1:%Y.%m} vs {2:%Y.%m}.xlsm", "É_{2:%Y_%m}_vs_{1:%Y-%m} ({0}).XLSM"]
        )
        portfolio.workbook(
            shop_id,
            comparison,
            period,
            now=current_sales + late_refund,
            before=_random_sales(rng),
            summary=_random_summary(rng, baseline, period),
            quality=_random_quality_sheets(rng),
            name=name_template.format(9 - index, baseline, period),
            landed_at=datetime(2025, 10, rng.randint(1, 3)),
        )
    if rng.random() < 0.5:
        status = rng.choice(
            ["complete", "complete", "Complete", "complete ", "failed", None]
        )
        portfolio.add(
            "run_manifest",
            shop_id=shop_id,
            period=period,
            status=status,
            mom_file="gone.xlsm",
        )


def _add_invalid_files(portfolio: Portfolio) -> None:
    valid_kwargs = {"period": SEPTEMBER, "now": [sale("A", 1, 10, 5)]}
    date_ranges = [
        format_month_range(add_months(SEPTEMBER, -1)),
        format_month_range(SEPTEMBER),
    ]
    for name in (
        "~$a 2025.08 vs 2025.09.xlsm",
        ".a 2025.08 vs 2025.09.xlsm",
        "a 2025.08 vs 2025.09.xlsx",
    ):
        portfolio.workbook(20, name=name, **valid_kwargs)
    portfolio.file(20, "folder 2025.08 vs 2025.09.xlsm", is_file=False)
    invalid_stems = (
        "2025.08 VS 2025.09",
        "2025.13 vs 2025.12",
        "2025.09 vs 2025.09",
        "2025.07 vs 2025.09",
    )
    for stem in (*invalid_stems, "2025.06vs2025.07"):
        portfolio.workbook(21, name=f"{stem}.xlsm", **valid_kwargs)
    portfolio.workbook(21, sheet_names=None, **valid_kwargs)
    portfolio.workbook(22, sheet_names=["Summary", "Summary", None], **valid_kwargs)
    portfolio.workbook(23, header_row=25, **valid_kwargs)
    padded_header = [
        " Marketplace SKU",
        "Date Range",
        "Extra",
        "Extra",
        None,
        " ",
        "Total Profit",
    ]
    portfolio.workbook(24, header=padded_header, **valid_kwargs)
    portfolio.workbook(
        25,
        header=[*SKU_SHEET_HEADERS.values(), "Colour"],
        header_row=24,
        **valid_kwargs,
    )
    portfolio.workbook(
        25,
        "yoy",
        SEPTEMBER,
        now=[sale("A", 1, 10, 5, date_range="13/01/2025 - 13/31/2025")],
    )
    portfolio.workbook(
        26,
        summary=[["Summaries"], ["Total Profit", " and ".join(date_ranges)]],
        **valid_kwargs,
    )
    portfolio.workbook(27, summary=[["Summaries", *date_ranges]], **valid_kwargs)
    rent_only_file_id = portfolio.workbook(
        28, summary=[["Summaries", *date_ranges], ["Rent", 1, 2]], **valid_kwargs
    )
    portfolio.workbook(
        28, "yoy", lines={"unsettled_referral_fee": (0, -3)}, **valid_kwargs
    )
    # Orphan rows that match no landed file: the file ID exists, but belongs to another shop.
    portfolio.sales(29, rent_only_file_id, SEPTEMBER, [sale("A", 5, 50, 25)])


def _add_history(rng: Random, portfolio: Portfolio, shop_id: int) -> None:
    for months_ago in range(22):
        if rng.random() < 0.9:
            sales = [
                sale(
                    sku,
                    rng.choice([0, 1, 2, 3, 30]),
                    rng.choice([0, 100, 200, 300, 800]),
                    rng.choice([0, 50, 100, -100, 0.01, 4000 * months_ago]),
                    ad_cost=rng.choice([0, -10, -20, -30]),
                    theme=rng.choice(_THEMES),
                )
                for sku in _SKUS[:9]
                if rng.random() < 0.8
            ]
            sales += [
                sale("steady", 2, 100, 25),
                sale("sliding", 2, 100000, 2 ** min(months_ago + 8, 20), theme="Solo"),
            ]
            labels = rng.sample(["Rent", "rent", "Total Profit"], 2)
            summary_lines = {label: rng.choice([None, 0, 10.5, -7]) for label in labels}
            portfolio.stored_month(
                shop_id,
                add_months(SEPTEMBER, -months_ago),
                sales,
                summary_lines if months_ago != 2 else None,
            )


def _add_calendar(portfolio: Portfolio) -> None:
    events = [
        (date(2025, 8, 31), None, ["Fox", "Fox", None]),
        (date(2025, 8, 31), None, ["Fox"]),
        (date(2025, 6, 30), date(2025, 8, 1), ["Pine", ""]),
        (date(2025, 9, 20), date(2025, 9, 10), ["fox"]),
        (date(2025, 9, 20), date(2025, 7, 10), ["Pine"]),
        (None, date(2025, 9, 30), ["Fox"]),
        (date(2025, 9, 1), None, None),
    ]
    for event_id, (start, end, themes) in enumerate(events):
        details = {"start_date": start, "end_date": end, "themes": themes}
        portfolio.add(
            "season_calendar",
            event_id=event_id,
            event_name=f"Fair {9 - event_id}",
            **details,
        )


def _random_json_value(rng: Random) -> object:
    return rng.choice(
        [
            0,
            0,
            50,
            100,
            100,
            150,
            50.1,
            -100,
            -50,
            -0.5,
            12.25,
            "100",
            " 7 ",
            "n/a",
            None,
            True,
        ]
    )


def _table(rng: Random, table: str) -> dict[str, str]:
    text_values = {
        "sku": [*_SKUS, None, 7, 1.5],
        "name": _NAMES,
        "theme": _THEMES,
        "materiality": [
            "material",
            "MATERIAL",
            "noise",
            " material",
            "",
            None,
            True,
            False,
            1,
            0,
            1.0,
        ],
        "period_end": ["2025-07-31", "2025-08-31", "2025-09-30", "", None],
        "period_label": ["July 2025", "August 2025", None],
    }
    fields = [
        field
        for field in (*TABLE_FIELDS[table], "Profit", "checked by")
        if rng.random() < 0.95
    ]
    rng.shuffle(fields)
    records = [
        {
            field: (
                rng.choice(text_values.get(field, ["x"]))
                if field in TEXT_FIELDS
                else _random_json_value(rng)
            )
            for field in fields
        }
        for _ in range(rng.choice([0, 3, 25, 40]))
    ]
    line_terminator = rng.choice(["\n", "\r\n"])
    lines = []
    for cells in [fields, *(record.values() for record in records)]:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL] * 5 + [csv.QUOTE_ALL])
        ).writerow(cells)
        lines.append(
            buffer.getvalue().removesuffix("\r\n")
            + line_terminator * rng.choice([1] * 9 + [2])
        )
    csv_text = "".join(lines)
    files = {
        f"{table}.csv": csv_text[: len(csv_text) - rng.choice([0, 0, 0, 9])],
        f"{table}.json": _maybe_corrupt_json(
            rng, rng.choice([records, {"rows": records, "count": len(records)}])
        ),
    }
    return dict(rng.sample(sorted(files.items()), rng.choice([0, 1, 1, 1, 1, 1, 2])))


def _maybe_corrupt_json(rng: Random, value: object) -> str:
    text = json.dumps(
        value, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    if rng.random() < 0.93:
        return text
    return rng.choice(
        [
            text[:-1],
            text + " x",
            text + text,
            "",
            "null",
            "3",
            '"text"',
            "[1]",
            "[null]",
            "{}",
            "[]",
        ]
    )


def _random_package(rng: Random) -> dict[str, str]:
    def random_metrics(*fields: str) -> dict:
        return {
            field: _random_json_value(rng) for field in fields if rng.random() < 0.95
        }

    total_fields = ("gross", "profit", "units", "profit_margin_pct")
    channel_metrics = {"current": random_metrics(*total_fields)}
    for comparison in rng.choice([["mom", "yoy"], ["mom", "yoy"], ["yoy"], []]):
        channel_metrics[comparison] = random_metrics(
            "gross_pct", "profit_pct", "margin_pts"
        ) | {"baseline": random_metrics(*total_fields)}
        names = [
            "Total Gross Sale",
            "Gross Profit",
            "Total Profit",
            "gross fees",
            "Total Refund",
            "A & <B>",
            "",
            None,
        ]
        bridge_lines = rng.choices(names, k=rng.randrange(9))
        channel_metrics[f"bridge_{comparison}"] = [
            {"line": name} | random_metrics("delta") for name in bridge_lines
        ]
    evidence_values = [
        {"gate": 100.0, "loss": float("nan")},
        {},
        "free text",
        "{}",
        "",
        None,
        5,
        [1],
    ]
    flags = [
        {
            "sku": rng.choice(["A", "", None]),
            "kind": "ad_efficiency",
            "severity": "high",
            "evidence": evidence,
        }
        for evidence in rng.choices(evidence_values, k=rng.randrange(12))
    ]
    codes = ["unmapped_ads", "Unmapped_Ads", "unmapped_payout", "low_volume", "", None]
    sampled_codes = rng.choices(codes, k=rng.randrange(4))
    warnings = [
        {"code": code, "severity": "info", "message": "NaN: 3"}
        for code in sampled_codes
    ]
    metadata = {
        "package_schema_version": rng.choice(["1.0.0", "1.0.0", "0.9.0", "", None, 1.0])
    }
    files = {
        "channel_metrics.json": _maybe_corrupt_json(rng, channel_metrics),
        "channel_metrics.csv": "gross\n1\n",
        "run_metadata.json": _maybe_corrupt_json(rng, metadata),
        "anomaly_flags.json": _maybe_corrupt_json(rng, flags),
        "data_quality_warnings.json": _maybe_corrupt_json(rng, warnings),
        "report_context.md": rng.choice(["", " ", "A note.\nOn two lines."]),
        "stray.json": "{",
    }
    for table in TABLE_FIELDS:
        files |= _table(rng, table)
    return {name: content for name, content in files.items() if rng.random() < 0.92}
