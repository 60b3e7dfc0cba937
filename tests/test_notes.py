"""Tests for extracting amounts from the Summary sheet's free-text notes. All notes are synthetic."""

from profitloom.queries.sheets import summary_note_figures
from tests.portfolio import Portfolio
from tests.support import collect_rows

# Expected amount for each note, given a line item value of -2000.
NOTES = {
    "ad_cost": {
        "1512.40 of this is on SKUs": -1512.4,
        "item share: 1512": -1512,
        "of $2,000.00 only $1,512.40 traced to items": -1512.4,
        "$487.60 not mapped to SKUs": -1512.4,
        "Not mapped: 487.60": -1512.4,
        "$1,512.40 mapped, $487.60 unmapped": -1512.4,
        "$1,500.00 mapped, $487.60 unmapped": None,
        "$2,487.60 not mapped to SKUs": None,
        "ads paused on 12 SKUs": None,
        "12 mapped to SKUs": None,
        "item share: 75.6%": None,
    },
    "referral_fee": {
        "346 open orders add 81.25": -81.25,
        "about -81 still to come": -81,
        "346 open orders": None,
        "346 pending": None,
        "$5,000.00 unsettled sales": None,
    },
    "other_expense": {
        "goodwill of 35, no item given": 35,
        "credit: $35.10, see note 4711": 35.1,
        "see credit note 4711": None,
        "no credit of $35.10 arrived": None,
        "credit of 30 days": None,
    },
}


def test_extracts_expected_amount_or_nothing_from_each_note(spark, tmp_path):
    portfolio = Portfolio()
    cases = [
        (line_item, note, amount)
        for line_item, notes in NOTES.items()
        for note, amount in notes.items()
    ]
    for shop_id, (line_item, note, _) in enumerate(cases):
        portfolio.workbook(shop_id, lines={line_item: (-1, -2000, note)})
    extracted_amounts = collect_rows(
        summary_note_figures(spark, portfolio.save(tmp_path)), "note", "amount"
    )
    assert dict(extracted_amounts) == {
        note: amount for _, note, amount in cases if amount is not None
    }
