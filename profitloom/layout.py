"""Schema of a profit-and-loss workbook and the key columns of the tables derived from it.

A *lens* is a workbook's comparison type: month over month (``mom``) or year over year (``yoy``). A *run* is one
shop and month together with the workbook selected for each lens. Costs are negative.
"""

WORKBOOK_KEY = ("shop_id", "file_id")
WORKBOOK_MONTH_KEY = ("shop_id", "file_id", "period")
RUN_KEY = ("shop_id", "period")
STORED_MONTH_KEY = ("shop_id", "period_start")
ITEM_KEY = ("shop_id", "sku")
PACKAGE_FILE_KEY = ("shop_id", "period", "file_name")

# Lookback in months for each lens, in order of preference.
LENS_MONTHS = {"mom": 1, "yoy": 12}
LENSES = tuple(LENS_MONTHS)

# Sheet names. The first two are required; the other four list items the export could not reconcile.
SUMMARY_SHEET = "Summary"
SKU_SHEET = "Profit Margin"
UNMAPPED_ADS_SHEET = "Unmapped Ads"
CANCELED_SHIPPING_SHEET = "Canceled Shipping"
UNMAPPED_PAYOUT_SHEET = "Unmapped Payout"
UNSETTLED_SHEET = "Orders Without Payout"
REQUIRED_SHEETS = (SUMMARY_SHEET, SKU_SHEET)
QUALITY_SHEETS = (
    UNMAPPED_ADS_SHEET,
    CANCELED_SHIPPING_SHEET,
    UNMAPPED_PAYOUT_SHEET,
    UNSETTLED_SHEET,
)

# Column-to-header mappings for the SKU sheet. An additive column's header is also its label on the Summary sheet.
KEY_HEADERS = {"date_range": "Date Range", "sku": "Marketplace SKU"}
DESCRIPTIVE_HEADERS = {
    "listing_ref": "Listing ID",
    "product_ref": "Product ID",
    "stock_ref": "Stock ID",
    "product_name": "Product Name",
    "category": "Category",
    "theme": "Theme",
    "package_type": "Package Type",
}
# Line items that sum to profit, in profit bridge display order.
BRIDGE_HEADERS = {
    "gross": "Total Gross Sale",
    "refund": "Total Refund",
    "platform_shipping": "Total Platform Shipping cost",
    "referral_fee": "Total Referral Fee",
    "affiliate_commission": "Total Affiliate commission",
    "refund_admin_fee": "Refund administration fee",
    "affiliate_ads_commission": "Affiliate Shop Ads commission",
    "promotion_fee": "Co-funded promotion service fee",
    "campaign_fee": "Campaign service fee",
    "ad_cost": "Total AD Cost",
    "order_postage": "Total Order Postage Cost",
    "packing_supplies": "Total Packing Supply Cost",
    "return_shipping": "Total Returned Shipping Cost",
    "other_expense": "Total Other Expense",
    "cogs": "Total Cost of Goods Sold",
    "ocean_freight": "Total Ocean Freight Cost",
    "customs": "Total Customs",
}
ADDITIVE_HEADERS = BRIDGE_HEADERS | {
    "profit": "Total Profit",
    "units": "Total Sold Units",
    "sold_orders": "Total Sold Orders",
    "other_income": "Total Other Income",
    "discount": "Total Discount",
    "returned_units": "Total Returned Units",
    "returned_orders": "Total Returned Orders",
}
# Per-unit planning metrics. They are non-additive, so no calculation uses them.
PLANNING_COLUMNS = (
    "unit_price",
    "unit_fixed_cost",
    "unit_cogs",
    "unit_freight",
    "unit_customs",
    "unit_postage",
    "unit_max_profit",
    "unit_net_profit",
    "unit_profit_pct",
    "return_rate",
)
PLANNING_HEADERS = {
    column: column.replace("_", " ").title() for column in PLANNING_COLUMNS
}
SKU_SHEET_HEADERS = (
    KEY_HEADERS | DESCRIPTIVE_HEADERS | ADDITIVE_HEADERS | PLANNING_HEADERS
)

HEADLINE_AMOUNTS = ("units", "gross", "profit")
REQUIRED_HEADERS = tuple(
    SKU_SHEET_HEADERS[column] for column in (*KEY_HEADERS, *HEADLINE_AMOUNTS)
)
HEADER_SEARCH_ROWS = 25

# Costs that are entered manually per unit and are therefore prone to data entry errors.
LOGISTICS_COSTS = (
    "ocean_freight",
    "customs",
    "platform_shipping",
    "order_postage",
    "packing_supplies",
    "return_shipping",
)

# All recognised Summary sheet labels. Only some shops report the last three.
SUMMARY_LABELS = ADDITIVE_HEADERS | {
    "ad_cost_mapped": "AD Cost Mapped",
    "unsettled_referral_fee": "Unsettled Referral Fee",
    "unallocated_credit": "Unallocated Credit",
}

# File name of the operator's free-text note, both in the landing folder and in a package.
CONTEXT_FILE = "report_context.md"
