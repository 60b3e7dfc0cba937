"""Business thresholds for the monthly close."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Thresholds for reconciliation, materiality and warnings.

    Attributes:
        tie_tolerance: Maximum difference at which two totals are considered to match.
        cost_bridge_tolerance: Maximum unexplained profit change at which a cost bridge still reconciles.
        gate_floor: Minimum materiality threshold; smaller profit changes are never material.
        gate_share: Share of monthly profit used as the materiality threshold when it exceeds ``gate_floor``.
        ad_concentration_share: Share of a shop's ad spend at which spend counts as concentrated on one SKU.
        low_volume_units: Flagged SKUs that sold fewer units than this get a small-sample warning.
        unsettled_share: Share of gross at which unsettled orders are considered to overstate the margin.
        trailing_rows: Number of stored months in a SKU's trailing baseline.
    """

    tie_tolerance: Decimal = Decimal("0.01")
    cost_bridge_tolerance: Decimal = Decimal("1.00")
    gate_floor: Decimal = Decimal("100")
    gate_share: Decimal = Decimal("0.01")
    ad_concentration_share: Decimal = Decimal("0.20")
    low_volume_units: int = 10
    unsettled_share: Decimal = Decimal("0.10")
    trailing_rows: int = 3


DEFAULT_POLICY = Policy()
