"""Predict the probability that an active SKU lapses, i.e. has no sales next month."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.sql import named_columns
from profitloom.layout import ITEM_KEY
from profitloom.operators.history import SKU_HISTORY_WINDOW
from profitloom.skew import join_lookup

_RECENT_WINDOW = f"{SKU_HISTORY_WINDOW} ROWS 5 PRECEDING"

# Low-volume SKUs lapse by chance, so volume has both log and reciprocal features. Recent sales gaps predict future gaps.
_FEATURES = {
    "log_units": "log1p(sold)",
    "scarcity": "1 / (1 + sold)",
    "log_recent_units": "log1p(recent_units)",
    "recent_scarcity": "1 / (1 + recent_units)",
    "regularity": "recent_rows / (months_between(period_start, recent_since) + 1)",
    "novelty": "1 / recent_rows",
}


def build_lapse_examples(sku_history: DataFrame, run_history: DataFrame) -> DataFrame:
    """Build the features and ``lapsed`` label for each SKU-month.

    Rows whose next month is not recorded are dropped, because their label is unknown.
    """
    window_stats = sku_history.selectExpr(
        *ITEM_KEY, "period_start", "double(greatest(units, 0)) AS sold"
    ).select(
        "*",
        *named_columns(
            recent_units=f"avg(sold) OVER ({_RECENT_WINDOW})",
            recent_rows=f"count(*) OVER ({_RECENT_WINDOW})",
            recent_since=f"min(period_start) OVER ({_RECENT_WINDOW})",
            next_sale=f"lead(period_start) OVER ({SKU_HISTORY_WINDOW})",
            next_month="add_months(period_start, 1)",
        ),
    )
    recorded_months = run_history.selectExpr("shop_id", "period_start AS next_month")
    return join_lookup(
        window_stats, recorded_months, ["shop_id", "next_month"], "left_semi"
    ).select(
        *ITEM_KEY,
        "period_start",
        "next_month",
        *named_columns(lapsed="next_sale IS DISTINCT FROM next_month", **_FEATURES),
    )


@dataclass(frozen=True)
class LapseModel:
    """Logistic regression on the features from ``build_lapse_examples``."""

    intercept: float
    weights: tuple[float, ...] = (0.0,) * len(_FEATURES)

    @classmethod
    def train(cls, examples: DataFrame, before: date) -> "LapseModel":
        """Fit the model on examples whose label was known before ``before``. Expects staged examples.

        If either class is missing, the features cannot discriminate, so an intercept-only model with the smoothed base
        rate is returned. Weights are rounded so that floating-point summation order across tasks does not affect scores.
        """
        training = examples.filter(F.col("next_month") < before).selectExpr(
            *_FEATURES, "double(lapsed) AS label"
        )
        num_lapsed, num_retained = training.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not (num_lapsed and num_retained):
            return cls(math.log((num_lapsed + 1) / (num_retained + 1)))
        assembled = VectorAssembler(
            inputCols=list(_FEATURES), outputCol="features"
        ).transform(training)
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3
        ).fit(assembled)
        return cls(
            round(model.intercept, 4),
            tuple(round(float(weight), 4) for weight in model.coefficients),
        )

    def score(self, examples: DataFrame, since: date) -> DataFrame:
        """Return the examples on or after ``since`` with ``lapse_probability`` added."""
        terms = [
            f"{self.intercept}D",
            *(f"{weight}D * {name}" for weight, name in zip(self.weights, _FEATURES)),
        ]
        probability = f"1 / (1 + exp(-({' + '.join(terms)})))"
        return examples.filter(F.col("period_start") >= since).select(
            "*", *named_columns(lapse_probability=probability)
        )
