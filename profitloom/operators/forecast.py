"""One-step-ahead unit forecasts: a smoothed level per SKU times a seasonal index per theme."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.sql import named_columns
from profitloom.layout import ITEM_KEY
from profitloom.operators.history import SKU_HISTORY_WINDOW
from profitloom.operators.seasonality import compute_seasonal_indexes
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage

_LAGS = range(1, 9)
# Candidate exponential decay factors per lag. Training selects one; the first is the default when there is no data.
_DECAYS = (0.6, 0.3, 0.45, 0.75, 0.9)
# Shrink each index toward 1 with this many pseudo-observations, so a sparse theme cannot distort a forecast.
_SEASON_PRIOR_ROWS = 2
# More than two iterations does not reduce the error on held-out months.
_SEASON_ITERATIONS = 2


@dataclass(frozen=True)
class UnitsModel:
    """A trained forecast model: ``seasons`` has an index per theme and calendar month; ``decay`` smooths the level."""

    seasons: DataFrame
    decay: float

    @classmethod
    def train(cls, sku_history: DataFrame, before: date) -> "UnitsModel":
        """Fit on the months before ``before``, selecting the decay with the lowest total absolute error."""
        training_df = sku_history.filter(F.col("period_start") < before)
        shrunk_index = f"(seasonal_index * observations + {_SEASON_PRIOR_ROWS}) / (observations + {_SEASON_PRIOR_ROWS})"
        indexes = compute_seasonal_indexes(training_df, _SEASON_ITERATIONS)
        seasons = stage(
            indexes.selectExpr(
                "theme",
                "month_of_year",
                f"greatest(round({shrunk_index}, 4), 0.01D) AS season",
            )
        )
        error_exprs = [
            F.expr(f"sum(CAST(abs(units - {_forecast_expr(decay)}) AS DECIMAL(28, 4)))")
            for decay in _DECAYS
        ]
        total_errors = [
            error or 0
            for error in _with_lags(training_df, seasons).agg(*error_exprs).first()
        ]
        return cls(seasons, _DECAYS[total_errors.index(min(total_errors))])

    def predict(self, sku_history: DataFrame, since: date) -> DataFrame:
        """Forecast each row from ``since`` onward using its SKU's earlier rows, with a naive last-value baseline."""
        features = _with_lags(sku_history, self.seasons).filter(
            F.col("period_start") >= since
        )
        unit_cols = named_columns(
            actual_units="units",
            naive_units="units_1",
            predicted_units=_forecast_expr(self.decay),
        )
        return features.select(*ITEM_KEY, "period_start", *unit_cols)


def _with_lags(sku_history: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add the ``season`` index and lagged units and season columns, dropping rows with no previous observation."""
    months = sku_history.selectExpr(
        *ITEM_KEY,
        "period_start",
        "theme",
        "units",
        "month(period_start) AS month_of_year",
    )
    lags = {
        f"{name}_{n}": f"lag({name}, {n}) OVER ({SKU_HISTORY_WINDOW})"
        for name in ("units", "season")
        for n in _LAGS
    }
    seasonal_df = join_lookup(
        months, seasons, ["theme", "month_of_year"], "left"
    ).fillna(1.0, "season")
    return seasonal_df.select("*", *named_columns(**lags)).filter("units_1 IS NOT NULL")


def _forecast_expr(decay: float) -> str:
    def weighted_sum_expr(column: str) -> str:
        return " + ".join(f"{decay**n}D * greatest({column}_{n}, 0)" for n in _LAGS)

    return f"season * ({weighted_sum_expr('units')}) / ({weighted_sum_expr('season')})"
