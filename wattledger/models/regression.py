"""Per-market least squares regression of price on wind share, demand and gas cost.

A single aggregation computes each market's means and covariances, regardless of partitioning. The
three normal equations are then solved in closed form on the aggregated row.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    sqrt,
    try_divide,
    when,
)

from wattledger.operators.enrich import SBP, compute_daily_costs
from wattledger.operators.generation import wind_share
from wattledger.operators.periods import get_latest_demand, get_priced_periods
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import DAY_KEY, MARKET_KEY, PERIOD

MIN_PERIODS = 100

_TERMS = ("wind", "demand", "gas")
# Terms are collinear up to floating-point error if their correlation matrix determinant is below this.
_SINGULARITY_TOLERANCE = 1e-12


def get_wind_price_points(prices: DataFrame, readings: DataFrame) -> DataFrame:
    """Join priced periods to their wind share, keeping only physically meaningful shares (0 to 100)."""
    shares = wind_share(readings).filter(col("wind_pct").between(0, 100))
    return get_priced_periods(prices).join(
        shares.select(*PERIOD, "wind_pct"), list(PERIOD)
    )


def fit_price_regression(
    prices: DataFrame,
    readings: DataFrame,
    demand: DataFrame,
    commodities: DataFrame,
    min_periods: int = MIN_PERIODS,
    params: MarketParams = DEFAULTS,
) -> DataFrame:
    """Regress each market's price on wind share (percentage points), demand (GW) and gas cost (GBP/MWh).

    The coefficients and ``rmse`` are null if there is no unique solution, e.g. when a term is constant.
    """
    points = (
        get_wind_price_points(prices, readings)
        .join(get_latest_demand(demand), list(PERIOD))
        .join(compute_daily_costs(commodities, params), list(DAY_KEY))
        .select(
            *MARKET_KEY,
            col("wind_pct").alias("wind"),
            (col("demand_mw") / 1000).alias("demand"),
            col("gas_gbp_mwh").alias("gas"),
            col(SBP).alias("price"),
        )
    )
    variables = (*_TERMS, "price")
    moments = points.groupBy(*MARKET_KEY).agg(
        count("*").alias("periods"),
        least(*(F.min(term) < F.max(term) for term in _TERMS)).alias("all_vary"),
        *(avg(name).alias(name) for name in variables),
        *(
            covar_pop(*pair).alias(_covariance_column_name(*pair))
            for pair in combinations_with_replacement(variables, 2)
        ),
    )

    def determinant(replaced_term: str | None = None) -> Column:
        columns = ["price" if term == replaced_term else term for term in _TERMS]
        return _determinant(
            [
                [col(_covariance_column_name(row, column)) for column in columns]
                for row in _TERMS
            ]
        )

    wind_var, demand_var, gas_var = (
        col(_covariance_column_name(term, term)) for term in _TERMS
    )
    is_full_rank = col("all_vary") & (
        determinant() > _SINGULARITY_TOLERANCE * wind_var * demand_var * gas_var
    )
    fitted = moments.filter(col("periods") >= min_periods).withColumns(
        {
            f"{term}_coef": when(
                is_full_rank, try_divide(determinant(term), determinant())
            )
            for term in _TERMS
        }
    )
    intercept = col("price") - sum(col(f"{term}_coef") * col(term) for term in _TERMS)
    explained_var = sum(
        col(f"{term}_coef") * col(_covariance_column_name(term, "price"))
        for term in _TERMS
    )
    rmse = sqrt(F.abs(col(_covariance_column_name("price", "price")) - explained_var))
    return fitted.select(
        *MARKET_KEY,
        "periods",
        intercept.alias("intercept"),
        *(f"{term}_coef" for term in _TERMS),
        rmse.alias("rmse"),
    )


def _covariance_column_name(left: str, right: str) -> str:
    return "_".join(("cov", *sorted((left, right))))


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
