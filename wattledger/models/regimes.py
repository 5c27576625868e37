"""Detect market regimes and their transition dates.

Each day is represented by per-market z-scores of its price, wind share, clean spark spread and
demand. K-means over the days of all markets identifies the recurring regimes. Each market's history
is then segmented into the lowest-cost regime sequence, with a switch penalty and a minimum segment
length so that a few outlier days do not form a segment of their own.
"""

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    stddev_pop,
    try_divide,
)

from wattledger.functions.clock import is_weekend
from wattledger.functions.columns import all_not_null, clamp
from wattledger.models.clustering import fit_kmeans
from wattledger.operators.daily import get_quotes_as_of
from wattledger.operators.enrich import CSS, SBP, with_spreads
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import DAY_KEY, INT, MARKET_KEY, STRING, schema
from wattledger.sources.scratch import materialise

# Pickle this module by value so executors can run the path search without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_REGIME_DAYS = 5

_SIGNALS = {
    "avg_sbp": SBP,
    "avg_wind_pct": "wind_pct",
    "avg_css": CSS,
    "avg_demand_mw": "demand_mw",
}
_PRICE, _WIND = 0, 1
# Minimum absolute z-score for a centroid's signal to count as high or low when labelling a regime.
_LABEL_Z_THRESHOLD = 0.5
_MAX_Z_SCORE = 3.0


def get_regime_name(centroid: np.ndarray) -> str:
    """Return the regime label for a centroid of z-scores."""
    if centroid[_PRICE] >= _LABEL_Z_THRESHOLD:
        return "scarcity"
    if centroid[_PRICE] <= -_LABEL_Z_THRESHOLD:
        return "wind_glut" if centroid[_WIND] >= _LABEL_Z_THRESHOLD else "slack"
    return "balanced"


def find_min_cost_path(
    costs: np.ndarray, switch_penalty: float, min_days: int = 1
) -> np.ndarray:
    """Return one state per row of ``costs``, minimising the total cost plus a penalty per state change.

    Each segment spans at least ``min_days`` rows, or the whole input if it is shorter.
    """
    min_length = min(min_days, len(costs))
    # Dynamic programming tables by prefix length and final state: minimum cost, and whether the last segment has minimum length.
    min_costs = np.full((len(costs) + 1, costs.shape[1]), np.inf)
    is_new_segment = np.zeros(min_costs.shape, bool)
    min_costs[0] = 0.0
    for end in range(min_length, len(min_costs)):
        switch_cost = (
            min_costs[end - min_length].min()
            + switch_penalty
            + costs[end - min_length : end].sum(axis=0)
        )
        stay_cost = min_costs[end - 1] + costs[end - 1] if end > min_length else np.inf
        min_costs[end], is_new_segment[end] = (
            np.minimum(switch_cost, stay_cost),
            switch_cost < stay_cost,
        )
    path, end = np.zeros(len(costs), int), len(costs)
    while end:
        state = min_costs[end].argmin()
        start = np.flatnonzero(is_new_segment[: end + 1, state])[-1] - min_length
        path[start:end], end = state, start
    return path


def compute_daily_z_scores(
    conditions: DataFrame, commodities: DataFrame, params: MarketParams = DEFAULTS
) -> DataFrame:
    """Return each priced market-day's mean signals and their clamped z-scores (``scores``); missing signals score 0.

    Weekdays and weekends are standardised separately so weekly seasonality is not mistaken for regime changes.
    """
    means = [avg(name).alias(name) for name in (SBP, "wind_pct", "demand_mw")]
    daily_means = materialise(
        conditions.groupBy(*DAY_KEY).agg(*means).where(all_not_null(SBP))
    )
    day_type_window = Window.partitionBy(*MARKET_KEY, is_weekend("date"))
    z_scores = [
        try_divide(
            col(name) - avg(name).over(day_type_window),
            stddev_pop(name).over(day_type_window),
        )
        for name in _SIGNALS.values()
    ]
    clamped_scores = array(
        *(
            coalesce(clamp(score, -_MAX_Z_SCORE, _MAX_Z_SCORE), lit(0.0))
            for score in z_scores
        )
    )
    enriched_df = with_spreads(
        daily_means, get_quotes_as_of(daily_means, commodities), params
    )
    return enriched_df.select(
        *DAY_KEY, *_SIGNALS.values(), clamped_scores.alias("scores")
    )


def find_regimes(
    daily_df: DataFrame,
    num_regimes: int = 3,
    switch_penalty: float = 4.0,
    min_days: int = MIN_REGIME_DAYS,
    seed: int = 0,
) -> DataFrame:
    """Return each market's segments, with dates, regime and mean signals, from :func:`compute_daily_z_scores` output.

    A market's segments are consecutive and non-overlapping, and each ``start_date`` after the first marks
    a transition from ``previous_regime``. A segment has at least ``min_days`` priced days, unless it covers
    the market's whole history. The path search loads only one row per day for each market.
    """
    daily_df = materialise(daily_df)
    model = fit_kmeans(daily_df, "scores", num_regimes, seed)
    centroids = np.array(model.clusterCenters() if model else [np.zeros(len(_SIGNALS))])
    labelled_df = daily_df.groupBy(*MARKET_KEY).applyInPandas(
        _make_regime_labeller(centroids, switch_penalty, min_days),
        schema(daily_df.schema, regime=STRING, spell_no=INT),
    )
    segments = labelled_df.groupBy(*MARKET_KEY, "spell_no", "regime").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("days"),
        *(avg(source_col).alias(name) for name, source_col in _SIGNALS.items()),
    )
    previous_regime = lag("regime").over(
        Window.partitionBy(*MARKET_KEY).orderBy("spell_no")
    )
    return segments.select(
        *MARKET_KEY,
        "spell_no",
        "regime",
        previous_regime.alias("previous_regime"),
        "start_date",
        "end_date",
        "days",
        *_SIGNALS,
    )


def _make_regime_labeller(
    centroids: np.ndarray, switch_penalty: float, min_days: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    regime_names = np.array([get_regime_name(centroid) for centroid in centroids])

    def assign_regimes(market_pdf: pd.DataFrame) -> pd.DataFrame:
        market_pdf = market_pdf.sort_values("date")
        squared_distances = np.square(
            np.stack(market_pdf["scores"].tolist())[:, None, :] - centroids
        ).sum(axis=2)
        market_pdf["regime"] = regime_names[
            find_min_cost_path(squared_distances, switch_penalty, min_days)
        ]
        return market_pdf.assign(
            spell_no=(market_pdf["regime"] != market_pdf["regime"].shift()).cumsum()
        )

    return assign_regimes
