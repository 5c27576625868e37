"""Exact k-nearest-neighbour search over a market's earlier days.

A day's *level* is the projection of its price curve onto the constant unit vector. The distance between two
curves is bounded below by the distance between their levels, and between their per-segment levels. Each
market's days are sorted by level and bucketed into cells of bounded size. The first pass searches each day's
own cell to find a search radius. The second searches other cells, pruning those whose level range or bounding
box of segment levels is outside that radius. Pairwise distances exist only in bounded arrays within a task,
and each pass emits at most ``k`` matches per day and cell.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    date_from_unix_date,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.operators.ranking import top_n_per_group
from wattledger.schemas import DAY_KEY, MARKET_KEY
from wattledger.sources.scratch import materialise

CELL_DAYS = 128

_CURVE_SEGMENTS = 6
_CELL_KEY = (*MARKET_KEY, "cell")
_CELL_DAY_COLUMNS = (*_CELL_KEY, "day", "level", "curve")
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "market_id": pa.int64(),
        "cell": pa.int64(),
        "day": pa.int32(),
        "level": pa.float64(),
        "curve": pa.list_(pa.float64()),
        "match_days": pa.list_(pa.int32()),
        "distances": pa.list_(pa.float64()),
    }
)
# Pads each radius by more than the floating-point error in levels and distances, so ties are never pruned.
_DISTANCE_TOLERANCE = 1e-9


def find_nearest_earlier_days(
    curves: DataFrame, k: int, cell_size: int = CELL_DAYS
) -> DataFrame:
    """Find the ``k`` nearest earlier days in the same market for each market-day with a ``curve``.

    Returns a 1-based ``match_no``, ``match_date`` and the Euclidean ``distance``. Ties go to the later day.
    """
    days = curves.select(
        *MARKET_KEY,
        unix_date("date").alias("day"),
        _curve_level(col("curve")).alias("level"),
        "curve",
    )
    row_index = (
        row_number().over(Window.partitionBy(*MARKET_KEY).orderBy("level", "day")) - 1
    )
    bucketed = days.withColumn("cell", floor(row_index / cell_size))

    search = _make_cell_search(k, cell_size)
    result_schema = from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    same_cell_matches = materialise(
        bucketed.select(*_CELL_DAY_COLUMNS)
        .groupBy(*_CELL_KEY)
        .applyInArrow(lambda cell: search(cell, cell), result_schema)
    )
    queries, candidates = (
        df.select(*_CELL_DAY_COLUMNS).toDF(*_CELL_DAY_COLUMNS)
        for df in (_expand_to_candidate_cells(same_cell_matches, k), same_cell_matches)
    )
    cross_cell_matches = (
        queries.groupBy(*_CELL_KEY)
        .cogroup(candidates.groupBy(*_CELL_KEY))
        .applyInArrow(search, result_schema)
    )

    exploded = same_cell_matches.unionByName(cross_cell_matches).select(
        *MARKET_KEY, "day", inline(arrays_zip("match_days", "distances"))
    )
    matches = exploded.select(
        *MARKET_KEY,
        date_from_unix_date("day").alias("date"),
        date_from_unix_date("match_days").alias("match_date"),
        col("distances").alias("distance"),
    )
    nearest = top_n_per_group(matches, DAY_KEY, ["distance", desc("match_date")], k)
    return nearest.select(
        *DAY_KEY, col("row_no").alias("match_no"), "match_date", "distance"
    )


def _curve_level(prices: Column) -> Column:
    total = aggregate(prices, lit(0.0), lambda acc, price: acc + price)
    return total / sqrt(greatest(size(prices), lit(1)))


def _expand_to_candidate_cells(same_cell_matches: DataFrame, k: int) -> DataFrame:
    """Replicate each day for every other cell that could contain a closer match, setting ``cell`` to that cell."""
    segment_length = ceil(size("curve") / _CURVE_SEGMENTS).cast("int")
    segment_levels = {
        f"part_{segment}": _curve_level(
            F.slice("curve", segment_length * segment + 1, segment_length)
        )
        for segment in range(_CURVE_SEGMENTS)
    }
    radius = coalesce(get("distances", k - 1), lit(float("inf")))
    days = same_cell_matches.withColumns(
        {
            **segment_levels,
            "radius": radius + _DISTANCE_TOLERANCE * (radius + F.abs("level") + 1),
        }
    )
    bounds = [
        struct(F.min(segment).alias("low"), F.max(segment).alias("high")).alias(
            f"{segment}_box"
        )
        for segment in segment_levels
    ]
    cells = days.groupBy(*MARKET_KEY, col("cell").alias("other")).agg(
        F.min("day").alias("earliest"), *bounds
    )

    gaps = [
        col(segment)
        - least(greatest(segment, f"{segment}_box.low"), f"{segment}_box.high")
        for segment in segment_levels
    ]
    is_candidate = (
        (col("other") != col("cell"))
        & (col("earliest") < col("day"))
        & (sqrt(sum(gap * gap for gap in gaps)) <= col("radius"))
    )
    return (
        _find_cells_in_radius(days)
        .join(cells, [*MARKET_KEY, "other"])
        .where(is_candidate)
        .withColumn("cell", col("other"))
    )


def _find_cells_in_radius(days: DataFrame) -> DataFrame:
    """Return one row per day and cell within its search radius, with the cell ID in ``other``.

    The cell range is found by sorting ``level - radius`` and ``level + radius`` together with the days' levels.
    """
    level, radius = col("level"), col("radius")
    level_and_bounds = posexplode(array(level, level - radius, level + radius)).alias(
        "mark", "height"
    )
    sweep_points = days.select(
        *MARKET_KEY, "day", struct("*").alias("row"), level_and_bounds
    )
    sweep_points = sweep_points.withColumn("row", when(col("mark") == 0, col("row")))
    cell_at_point = coalesce(
        F.max("row.cell").over(Window.partitionBy(*MARKET_KEY).orderBy("height")),
        lit(0),
    )
    points_by_day = sweep_points.withColumn("reached", cell_at_point).groupBy(
        *MARKET_KEY, "day"
    )
    cell_ranges = points_by_day.agg(
        first("row", True).alias("row"),
        sequence(F.min("reached"), F.max("reached")).alias("others"),
    )
    return cell_ranges.select("row.*", explode("others").alias("other"))


def _make_cell_search(
    k: int, batch_size: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        # Sort latest first so the stable argsort below breaks ties in favour of the later day.
        candidates = candidates.sort_by([("day", "descending")])
        query_days = queries["day"].to_numpy()
        candidate_days = candidates["day"].to_numpy()
        query_prices, candidate_prices = (
            table["curve"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .T
            for table in (queries, candidates)
        )
        match_days, distances = [], []
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            period_prices = zip(query_prices[:, batch], candidate_prices, strict=True)
            squared_distances = sum(
                np.square(query[:, None] - candidate)
                for query, candidate in period_prices
            )
            distance_matrix = np.where(
                candidate_days < query_days[batch, None],
                np.sqrt(squared_distances),
                np.inf,
            )
            nearest_indices = np.argsort(distance_matrix, axis=1, kind="stable")[:, :k]
            match_days.append(candidate_days[nearest_indices])
            distances.append(
                np.take_along_axis(distance_matrix, nearest_indices, axis=1)
            )
        match_mask = np.isfinite(np.concatenate(distances))
        offsets = np.append(0, np.cumsum(match_mask.sum(axis=1)))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, np.concatenate(batches)[match_mask])
            for batches in (match_days, distances)
        )
        return pa.table([*queries.columns, *list_arrays], schema=_SEARCH_RESULT_SCHEMA)

    return search
