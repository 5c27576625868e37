"""Fill gaps in a half-hourly series by linear interpolation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lead, struct, when

from wattledger.operators.ranges import expand_range
from wattledger.operators.runs import BLOCK_SLOTS


def interpolate(
    points: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Linearly interpolate each group to one row per ``slot``, from its first point to its last.

    Generated rows have ``interpolated`` set to true. Each point is expanded up to the next point in
    its time block or, if there is none, the first point of the next non-empty block.
    """
    point = struct("slot", col(value_col).alias("value"))
    block_points = points.select(
        *group_cols,
        floor(col("slot") / BLOCK_SLOTS).alias("block"),
        point.alias("here")
    )
    block_starts = block_points.groupBy(*group_cols, "block").agg(
        F.min("here").alias("head")
    )
    next_block_starts = block_starts.withColumn(
        "head", lead("head").over(Window.partitionBy(*group_cols).orderBy("block"))
    )
    next_in_block = lead("here").over(
        Window.partitionBy(*group_cols, "block").orderBy("here.slot")
    )
    pairs = block_points.join(
        next_block_starts, [*group_cols, "block"], "left"
    ).withColumn("next", coalesce(next_in_block, "head"))

    left, right = col("here"), col("next")
    expanded = expand_range(
        pairs,
        left["slot"],
        coalesce(right["slot"] - 1, left["slot"]),
        "slot",
        spread=True,
    )
    offset = col("slot") - left["slot"]
    delta = (right["value"] - left["value"]) * offset / (right["slot"] - left["slot"])
    interpolated_value = when(offset > 0, left["value"] + delta).otherwise(
        left["value"]
    )
    return expanded.select(
        *group_cols,
        "slot",
        interpolated_value.alias(value_col),
        (offset > 0).alias("interpolated")
    )
