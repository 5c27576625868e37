"""Mix data sources to target weights by allocating a token budget hierarchically.

Each level of the tree is a column, such as domain, language or source. A node splits its budget among its
children by weight. A child's shortfall is redistributed to its siblings first, and only the remainder
goes to the parent's siblings. Each leaf then contributes full epochs of its documents, plus a partial
epoch sampled in a seeded order.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftleft,
    shiftright,
    try_element_at,
    when,
    xxhash64,
)

from wattledger.functions.columns import ColumnOrName, as_column
from wattledger.llm.frames import (
    left_join_as_struct,
    broadcast_if_small,
    make_temp_column_name,
)
from wattledger.llm.runtime import Workspace, materialize_result

# The cutoff search takes two passes: across 4,096 ranges of the 64-bit sort key, then within the matching range.
_ORDER_SHIFTS = (52, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree.

    Attributes:
        by: The column or expression that names a document's node at this level. Null is a valid name.
        weights: Relative sibling weights, keyed by node name (``"en"``) or path (``"web/en"``). Paths take precedence.
        default: The weight of unlisted nodes. A weight of 0 excludes a node, even if the budget cannot be met.
    """

    by: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at ``path``."""
        if not self.weights:
            return lit(float(self.default))
        weights = map_from_arrays(
            lit(list(self.weights)), lit(list(map(float, self.weights.values())))
        )
        path_key = array_join(path, "/", "")
        name_key = element_at(path, -1)
        return coalesce(
            try_element_at(weights, path_key),
            try_element_at(weights, name_key),
            lit(self.default),
        )


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan with the token allocation for each leaf.

    Attributes:
        levels: The levels of the mixture tree.
        seed: The seed for the document order in every epoch.
        leaves: One row per leaf, with its ``path``, the tokens ``available`` per epoch, its ``budget``, the
            number of full ``epochs``, and the sort key ``cutoff`` of the partial epoch (null if there is none).
    """

    levels: Sequence[MixtureLevel]
    seed: int
    leaves: DataFrame

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return one row each time a document is sampled, with its zero-based ``epoch`` and its ``epoch_order``.

        Token counts are not required. Documents are not shuffled if the leaves are small enough to broadcast.
        """
        leaf_col = make_temp_column_name()
        plan = broadcast_if_small(self.leaves.select("path", "epochs", "cutoff"))
        epochs = col(leaf_col)["epochs"]
        cutoff = col(leaf_col)["cutoff"]
        num_copies = epochs + when(
            _epoch_sort_key(self.seed, epochs) <= cutoff, 1
        ).otherwise(0)
        sampled = left_join_as_struct(
            docs, plan, {"path": _leaf_path(self.levels)}, leaf_col
        ).filter(num_copies > 0)
        repeated = sampled.withColumn(
            "epoch", explode(sequence(lit(0), num_copies - 1))
        )
        return repeated.withColumn(
            "epoch_order", _epoch_sort_key(self.seed, col("epoch"))
        ).drop(leaf_col)


def plan_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``budget`` tokens from ``docs``, which must have an ``n_tokens`` column.

    ``budget`` defaults to ``share`` of the total tokens. No document is sampled more than ``max_epochs``
    times, so a budget that requires more is not met. Documents are never split, so a leaf may exceed its
    budget by less than one document. Null and negative token counts are treated as 0, and a leaf with no
    tokens contributes nothing. Rows in a leaf that share a ``doc_id`` all count and are sampled together.
    Empty input produces an empty mixture.
    """
    if max_epochs < 1 or share < 0 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be at least 1, and the budget must not be negative"
        )
    with Workspace(docs.sparkSession) as workspace:
        token_count = greatest(col("n_tokens").cast("long"), lit(0))
        doc_sizes = workspace.keep(
            docs.select(
                "doc_id", _leaf_path(levels).alias("path"), token_count.alias("tokens")
            )
        )
        leaves = workspace.keep(
            doc_sizes.groupBy("path").agg(F.sum("tokens").alias("available"))
        )
        if budget is None:
            budget = round(share * (leaves.agg(F.sum("available")).first()[0] or 0))
        budgets = leaves.join(
            _allocate_budgets(leaves, levels, budget, max_epochs), "path", "left"
        ).fillna(0, ["budget"])
        epochs = expr("budget div greatest(available, 1)").cast("int")
        budgets = workspace.keep(budgets.withColumn("epochs", epochs))
        return MixturePlan(
            levels,
            seed,
            materialize_result(
                budgets.join(
                    _find_cutoffs(doc_sizes, budgets, seed, workspace), "path", "left"
                )
            ),
        )


def _leaf_path(levels: Sequence[MixtureLevel]) -> Column:
    return array(*(as_column(level.by).cast("string") for level in levels))


def _epoch_sort_key(seed: int, epoch: Column) -> Column:
    return xxhash64(lit(seed), epoch, "doc_id")


def _allocate_budgets(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget top-down, capping each node at the total capacity of its leaves."""
    for depth, level in enumerate(levels, start=1):
        leaves = leaves.filter(level.weight(F.slice("path", 1, depth)) > 0)
    allocations = None
    for depth, level in enumerate(levels, start=1):
        capacity = (F.sum("available") * max_epochs).alias("supply")
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(capacity)
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": level.weight(col("path")),
            }
        )
        if allocations is None:
            allocations = _allocate_among_siblings(
                nodes.withColumn("purse", lit(budget))
            )
        else:
            allocations = _allocate_among_siblings(
                nodes.join(allocations.toDF("parent", "purse"), "parent")
            )
    return allocations


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: siblings get equal tokens per unit of weight, each capped at its capacity."""
    sibling_window = Window.partitionBy("parent")
    ascending_window = sibling_window.orderBy(col("supply") / col("weight"), "path")
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    descending_window = sibling_window.orderBy(
        (col("supply") / col("weight")).desc(), desc("path")
    )

    remaining_budget = col("purse") - coalesce(
        F.sum("supply").over(preceding_window), lit(0)
    )
    rates = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(descending_window)
    )
    exact_budgets = rates.withColumn(
        "exact",
        least(col("supply"), F.max("rate").over(sibling_window) * col("weight")),
    )
    # Round the running total so that the siblings' integer budgets still sum to their parent's budget.
    preceding_total = coalesce(F.sum("exact").over(preceding_window), lit(0.0))
    rounded_budget = (
        F.round(preceding_total + col("exact")) - F.round(preceding_total)
    ).cast("long")
    return exact_budgets.select(
        "path", least(rounded_budget, col("supply")).alias("budget")
    )


def _find_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    """Find the sort key at which each leaf's partial epoch reaches its budget, without sorting the whole leaf."""
    remaining_tokens = (col("budget") - col("epochs") * col("available")).alias(
        "needed"
    )
    bounds = lit(-(2**63)).alias("low"), lit(2**63 - 1).alias("high")
    search_ranges = budgets.select("path", "epochs", remaining_tokens, *bounds).filter(
        col("needed") > 0
    )
    sort_key = _epoch_sort_key(seed, col("epochs"))
    for shift in _ORDER_SHIFTS:
        docs_in_range = doc_sizes.join(
            broadcast_if_small(search_ranges), "path"
        ).filter(sort_key.between(col("low"), col("high")))
        bucket_start = shiftleft(shiftright(sort_key, shift), shift).alias("low")
        buckets = docs_in_range.groupBy("path", "epochs", "needed", bucket_start).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("low")
        ) - col("tokens")
        buckets = buckets.withColumns(
            {
                "needed": col("needed") - preceding_tokens,
                "high": col("low") + (2**shift - 1),
            }
        )
        search_ranges = workspace.keep(
            buckets.filter(col("needed").between(1, col("tokens"))).drop("tokens")
        )
    return search_ranges.select("path", col("high").alias("cutoff"))
