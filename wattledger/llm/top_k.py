"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task
searches one shard for one block. Shards are searched in rounds of increasing size. Each round uses a
query's current ``k``-th best score as a lower bound, so the later, larger rounds prune the most.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wattledger.llm.ball_tree import BallTree
from wattledger.llm.runtime import Workspace, materialize_result, ship_library

SHARD_COMPONENTS = 2**20
BLOCK_QUERIES = 4096
LEAF_SIZE = 128

_ROUND_GROWTH_FACTOR = 8
_MATCHES_SCHEMA = "query long, vec_id long, score double"


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is not null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
    block_queries: int = BLOCK_QUERIES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches a vector with the same id,
    ranks start at 1, and ties go to the smaller ``vec_id``. Scores are doubles, so for integer components
    they are exact below 2^53. The last three arguments tune performance and do not affect the result.

    Rows that have a null id or fail :func:`is_finite_vector` are dropped. Short or empty vectors are
    zero-padded. Queries are deduplicated, but each duplicate vector counts as a separate match.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_library(spark)
    with Workspace(spark) as workspace:
        vectors = _filter_valid_vectors(vectors)
        queries = workspace.keep(
            _filter_valid_vectors(queries)
            .distinct()
            .withColumn("query", monotonically_increasing_id())
        )
        num_vectors, dimensions = vectors.agg(
            count("*"), greatest(F.max(size("embedding")), lit(1))
        ).first()
        num_shards = math.ceil(num_vectors * dimensions / shard_components)
        num_blocks = max(1, math.ceil(queries.count() / block_queries))
        sharded_vectors = vectors.withColumn(
            "shard", pmod(xxhash64("vec_id"), lit(max(num_shards, 1))).cast("int")
        )
        query_blocks = queries.withColumn(
            "block", pmod(xxhash64("query"), lit(num_blocks)).cast("int")
        )

        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, k, dimensions, leaf_size)

        top_matches = spark.createDataFrame([], f"{_MATCHES_SCHEMA}, rank int").limit(0)
        for first_shard, last_shard in _plan_search_rounds(num_shards):
            lower_bounds = top_matches.filter(col("rank") == k).select(
                "query", col("score").alias("floor")
            )
            round_queries = query_blocks.join(lower_bounds, "query", "left").withColumn(
                "shard", _explode_range(first_shard, last_shard)
            )
            round_vectors = sharded_vectors.filter(
                col("shard").between(first_shard, last_shard)
            ).withColumn("block", _explode_range(0, num_blocks - 1))
            cogrouped = round_queries.groupBy("shard", "block").cogroup(
                round_vectors.groupBy("shard", "block")
            )
            matches = cogrouped.applyInArrow(search, _MATCHES_SCHEMA).unionByName(
                top_matches.drop("rank")
            )
            rank = row_number().over(
                Window.partitionBy("query").orderBy(desc("score"), "vec_id")
            )
            top_matches = workspace.keep(
                matches.withColumn("rank", rank).filter(col("rank") <= k)
            )
        with_query_ids = top_matches.join(
            queries.select("query", col("vec_id").alias("query_id")), "query"
        )
        return materialize_result(
            with_query_ids.select("query_id", "rank", "vec_id", "score")
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & is_finite_vector(col("embedding"))
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _plan_search_rounds(shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive shard range for each search round."""
    next_shard = 0
    while next_shard < shards:
        first_shard = next_shard
        next_shard = min(shards, max(1, next_shard * _ROUND_GROWTH_FACTOR))
        yield first_shard, next_shard - 1


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, dimensions: int, leaf_size: int
) -> pa.Table:
    if not (len(block) and len(shard)):
        return pa.schema(
            {"query": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    tree = BallTree(
        shard["vec_id"].to_numpy(), _to_matrix(shard, dimensions), leaf_size
    )
    lower_bounds = block["floor"].fill_null(-math.inf).to_numpy()
    top_matches = tree.search(
        block["vec_id"].to_numpy(), _to_matrix(block, dimensions), lower_bounds, k
    )
    is_match = top_matches.scores > -math.inf
    query_keys = np.repeat(block["query"].to_numpy(), is_match.sum(axis=1))
    return pa.table(
        {
            "query": query_keys,
            "vec_id": top_matches.ids[is_match],
            "score": top_matches.scores[is_match],
        }
    )


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]
