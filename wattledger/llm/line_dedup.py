"""Deduplicate boilerplate lines across documents, such as navigation, licence and cookie notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from wattledger.llm.frames import (
    left_join_as_struct,
    digest,
    make_temp_column_name,
    text_or_empty,
)
from wattledger.llm.runtime import Workspace, materialize_result
from wattledger.llm.words import WHITE_SPACE
from wattledger.operators.joins import lookup


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing
    A-Z. A line of at least ``min_length`` characters that occurs in at least ``min_documents`` documents
    is kept only in the document with the largest ``doc_id``. All other lines are unchanged.

    A null or empty text counts as one empty line. It is returned as an empty string, as is a text whose
    lines are all removed. Rows that share a ``doc_id`` count as one document, but each is returned with
    its own lines. A null ``doc_id`` sorts lowest.
    """
    row_key = {"doc_id": col("doc_id"), "version": xxhash64(text_or_empty())}
    with Workspace(docs.sparkSession) as workspace:
        occurrences = workspace.keep(
            _extract_candidate_lines(docs, row_key, min_length)
        )
        line_docs = occurrences.select("line", "doc_id").distinct()
        line_stats = line_docs.groupBy("line").agg(
            count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        common_lines = lookup(
            occurrences,
            line_stats.filter(col("documents") >= min_documents),
            ["line"],
            "inner",
        )
        duplicates = common_lines.filter(~col("doc_id").eqNullSafe(col("keeper")))
        removals = materialize_result(
            duplicates.groupBy(*row_key).agg(collect_set("position").alias("positions"))
        )

    removals_col = make_temp_column_name()
    lines_col = make_temp_column_name()
    positions = col(removals_col)["positions"]
    # Avoid a broadcast join: the positions grow with the corpus and compress so well that Spark underestimates them.
    joined = left_join_as_struct(
        docs, removals.hint("shuffle_hash"), row_key, removals_col
    ).withColumn(lines_col, _lines())
    return joined.withColumns(
        {
            "text": when(positions.isNull(), text_or_empty()).otherwise(
                _remove_lines(col(lines_col), positions)
            ),
            "n_lines": size(lines_col).cast("long"),
            "n_dropped": coalesce(array_size(positions), lit(0)).cast("long"),
        }
    ).drop(removals_col, lines_col)


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _extract_candidate_lines(
    docs: DataFrame, row_key: dict[str, Column], min_length: int
) -> DataFrame:
    """Return the position and digest of every line that is long enough to be dropped."""
    split_docs = docs.select(
        *(key.alias(name) for name, key in row_key.items()), _lines().alias("lines")
    )
    lines = split_docs.select(*row_key, posexplode("lines").alias("position", "line"))
    trimmed = btrim("line", lit(WHITE_SPACE.decode()))
    lowercased = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return lines.filter(length(trimmed) >= min_length).withColumn(
        "line", digest(lowercased)
    )


def _remove_lines(lines: Column, positions: Column) -> Column:
    remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
    return array_join(
        transform(remaining_positions, lambda position: lines[position]), "\n"
    )
