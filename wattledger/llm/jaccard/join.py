"""Group and deduplicate near-duplicate documents by Jaccard similarity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wattledger.llm.components import EDGES_PER_TASK, connected_components
from wattledger.llm.frames import left_join_as_struct, make_temp_column_name, text_key
from wattledger.llm.jaccard.index import find_candidate_families
from wattledger.llm.jaccard.overlaps import find_links
from wattledger.llm.jaccard.sets import (
    EQUIVALENCE_KEY,
    Threshold,
    build_family_members,
    build_shingle_sets,
    build_equivalence_classes,
)
from wattledger.llm.runtime import Workspace, materialize_result
from wattledger.llm.word_blocks import DEFAULT_BLOCK_CONFIG, BlockConfig, WordBlocks
from wattledger.operators.joins import lookup


@dataclass(frozen=True)
class JoinSizes:
    """Per-task size limits for each stage of the join. These do not affect the result.

    Attributes:
        blocking: How text is split into blocks for shingle counting.
        segment_entries: The posting list length above which a list is probed in segments.
        chunk_members: The number of family members compared per chunk.
        edges_per_task: The number of edges contracted per task.
    """

    blocking: BlockConfig = DEFAULT_BLOCK_CONFIG
    segment_entries: int = 4096
    chunk_members: int = 1024
    edges_per_task: int = EDGES_PER_TASK


DEFAULT_SIZES = JoinSizes()


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    sizes: JoinSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Link each pair of documents whose ``width``-word shingle sets meet the Jaccard ``similarity`` threshold.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    forms a single shingle. Null, empty and blank texts have no shingles and are never linked, even to
    each other. Each row counts as a document, so duplicate rows are linked to each other.

    Added columns:
        n_shingles: The number of distinct shingles.
        component_id: The minimum ``doc_id`` in the row's connected component, including its own. Null only
            if every ``doc_id`` in the component is null.
        n_links: The number of documents linked to this one, if ``count_links`` is set. Counting compares
            every pair of near duplicates not already known to be linked; grouping alone is far cheaper.
    """
    if width < 1:
        raise ValueError("a shingle must have at least one word")
    threshold = Threshold.of(similarity)
    with Workspace(docs.sparkSession) as workspace:
        with Workspace(docs.sparkSession) as shingle_workspace:
            sets = workspace.keep(
                build_shingle_sets(
                    WordBlocks(docs, lit(1), shingle_workspace, sizes.blocking),
                    width,
                    threshold,
                )
            )
        equiv_classes = workspace.keep(build_equivalence_classes(sets, threshold))
        members = workspace.keep(
            build_family_members(
                sets, equiv_classes, threshold.halfway() if count_links else threshold
            )
        )
        candidates = find_candidate_families(
            members, threshold, sizes.segment_entries, workspace
        )
        links = workspace.keep(
            find_links(
                members,
                candidates,
                threshold,
                count_links,
                sizes.chunk_members,
                workspace,
            )
        )
        roots = connected_components(
            links.select("set_id", "joined"), workspace, sizes.edges_per_task
        )
        text_results = materialize_result(
            _expand_to_texts(sets, equiv_classes, links, roots, count_links)
        )

    result_col = make_temp_column_name()
    result = col(result_col)
    columns = {name: result[name] for name in text_results.columns[1:]}
    columns["component_id"] = when(
        result["n_shingles"] > 0, result["component_id"]
    ).otherwise(col("doc_id"))
    return (
        left_join_as_struct(docs, text_results, {"text_key": text_key()}, result_col)
        .withColumns(columns)
        .drop(result_col)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the rows with the minimum ``doc_id`` in each :func:`jaccard_groups` group, preserving the input columns."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    grouped = jaccard_groups(packed, width, similarity, count_links=False)
    return grouped.filter(col("doc_id").eqNullSafe(col("component_id"))).select("row.*")


def _expand_to_texts(
    sets: DataFrame,
    equiv_classes: DataFrame,
    links: DataFrame,
    roots: DataFrame,
    count_links: bool,
) -> DataFrame:
    """Join the results for each equivalence class back to all of its texts."""
    class_results = equiv_classes.join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    columns = ["text_key", col("size").alias("n_shingles"), "component_id"]
    if count_links:
        class_results = class_results.join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        matches_in_class = (
            when(col("mutual"), col("twin_copies"))
            .when(col("size") > 0, col("copies"))
            .otherwise(1)
        )
        columns.append(
            (matches_in_class - 1 + coalesce("links", lit(0))).alias("n_links")
        )
    texts = lookup(
        sets,
        class_results.withColumnsRenamed(
            {"set_id": "twin_id", "copies": "twin_copies"}
        ),
        EQUIVALENCE_KEY,
    )
    texts = texts.withColumn(
        "root", coalesce("root", when(col("mutual"), col("twin_id")), "set_id")
    )
    return lookup(
        texts,
        texts.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    ).select(*columns)
