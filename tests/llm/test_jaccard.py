"""Tests for the Jaccard similarity join and its stages against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from wattledger.llm.components import connected_components
from wattledger.llm.jaccard.index import find_candidate_families, probe_posting_lists
from wattledger.llm.jaccard.join import (
    DEFAULT_SIZES,
    JoinSizes,
    drop_near_duplicates,
    jaccard_groups,
)
from wattledger.llm.jaccard.overlaps import find_links
from wattledger.llm.jaccard.sets import (
    Threshold,
    build_family_members,
    build_shingle_sets,
    build_equivalence_classes,
)
from wattledger.llm.runtime import Workspace
from wattledger.llm.word_blocks import BlockConfig, WordBlocks

TINY_JOIN_SIZES = JoinSizes(
    BlockConfig(min_blocks=7, max_fan_out=3), segment_entries=3, chunk_members=5
)


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            "xyz", k=rng.randrange(2)
        )
    return " ".join(words)


def make_unique_marker(seed: int, copy_id: int) -> str:
    """Return one to eight words that appear in no other text."""
    return " ".join(f"stamp-{seed}-{copy_id}-{i}" for i in range(seed % 8 + 1))


def make_near_duplicate_texts() -> list[str | None]:
    """Build near-duplicate clusters, an edit chain, shared passages, two-word vocabularies and marked copies."""
    rng = random.Random(5)
    clusters = [
        apply_random_edits(generate_text(seed, 90), rng, rng.randrange(9))
        for seed in range(3)
        for _ in range(40)
    ]
    chain = [generate_text(9, 70)]
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    passages = [
        f"{generate_text(10, 80)} {generate_text(seed, seed)}" for seed in range(1, 30)
    ]
    binary = [" ".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(60)]
    marked = [
        f"{generate_text(seed, 30)} {make_unique_marker(seed, copy_id)}"
        for seed in range(20, 36)
        for copy_id in range(3)
    ]
    marked += [generate_text(seed, 30) for seed in range(20, 28)]
    long_text = generate_text(11, 30_000)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *clusters,
        *chain,
        *passages,
        *binary,
        *marked,
        long_text,
        apply_random_edits(long_text, rng, 40),
    ]


def brute_force_groups(rows: list[tuple], width: int, similarity: float) -> list[tuple]:
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }

    shingle_sets = [extract_shingles(text) for _, text in rows]
    neighbors = [[] for _ in rows]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and Fraction(
            overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ) >= Fraction(str(similarity)):
            neighbors[i].append(j)
            neighbors[j].append(i)

    def find_component_id(start):
        visited, frontier = {start}, {start}
        while (
            frontier := {neighbor for node in frontier for neighbor in neighbors[node]}
            - visited
        ):
            visited |= frontier
        return min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )

    return [
        (rows[i][0], len(shingle_sets[i]), find_component_id(i), len(neighbors[i]))
        for i in range(len(rows))
    ]


@pytest.mark.parametrize(
    ("width", "similarity", "count_links", "sizes"),
    [
        (3, 0.9, True, DEFAULT_SIZES),
        (4, 0.6, True, TINY_JOIN_SIZES),
        (5, 0.8, False, TINY_JOIN_SIZES),
    ],
    ids=["strict", "loose", "groups_only"],
)
def test_groups_and_links_match_brute_force(
    width, similarity, count_links, sizes, spark
):
    texts = make_near_duplicate_texts()
    rows = list(
        zip(random.Random(1).sample(range(-50, 1000), len(texts)), texts, strict=True)
    )
    rows += [
        rows[30],
        (None, texts[31]),
        (None, "only under no id"),
        (rows[32][0], "same id, other text"),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "size", "text_key", "block", "component_id"
    )
    grouped = jaccard_groups(docs, width, similarity, count_links, sizes).collect()
    columns = ["doc_id", "n_shingles", "component_id", "n_links"][: 3 + count_links]
    expected = [
        row[: len(columns)] for row in brute_force_groups(rows, width, similarity)
    ]
    assert_same_rows(
        [tuple(row[name] for name in columns) for row in grouped], expected
    )
    assert_extra_columns_preserved(grouped, "size", "text_key", "block")


def test_dedup_keeps_one_document_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        (7, " ".join(words)),
        (3, " ".join(words[:12])),
        (4, " ".join(words[3:])),
        (5, ""),
        (6, None),
    ]
    deduplicated = drop_near_duplicates(
        with_extra_columns(documents(spark, rows), "row", "component_id")
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [3, 4, 5, 6]
    assert_extra_columns_preserved(deduplicated, "row", "component_id")


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_link_row_count_is_linear_in_cluster_size(spark):
    words = generate_text(4, 300).split()
    cluster_size = 3000
    threshold = Threshold.of(0.9)
    # Each copy has a unique word at two positions, and shares that pair of positions with one other copy.
    edits = (
        dict.fromkeys((copy_id % 50 + 5, copy_id // 100 + 99), f"own{copy_id}")
        for copy_id in range(cluster_size)
    )
    near_duplicates = (
        " ".join(edit.get(position, word) for position, word in enumerate(words))
        for edit in edits
    )
    with Workspace(spark) as workspace:
        shingle_sets = workspace.keep(
            build_shingle_sets(
                WordBlocks(
                    documents(spark, enumerate(near_duplicates)), lit(1), workspace
                ),
                3,
                threshold,
            )
        )
        members = workspace.keep(
            build_family_members(
                shingle_sets,
                build_equivalence_classes(shingle_sets, threshold),
                threshold.halfway(),
            )
        )
        links = find_links(
            members,
            find_candidate_families(members, threshold, 4096, workspace),
            threshold,
            True,
            1024,
            workspace,
        )
        row_count, links = links.agg(count("*"), F.sum("links")).first()
        assert members.count() == cluster_size // 2
    assert (
        links == cluster_size // 2 * (cluster_size - 2)
        and row_count < 10 * cluster_size
    )


def test_probe_posting_lists_returns_all_candidate_pairs():
    rng = np.random.default_rng(3)
    list_ids = rng.integers(-3, 3, 400)
    sizes = rng.integers(20, 30, 400)
    max_match_sizes = sizes + rng.integers(-3, 5, 400)
    pairs = [
        tuple(sorted(pair))
        for batch in probe_posting_lists(list_ids, sizes, max_match_sizes)
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(pairs) == [
        (i, j)
        for i, j in combinations(range(400), 2)
        if list_ids[i] == list_ids[j]
        and sizes[i] <= max_match_sizes[j]
        and sizes[j] <= max_match_sizes[i]
    ]


def test_long_path_split_across_tasks_is_one_component(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = spark.createDataFrame(
        [*zip(path, path[1:], strict=False), (51, 50), (60, 60)], "one long, other long"
    )
    with Workspace(spark) as workspace:
        roots = connected_components(edges, workspace, edges_per_task=12)
        assert_same_rows(
            roots, [(50, 50), (51, 50), *((node, 0) for node in range(40))]
        )
