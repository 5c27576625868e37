"""Tests for benchmark decontamination. All questions are synthetic."""

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from wattledger.llm.decontamination import drop_contaminated, flag_contaminated

QUESTION_TEMPLATE = "{} walks {} {} to meet {} and then {} runs {} {} more. How far ahead of {} is {} in the end?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 5, "miles", "Bob", "Alice"
)
SHORT_QUESTION = "What is the boiling point of pure water?"
BENCHMARK_ITEMS = [
    (7, BENCHMARK_QUESTION),
    (8, BENCHMARK_QUESTION),
    (9, SHORT_QUESTION),
    (10, "too short to seek"),
    (11, None),
    (12, " ".join(map(str, range(30)))),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_extra_columns(
        spark.createDataFrame(items, "item_id long, text string"), "hash", "doc_id"
    )


def test_flags_only_verbatim_and_consistent_template_matches(spark):
    cases = {
        f"{generate_text(1, 50)} {BENCHMARK_QUESTION} {generate_text(2, 50)}": (
            True,
            7,
            True,
        ),
        f"{generate_text(3, 60_000)} {BENCHMARK_QUESTION}": (True, 7, True),
        BENCHMARK_QUESTION.upper().replace(" ", " —\n"): (True, 7, True),
        " ".join(BENCHMARK_QUESTION.split()[4:17]): (True, 7, True),
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "km", "Omar", "Zoë", "twelve", "km", "Omar", "Zoë"
        ): (True, 7, False),
        QUESTION_TEMPLATE.format(
            "Zoë", "4km", "", "Omar", "Zoë", "4km", "", "Omar", "Zoë"
        ): (True, 7, False),
        QUESTION_TEMPLATE.format(
            "Zoë", 4, "km", "Omar", "Ivy", 9, "hours", "Lena", "Raj"
        ): (False, 7, False),
        QUESTION_TEMPLATE.format(
            "someone",
            "many",
            "steps",
            "friends",
            "someone",
            "few",
            "steps",
            "them",
            "he",
        ): None,
        f"Tell me: {SHORT_QUESTION.lower()} Thanks.": (True, 9, True),
        " ".join(BENCHMARK_QUESTION.split()[:12]): None,
        " ".join(BENCHMARK_QUESTION.split()[12:]): None,
        "this is too short to seek": None,
        " ".join(map(str, range(100, 130))): None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    rows = [*enumerate(cases), *enumerate(cases), *((None, text) for text in cases)]
    docs = with_extra_columns(documents(spark, rows), "hash", "text_key", "item_id")
    flagged = flag_contaminated(docs, benchmark(spark)).collect()

    assert len(flagged) == len(rows)
    for row in flagged:
        actual = (row.contaminated, row.item_id, row.verbatim_windows > 0)
        assert actual == (cases[row.text] or (False, None, False)), row.text
    assert_extra_columns_preserved(flagged, "hash", "text_key")


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_extra_columns(
        documents(spark, [(1, BENCHMARK_QUESTION), (2, "clean"), (3, None)]),
        "contaminated",
        "row",
    )
    assert (
        sorted(drop_contaminated(docs, benchmark(spark)).collect())
        == docs.collect()[1:]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(documents(spark, []), benchmark(spark)).collect() == []


def test_template_matches_multiword_values_and_changed_pronouns(spark):
    # Every 13-word window of this question contains a template slot.
    format_question = (
        "{0} keeps {3} hens in {5} yard and {1} brings {6} another {4} hens, so {2} asks {5} aunt how many"
        " more than {3} hens {7} now has to feed."
    ).format
    item = format_question("Tom", "Ben", "Tom", 7, 3, "his", "him", "he")
    texts = [
        format_question("Ada", "Ben", "Ada", 8, 2, "her", "her", "she"),
        format_question(
            "Mary Ann Lee",
            "Dr. Sam Lee",
            "Mary Ann Lee",
            "forty-two",
            "forty five",
            "her",
            "her",
            "she",
        ),
        "Exercise: "
        + format_question(
            "Omar Khan", "Li", "Omar", "two hundred", 5, "his", "him", "he"
        ),
        format_question(
            "Mary Lee", "Sam Hill", "Joe Black", 42, 5, "her", "her", "she"
        ).replace("than 42", "than ninety-one"),
        "Tom",
        "Ben Lee 7 3",
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    rows = (
        flag_contaminated(docs, benchmark(spark, [(1, item)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contaminated for row in rows] == [True, True, True, False, False, False]
    assert [row.slot_consistency for row in rows[:3]] == [1.0] * 3
    assert [row.template_windows for row in rows] == [len(item.split()) - 12] * 4 + [
        0,
        0,
    ]
    assert not any(row.verbatim_windows for row in rows)
