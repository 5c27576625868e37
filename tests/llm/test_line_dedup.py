"""Tests for line-level deduplication against hand-computed results."""

from tests.compare import assert_same_rows, get_final_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
)
from wattledger.llm.line_dedup import drop_common_lines

BOILERPLATE_LINE = "All rights reserved!"
SHORT_LINE = "é" * 19
ACCENTED_LINE = "École des beaux arts de"
TWO_DOC_LINE = "Only two documents have this line"


def test_keeps_common_lines_only_in_last_document(spark):
    long_text = "\n".join(f"{BOILERPLATE_LINE}\nline {i}" for i in range(20_000))
    cases = [
        (
            1,
            f"a\n \t{BOILERPLATE_LINE.upper()}\r\n\nb\n{BOILERPLATE_LINE}",
            "a\n\nb",
            5,
            2,
        ),
        (2, BOILERPLATE_LINE, "", 1, 1),
        (2, BOILERPLATE_LINE, "", 1, 1),
        (2, f"other text\n{BOILERPLATE_LINE}\n", "other text\n", 3, 1),
        (None, f"{BOILERPLATE_LINE}\nno id", "no id", 2, 1),
        (3, long_text, "\n".join(f"line {i}" for i in range(20_000)), 40_000, 20_000),
        (4, None, "", 1, 0),
        *(
            (doc_id, text, text, text.count("\n") + 1, 0)
            for doc_id, text in [
                (5, ""),
                (6, f"{SHORT_LINE} \n{ACCENTED_LINE}\n{TWO_DOC_LINE}\n{TWO_DOC_LINE}"),
                (6, TWO_DOC_LINE),
                (
                    7,
                    f"{SHORT_LINE} \n{ACCENTED_LINE}\n{TWO_DOC_LINE}\n {BOILERPLATE_LINE}",
                ),
                (8, f"{SHORT_LINE} \n{ACCENTED_LINE.lower()}"),
                (9, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
            ]
        ),
    ]
    docs = with_extra_columns(
        documents(spark, (case[:2] for case in cases)),
        "line",
        "positions",
        "version",
        "n_lines",
    )
    cleaned = drop_common_lines(docs)
    rows = cleaned.collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows]
    assert_same_rows(actual, [(doc_id, *expected) for doc_id, _, *expected in cases])
    assert_extra_columns_preserved(rows, "line", "positions", "version")
    assert "Python" not in get_final_plan(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
