"""Tests for warehouse tables, scratch directories and feed readers."""

import math
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest

from tests.compare import assert_same_rows, list_partition_files
from tests.reads import rows_read
from tests.rows import april, price, stored
from tests.stops import stopped_while_installing
from wattledger.errors import TableExistsError
from wattledger.schemas import DATE, DAY_KEY, DOUBLE, LONG, MARKET_KEY, schema
from wattledger.sources.scratch import Scratch, get_scratch_dir
from wattledger.sources.tables import Partition, Table, TableSpec

SPEC = TableSpec(
    "levels", schema(market_id=LONG, date=DATE, level=DOUBLE), "date", order=DAY_KEY
)
ROWS = [
    (1, april(-40), 1.0),
    (1, april(0), 2.0),
    (2, april(0), 3.0),
    (1, april(1), 4.0),
    (2, april(2), 5.0),
]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, SPEC.schema)


@pytest.fixture
def table(warehouse, frame):
    table = warehouse.table(SPEC)
    assert table.write(frame(ROWS), "fail") == len(ROWS)
    return table


def test_write_modes(table, frame):
    with pytest.raises(TableExistsError):
        table.write(frame(ROWS[:1]), "fail")
    with pytest.raises(ValueError, match="write mode"):
        table.write(frame(ROWS[:1]), "overwrite")
    assert table.write(frame(ROWS[:1]), "append") == 1
    assert_same_rows(table.read(), ROWS + ROWS[:1])
    assert table.write(frame(ROWS[-1:])) == 1
    assert_same_rows(table.read(), ROWS[-1:])


def test_replace_overwrites_entire_table_despite_dynamic_partition_overwrite(
    table, frame, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.write(frame(ROWS[-1:]))
    assert_same_rows(table.read(), ROWS[-1:])


def test_missing_and_empty_tables_preserve_schema(warehouse, frame):
    table = warehouse.table(SPEC)
    assert table.read().dtypes == frame([]).dtypes and table.read().isEmpty()
    assert table.write(frame([])) == 0
    assert table.read().dtypes == frame([]).dtypes and table.read().isEmpty()


def test_date_range_read_prunes_partitions(table):
    for file in Path(table.location.path, "month=2026-02-01").glob("*.parquet"):
        file.write_text("made-up damage, which fails any read of this file")
    assert_same_rows(table.read(april(0), april(1)), ROWS[1:4])


def test_replacing_days_does_not_rewrite_other_partitions(table, frame):
    before = list_partition_files(table)
    new_rows = [(1, april(1), 9.0), (1, april(40), 8.0)]
    for _ in range(2):
        table.replace_matching(frame(new_rows), DAY_KEY)
        assert_same_rows(table.read(), [*ROWS[:3], ROWS[4], *new_rows])
    assert {
        month
        for month, files in list_partition_files(table).items()
        if files == before.get(month)
    } == {
        "month=2026-02-01",
        "month=2026-03-01",
    }


def test_replacing_market_deletes_its_old_rows_from_all_partitions(table, frame):
    table.replace_matching(frame([(1, april(3), 9.0)]), MARKET_KEY)
    assert_same_rows(table.read(), [ROWS[2], ROWS[4], (1, april(3), 9.0)])


def test_partitions_receiving_new_rows_are_scanned_only_once(spark, table, frame):
    table.write(frame([(1, april(5), float(level)) for level in range(1000)]), "append")
    with rows_read(spark) as read_counts:
        table.replace_matching(frame([(1, april(3), 9.0)]), MARKET_KEY)
    assert 1000 < sum(read_counts) < 2000
    assert_same_rows(table.read(), [ROWS[2], ROWS[4], (1, april(3), 9.0)])


def test_duplicate_and_null_scope_keys_do_not_delete_extra_rows(table, frame):
    table.write(frame([(None, april(-40), 6.0)]), "append")
    table.replace_matching(
        frame([]),
        MARKET_KEY,
        frame([(1, None, None), (1, None, None), (None, None, None)]),
    )
    assert_same_rows(table.read(), [ROWS[2], ROWS[4], (None, april(-40), 6.0)])


def test_replace_matching_handles_null_dates(table, frame):
    table.write(frame([(1, None, 6.0), (2, None, 7.0)]), "append")
    table.replace_matching(frame([(1, april(3), 9.0)]), MARKET_KEY)
    assert_same_rows(
        table.read(), [ROWS[2], ROWS[4], (2, None, 7.0), (1, april(3), 9.0)]
    )
    table.replace_matching(frame([(2, april(3), 8.0)]), MARKET_KEY)
    assert_same_rows(table.read(), [(1, april(3), 9.0), (2, april(3), 8.0)])


def test_derived_table_rewrite_uses_single_write(warehouse, frame):
    table = warehouse.table(replace(SPEC, derived=True))
    table.write(frame(ROWS))
    with mock.patch.object(
        Table, "_save", autospec=True, side_effect=Table._save
    ) as save_spy:
        table.rewrite_partitions(
            frame([(1, april(3), 9.0)]), {Partition(april(1)), Partition(april(-30))}
        )
    assert save_spy.call_count == 1
    assert_same_rows(table.read(), [ROWS[0], (1, april(3), 9.0)])


def test_interrupted_rewrite_does_not_lose_data(table, frame):
    with stopped_while_installing(SPEC.name):
        table.replace_matching(frame([(1, april(1), 9.0)]), DAY_KEY)
    assert "month=2026-04-01" not in list_partition_files(table)
    assert_same_rows(table.read(), [*ROWS[:3], ROWS[4], (1, april(1), 9.0)])

    table.replace_matching(frame([(1, april(1), 9.0)]), DAY_KEY)
    table.replace_matching(frame([(1, april(1), 10.0)]), DAY_KEY)
    table.recover()
    assert_same_rows(table.read(), [*ROWS[:3], ROWS[4], (1, april(1), 10.0)])


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert set(checkpoint_dir.iterdir()) - before == {Path(scratch.folder.path)}
    assert set(checkpoint_dir.iterdir()) == before


def test_scratch_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_scratch_dir(mock_spark)


def test_feeds_read_nan_as_null(spark, tmp_path):
    feeds = stored(spark, tmp_path, price_records=[price(april(1), 1, math.nan, 5.0)])
    assert_same_rows(
        feeds.prices().select("date", "sbp_gbp_mwh", "ssp_gbp_mwh"),
        [(april(1), None, 5.0)],
    )
