"""Fault injection helpers that simulate crashes at critical points in a job."""

import shutil
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.streaming import DataStreamWriter

from wattledger.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""

    def __init__(self) -> None:
        super().__init__("stopped by the test")


@contextmanager
def stopped_before_writing(table_name: str):
    """Inject and expect a crash immediately before a write to the given table."""
    original_write = Table._write_counted

    def write_or_crash(table, *args, **kwargs):
        if table.spec.name == table_name:
            raise SimulatedCrash
        return original_write(table, *args, **kwargs)

    with mock.patch.object(Table, "_write_counted", write_or_crash), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


@contextmanager
def stopped_while_installing(table_name: str):
    """Inject and expect a crash after the table's old partitions are deleted but before new ones are written."""
    original_save = Table._save

    def save_or_crash(table, df, target, mode, dynamic):
        if table.spec.name != table_name or not dynamic:
            return original_save(table, df, target, mode, dynamic)
        for partition in table.partitions_of(df):
            shutil.rmtree(
                Path(target.path) / table._folder(partition), ignore_errors=True
            )
        raise SimulatedCrash

    with mock.patch.object(Table, "_save", save_or_crash), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


@contextmanager
def stopped_after_applying():
    """Inject and expect a crash after a micro-batch is written but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, apply_batch):
        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise SimulatedCrash

        return original_foreach_batch(writer, apply_and_crash)

    with mock.patch.object(
        DataStreamWriter, "foreachBatch", foreach_batch_with_crash
    ), pytest.raises(Exception, match="stopped by"):
        yield
