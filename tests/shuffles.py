"""Test helpers for counting shuffles in a job's physical plans."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from wattledger.sources.tables import Table


@contextmanager
def planned_writes(table_name: str):
    """Yield a list that captures the physical plan of each write to the given table within the block."""
    plans, original_save = [], Table._save

    def explain_and_save(table, df, *args):
        if table.spec.name == table_name:
            with redirect_stdout(io.StringIO()) as plan:
                df.explain("formatted")
            plans.append(plan.getvalue())
        return original_save(table, df, *args)

    with mock.patch.object(Table, "_save", explain_and_save):
        yield plans


def count_column_shuffles(column: str, plan: str) -> int:
    """Count the shuffles in a formatted physical plan whose input includes the column."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))
