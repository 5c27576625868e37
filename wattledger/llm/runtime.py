"""Runtime utilities for corpus jobs: shipping code to executors and materializing intermediate tables."""

import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.folders import Location
from wattledger.sources.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be several megabytes, so use small row groups and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

_FINISHED = "_FINISHED"

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors' Python workers, unless it was already loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    target = Scratch(spark).folder / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    file_system, path = target.resolve()
    stream = file_system.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(target.uri())
    _shipped_app_ids.add(sc.applicationId)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new directory and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def write_once(parent_dir: Location, write_fn: Callable[[str], object]) -> str:
    """Return a completed output directory under ``parent_dir``, calling ``write_fn`` only if none exists.

    Each attempt uses a new directory, so nothing is overwritten and partial output is never read.
    """
    for name in parent_dir.names():
        if (parent_dir / name / _FINISHED).exists():
            return (parent_dir / name).path
    attempt_dir = parent_dir / uuid.uuid4().hex
    write_fn(attempt_dir.path)
    (attempt_dir / _FINISHED).touch()
    return attempt_dir.path


class Workspace(Scratch):
    """Scratch directory for corpus-sized intermediate tables."""

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in this workspace and read it back."""
        path = (self.folder / uuid.uuid4().hex).path
        write_table(df, path)
        return self.folder.spark.read.schema(df.schema).parquet(path)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch space, retaining the files while a returned DataFrame may read them."""
    return Workspace(df.sparkSession).keep(df)
