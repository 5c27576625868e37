"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.folders import Location

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def get_scratch_dir(spark: SparkSession) -> Location:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; that one gets a temporary folder, which
    is removed when the process ends.
    """
    spark_context = spark.sparkContext
    path = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not path:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="wattledger-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
        spark_context.setCheckpointDir(path)
    return Location(spark, path)


class Scratch:
    """A uniquely named scratch directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, parent: Location | None = None) -> None:
        self.folder = (
            parent or get_scratch_dir(spark)
        ) / f"wattledger-{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def keep(
        self, rows: DataFrame, max_records_per_file: int | None = None
    ) -> DataFrame:
        """Write ``rows`` to Parquet and read them back as a stable snapshot with truncated lineage."""
        path = (self.folder / uuid.uuid4().hex).path
        writer = (
            rows.write.option("maxRecordsPerFile", max_records_per_file)
            if max_records_per_file
            else rows.write
        )
        writer.parquet(path)
        return self.folder.spark.read.schema(rows.schema).parquet(path)

    def keep_apart(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Materialise ``rows`` partitioned by a low-cardinality column to enable partition pruning."""
        spark = self.folder.spark
        path = (self.folder / uuid.uuid4().hex).path
        original_max_writers = spark.conf.get(_MAX_FILE_WRITERS_CONF)
        try:
            # Concurrent writers let a task skip sorting its rows by the partition column.
            spark.conf.set(_MAX_FILE_WRITERS_CONF, 16)
            rows.write.partitionBy(partition_column).parquet(path)
        finally:
            spark.conf.set(_MAX_FILE_WRITERS_CONF, original_max_writers)
        return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def discard(self) -> None:
        """Recursively delete this directory. Its name is unique, so no pre-existing data is affected."""
        file_system, path = self.folder.resolve()
        file_system.delete(path, True)


def materialise(rows: DataFrame, max_records_per_file: int | None = None) -> DataFrame:
    """Write ``rows`` to the checkpoint directory so a lazy result can reuse them without recomputation."""
    return Scratch(rows.sparkSession).keep(rows, max_records_per_file)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
