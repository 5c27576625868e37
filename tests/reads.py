"""Test helper for measuring how many rows a Spark job reads."""

from contextlib import contextmanager


@contextmanager
def rows_read(spark):
    """Yield a list that is populated on exit with the number of rows each stage in the block read from files.

    A stage that reads cached data reports its batch count instead, which is small.
    """
    counts, first_job_id = [], _get_job_count(spark)
    yield counts
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stages = {
        stage
        for job in range(first_job_id, _get_job_count(spark))
        for stage in tracker.getJobInfo(job).stageIds
    }
    counts.extend(
        store.lastStageAttempt(stage).inputRecords() for stage in sorted(stages)
    )


def _get_job_count(spark) -> int:
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.dagScheduler().numTotalJobs()
