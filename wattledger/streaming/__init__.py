"""Structured Streaming jobs that update tables incrementally as feed files arrive.

Settlement data is corrected weeks after the event, so late data is never dropped. This rules out
watermarks, and without them Spark's state store would grow without bound. The jobs therefore keep
their state in warehouse tables partitioned by day. Each micro-batch is reduced first and usually just
appended to that state, and the output is rewritten only for the affected days and market buckets.
Batch processing is idempotent, which together with checkpointing gives exactly-once results across
restarts.
"""
