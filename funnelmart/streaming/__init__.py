"""Streaming jobs that incrementally update warehouse tables as files arrive.

Events can arrive months late, and clock skew can put timestamps years ahead, so a watermark would drop
rows that the batch jobs count. Without one, Spark's state store would grow without bound. These streams
therefore keep their state in tables partitioned by event date. Each micro-batch reads and rewrites only
the affected dates, and is idempotent when replayed after a failure.
"""
