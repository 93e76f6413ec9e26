"""Tables updated incrementally by Structured Streaming as files arrive.

Rows can arrive days late and must not be dropped, so there is no watermark, and Spark's state store
would grow without bound. Running aggregates are stored in partitioned tables instead, and each
micro-batch reads and rewrites only the partitions it affects.
"""
