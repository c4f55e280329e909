"""Structured Streaming jobs that update tables incrementally as tweets arrive.

Every job stores its checkpoint alongside its table and records each batch id in the table, so replaying a batch
after a crash is idempotent. Late data is always included, unless a job is given a watermark.
"""
