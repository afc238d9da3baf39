"""Structured Streaming jobs over the application log.

Sources are a message topic (Kafka) or a folder of log files; every query
checkpoints its progress so a stopped or failed job resumes after the last
committed micro-batch.  Sinks are exactly-once: either Spark's file sink, or a
``foreachBatch`` writer that owns one ``batch_id`` partition per micro-batch and
overwrites only it, so a retried batch replaces its own output.
"""
