"""punchflow: workforce time-clock data processing on Apache Spark.

Clock-device punches, field-sales activity timelines and service engineers'
daily in/out pairs are merged into one deduplicated punch log, resolved to
employee codes, cleaned of bad timestamps, rolled up into first-in / last-out
pairs and exported incrementally to an HR outbox, in batch or as Structured
Streaming jobs.

Every operator is a function from DataFrames to a DataFrame, so Catalyst can
push filters into the scans, prune columns and choose join strategies.
"""

from punchflow.config import RunConfig

__all__ = ["RunConfig"]
