"""Live TV audience analytics on Apache Spark.

Set-top boxes report the channel they are tuned to.  This package turns the raw
report and client-account topics into typed records, enriches reports with the
client that owns the box, and measures the exact number of distinct boxes per
channel and time window, in batch replay and in Structured Streaming.

Layout:

* ``functions``  column expressions: framed Avro, JSON field text, windows, sets
* ``sources``    topic envelopes, the schema registry, reading and writing topics
* ``operators``  DataFrame -> DataFrame building blocks (decode, dedup, lateness,
  enrichment, audience counts, viewer sets)
* ``streaming``  the same operators run as checkpointed streaming queries
* ``plans``      the end-to-end jobs, one function per job, taking
  ``(spark, tables_dir)`` and returning a DataFrame
"""

from tvaudience.config import AudienceSettings

__all__ = ["AudienceSettings"]
