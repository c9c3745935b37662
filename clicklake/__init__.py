"""Clickstream analytics on Spark.

Raw e-commerce events land as newline-delimited JSON, one folder per landing day. The library cleans
them into a day-partitioned silver table, builds three daily gold marts (active users, product sales
and the device funnel), checks row retention and warehouse rules, publishes the marts to a warehouse
with safe re-runs, and answers the reporting queries a dashboard asks. Every step is a DataFrame
plan, for one landing day or many in the same job.

Subpackages:

- ``functions``: column expressions (event-time parsing, session ids, guarded ratios).
- ``sources``: table readers, the raw and Parquet lake, and the snapshot warehouse.
- ``operators``: cleaning, marts, quality checks, restatements and reports.
- ``plans``: composed jobs (build, publish, daily run, backfill) and the per-query entry points.
- ``streaming``: the same cleaning and marts as Structured Streaming queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
