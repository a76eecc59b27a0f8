"""Spark-native batch analytics for pay-TV viewing logs.

The package turns daily JSON exports of viewing events into a tagged and
deduplicated silver layer, a day-partitioned history table, staging views,
an enriched table, a star schema with a wide reporting table, data tests,
profiling reports and viewing analyses. Every step is a DataFrame
transformation; I/O happens only at the edges (``telelake.sources`` and
``telelake.plans``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
