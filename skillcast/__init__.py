"""skillcast: forecast verification on Spark.

Turns landed weather-station payloads and forecast bulletins into typed tables,
summarises readings by locality and time band, grades forecasts against what was
observed, reports accuracy and fits rainfall regression models.  Every job is a
DataFrame plan (or a Structured Streaming query) so it scales with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
