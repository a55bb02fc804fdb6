"""feedlens: product analytics and experimentation on app event logs, as Spark jobs.

The package turns raw feed and messenger logs into the tables a product team reads every day:
daily engagement rollups, KPI series, weekly cohorts and growth accounting, seasonal anomaly
alerts, and A/A and A/B test statistics. Every operator is a function from DataFrames to a
DataFrame; jobs in ``feedlens.plans`` read the tables, apply operators and write sinks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
