"""featurepulse: product-usage telemetry analytics on Apache Spark.

Client apps emit usage events (a user used a feature, optionally with a
latency).  This package validates landed event logs, rolls events up per UTC
day and feature (counts, exact latency percentiles, daily and rolling active
users) and builds report tables on top of them.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs on a laptop and on a cluster; only the jobs in
:mod:`featurepulse.plans` and the sinks trigger actions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
