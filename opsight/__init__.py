"""opsight: telemetry anomaly detection, root-cause analysis and alerting on Spark.

The package is a set of DataFrame -> DataFrame operators (``opsight.operators``),
table sources and sinks (``opsight.sources``), column helpers
(``opsight.functions``), Structured Streaming jobs (``opsight.streaming``) and
named end-to-end jobs over a folder of tables (``opsight.plans``).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
