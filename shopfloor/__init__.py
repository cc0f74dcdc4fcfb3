"""shopfloor: retail back-office analytics on Apache Spark.

Operators are plain DataFrame -> DataFrame functions (``shopfloor.operators``);
``shopfloor.plans`` composes them into ready-to-run jobs that read a folder of
Parquet tables; ``shopfloor.streaming`` holds the Structured Streaming forms of
the stock ledger, revenue totals and access counts.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
