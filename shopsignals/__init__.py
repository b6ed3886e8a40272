"""shopsignals: retail analytics on Spark.

Cleaning, customer reports (spending, churn, fraud, engagement), sales trends,
table I/O, data-quality gates, batch jobs and streaming jobs, written as plain
``DataFrame -> DataFrame`` operators over Spark's built-in expressions.
"""

__version__ = "0.1.0"
