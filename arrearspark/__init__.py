"""Collections analytics on Spark.

Builds a prioritised work queue of overdue credit accounts from loan
applications, instalment payments, credit-bureau records and monthly balance
snapshots: staging loads, quality checks, per-account delinquency features,
rule-based and learned recovery scores, ranked queues, KPI views and exports.
Every job is a DataFrame transformation that Spark partitions and shuffles.
"""

__version__ = "0.1.0"
