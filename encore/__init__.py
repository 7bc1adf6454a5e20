"""encore: subscription analytics for a music-streaming service, on Spark.

The library turns raw exports of customers, subscriptions, payments, sessions
and daily listening into churn, recurring-revenue, cohort, risk, billing,
audit and model reports.  Every report is a composition of DataFrame
operations, so Catalyst plans it and the work runs on the executors.

Layout:

* ``encore.sources``   typed table loading, JDBC reads, literal catalogs
* ``encore.functions`` column expressions shared by the operators
* ``encore.operators`` DataFrame -> DataFrame building blocks
* ``encore.plans``     ready-to-run jobs ``(spark, data_dir) -> DataFrame``
* ``encore.streaming`` Structured Streaming loads and running totals
"""

DEFAULT_AS_OF = "2026-06-18"
