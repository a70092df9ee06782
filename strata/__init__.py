"""strata: retail and lending data pipelines on Apache Spark.

Two domains go from raw inputs (bronze) to a star schema (silver) and to marts
and reports (gold), in batch or incrementally with Structured Streaming:

* ``strata.plans.coffee``: coffee-shop sales, customers, franchises and
  suppliers: flattening, dimensions, checked fact, supplier proximity and the
  purchase-class summary; ``strata.plans.dashboard`` holds the dashboard
  datasets and widgets built on them.
* ``strata.plans.lending``: consumer loan records: surrogate keys, four banded
  dimensions, the activity fact and five marts.

``strata.functions`` holds the column expressions (labelling rules, parsers,
distances, keys), ``strata.operators`` the reusable DataFrame operators
(expectations, audits, ranking, sessions, graph and geo operators),
``strata.sources`` the storage layer and ``strata.streaming`` the incremental
jobs.
"""
