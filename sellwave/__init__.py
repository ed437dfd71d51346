"""sellwave: weekly retail sell-out seasonality and short-range demand forecasting on Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from native Spark
expressions, so Catalyst can prune columns, push filters, combine aggregates map-side
and pick join strategies.  Jobs in :mod:`sellwave.plans` read a folder of Parquet tables
and chain the operators; :mod:`sellwave.streaming` keeps results current as data arrives.
"""

__all__ = ["schema"]
