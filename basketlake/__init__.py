"""basketlake: a grocery-basket lakehouse built from Spark DataFrame operations.

Layers: raw landed tables -> bronze (typed) -> silver (deduplicated, joined into an
order-line fact) -> gold (aggregates) -> marts (ranks and labels), plus data-quality
rules, dashboard report queries and monitoring-metric queries.
"""

__version__ = "0.1.0"
