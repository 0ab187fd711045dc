"""tillyield: revenue-quality and discount analytics for store chains, on Spark.

A receipt line carries a list amount, a promotion discount and a member
discount; what is left is net revenue.  The library turns raw till exports
(receipt headers and lines, product, category, store, member and date
masters) into clean tables and into the analyses a finance team reads:
measures at any grain, like-for-like month-to-date comparisons, store
benchmarks, product and category contribution, ABC classes, unsold SKUs,
member value and threshold alerts.

Every function takes and returns Spark DataFrames and stays lazy; the work
runs on the cluster when the caller writes or collects the result.
"""

from tillyield.span import TradingSpan, DEFAULT_SPAN

__all__ = ["TradingSpan", "DEFAULT_SPAN"]
