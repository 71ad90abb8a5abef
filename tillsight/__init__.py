"""tillsight: point-of-sale sales analytics on Apache Spark.

The library turns the order lines of a store chain, together with their
orders, till sessions, stores, sellers and product catalog, into a sales
report per seller, store and product template: gross and net sales,
discounts, units, trailing 30-day daily averages, cost and list margin,
stock and reorder levels. Around that report it offers filters, search,
subtotals, exports, a stored and versioned copy of the report, monthly
history, data-quality checks on the raw extracts and streaming upkeep of
the summary.

Every job is a composition of DataFrame transformations, so Spark plans,
distributes and optimises it; nothing is collected to the driver.
"""

from tillsight.params import ReportParams

__all__ = ["ReportParams"]
