"""Retail customer analytics on Spark.

The package cleans the raw extracts of an online shop (customers, products,
orders, order lines, returns), builds a sales-line fact and a calendar, and
computes customer, revenue, product, cohort, basket and forecast analyses as
DataFrame operators that Catalyst and adaptive execution optimise.

Layout:
    sources     reading and writing the raw extracts and result datasets
    functions   column expressions (missing tokens, title form, parsing, money)
    operators   DataFrame -> DataFrame analyses
    plans       the `Shop` table set and whole jobs (cleaning, loading, exports)
    streaming   incremental ingestion of the order extract
"""

from basketry.config import AS_OF, VALID_STATUSES

__all__ = ["AS_OF", "VALID_STATUSES"]
