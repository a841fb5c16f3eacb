"""The shop's table set: raw extracts, clean tables and the sales-line fact.

`Shop` wires the cleaning operators in dependency order (customers and products,
then orders of known customers, then their lines, then orders that keep a line,
then returns of retained orders). Every table is a lazy DataFrame; nothing runs
until an action, and shared sub-plans are built once so Spark can reuse their
exchanges inside one query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketry.config import AS_OF, VALID_STATUSES
from basketry.operators import cleaning, facts
from basketry.sources.extracts import read_extracts


class Shop:
    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame],
                 valid_statuses: tuple[str, ...] = VALID_STATUSES, as_of: dt.date = AS_OF):
        self.spark = spark
        self.raw = raw
        self.valid_statuses = tuple(valid_statuses)
        self.as_of = as_of

    @classmethod
    def from_extracts(cls, spark: SparkSession, path: str, fmt: str = "parquet", **kwargs) -> "Shop":
        """The shop whose five raw extracts lie in folder `path`."""
        return cls(spark, read_extracts(spark, path, fmt), **kwargs)

    @classmethod
    def from_clean(cls, spark: SparkSession, tables: dict[str, DataFrame], **kwargs) -> "Shop":
        """A shop over already clean tables (for instance those written by the cleaning job)."""
        shop = cls(spark, {}, **kwargs)
        for name, df in tables.items():
            shop.__dict__[name] = df
        return shop

    # clean tables -----------------------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw["customers"])

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw["products"])

    @cached_property
    def orders_dedup(self) -> DataFrame:
        return cleaning.dedup_orders(self.raw["orders"])

    @cached_property
    def orders_known(self) -> DataFrame:
        """Orders of known customers, spread for joins with their lines; those without a clean line are still there."""
        return cleaning.spread(cleaning.orders_of_known_customers(
            self.orders_dedup, cleaning.clean_keys(self.raw["customers"], "customer_id")), "order_id")

    @cached_property
    def lines_known(self) -> DataFrame:
        """Order lines of known products; those of unknown orders are still there."""
        return cleaning.lines_of_known_products(cleaning.parsed_order_items(self.raw["order_items"]),
                                                cleaning.clean_keys(self.raw["products"], "product_id"))

    @cached_property
    def order_items(self) -> DataFrame:
        return self.lines_known.join(self.orders_known.select("order_id"), "order_id", "left_semi").select(
            self.lines_known.columns)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.orders_known, self.lines_known)

    @cached_property
    def returns(self) -> DataFrame:
        return cleaning.clean_returns(self.raw["returns"], self.orders)

    def clean_tables(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products, "orders": self.orders,
                "order_items": self.order_items, "returns": self.returns}

    # facts ---------------------------------------------------------------------------
    @cached_property
    def valid_orders(self) -> DataFrame:
        return self.orders.where(self.orders.order_status.isin(*self.valid_statuses))

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Clean lines with their order and product.

        Every clean line belongs to a kept order, so raw lines join the known orders
        directly and are read once; order totals aren't needed.
        """
        if not self.raw:
            return facts.sales_lines(self.order_items, self.orders, self.products)
        return facts.sales_lines(self.lines_known, self.orders_known, self.products)

    @cached_property
    def valid_lines(self) -> DataFrame:
        return self.sales_lines.where(self.sales_lines.order_status.isin(*self.valid_statuses))
