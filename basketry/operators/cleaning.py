"""Cleaning of the raw extracts into the five clean tables.

Each function maps raw (all-text) DataFrames to one clean table. De-duplication
keeps, per trimmed primary key, the row that came first in the extract (smallest
`ingest_seq`); dropping exact repeats first does not change which row that is, so
one window per table suffices. Medians for imputation are exact aggregates over bounded
domains (ages, prices, days), used as scalar subqueries: a query that doesn't need
the filled column doesn't compute them.
Reference filters are semi joins, never key sets on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import ORDER_STATUSES
from basketry.functions.money import cents, money
from basketry.functions.parse import parse_calendar_date, parse_decimal
from basketry.functions.text import missing_to_null, title_form, trim_all

GENDERS = {
    # title form of the raw value -> clean gender
    "Female": "Female",
    "Male": "Male",
    "Non-Binary": "Non-binary",
    "Prefer Not To Say": "Prefer not to say",
}


# What a product without these attributes is called.
PRODUCT_FILLS = {"product_name": "Unknown Product", "category": "Uncategorized",
                 "sub_category": "Uncategorized", "brand": "Private Label"}


def spread(df: DataFrame, key: str) -> DataFrame:
    """`df` shuffled by `key` into all parts that the session sets for shuffles.

    Left to itself, adaptive execution merges parts until they reach its target size. It counts compressed bytes,
    but rows of short texts take ten times that and more in the sorts and hash tables of a task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def keep_first(df: DataFrame, key: str, order: str = "ingest_seq") -> DataFrame:
    """One row per `key`: the one with the smallest `order`, which no other row comes before.

    A filter on `row_number` would also make Spark sort every input split before the shuffle, in memory
    that grows with the split; hardly any key repeats, so that would leave out next to nothing.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_before", F.lag(F.lit(1)).over(w)).where("_before is null").drop("_before")


def _median(df: DataFrame, column: str) -> Column:
    """Exact median (mean of the middle two) of `column`."""
    return df.agg(F.percentile(F.col(column), F.lit(0.5))).scalar()


def _date_median(df: DataFrame, column: str) -> Column:
    """Median date of `column`, truncated to the day."""
    days = F.percentile(F.unix_date(F.col(column)), F.lit(0.5))
    return df.agg(F.date_from_unix_date(F.floor(days).cast("int"))).scalar()


def _text(c: str) -> Column:
    return missing_to_null(F.col(c))


def parsed_customers(raw: DataFrame, date: Callable[[Column], Column] = parse_calendar_date) -> DataFrame:
    """De-duplicated customers with normalised text; `_age` and `_signup` (read by `date`) before imputation."""
    df = keep_first(raw.withColumn("customer_id", trim_all(F.col("customer_id"))), "customer_id")
    gender = title_form(_text("gender"))
    gender_map = F.create_map(*[F.lit(x) for kv in GENDERS.items() for x in kv])
    age = parse_decimal(_text("age")).cast("double")
    # greatest/least skip nulls, so clip only parsed ages and leave the rest for the median.
    age = F.when(age.isNotNull(), F.bround(F.least(F.greatest(age, F.lit(18.0)), F.lit(90.0)), 0))
    name = title_form(_text("customer_name"))
    df = df.select(
        "customer_id",
        F.when(name.isNull() | (name == ""), F.concat(F.lit("Customer "), F.col("customer_id")))
        .otherwise(name).alias("customer_name"),
        F.coalesce(gender_map[gender], F.lit("Unknown")).alias("gender"),
        age.alias("_age"),
        *[F.coalesce(title_form(_text(c)), F.lit("Unknown")).alias(c) for c in ("city", "state", "country")],
        date(_text("signup_date")).alias("_signup"),
    )
    return df


def clean_customers(raw: DataFrame) -> DataFrame:
    """Clean customer table, one row per customer_id."""
    df = parsed_customers(raw)
    return df.select(
        "customer_id", "customer_name", "gender",
        F.coalesce(F.col("_age"), _median(df, "_age")).cast("int").alias("age"),
        "city", "state", "country",
        F.coalesce(F.col("_signup"), _date_median(df, "_signup")).alias("signup_date"),
    )


def parsed_products(raw: DataFrame) -> DataFrame:
    """De-duplicated products with trimmed text; `_cost` and `_sell` before imputation."""
    df = keep_first(raw.withColumn("product_id", trim_all(F.col("product_id"))), "product_id")
    df = df.select(
        "product_id",
        *[F.coalesce(trim_all(_text(c)), F.lit(v)).alias(c) for c, v in PRODUCT_FILLS.items()],
        parse_decimal(_text("cost_price")).cast("double").alias("_cost"),
        parse_decimal(_text("selling_price")).cast("double").alias("_sell"),
    )
    return df


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean product table with imputed prices and cost capped at the selling price."""
    df = parsed_products(raw)

    def filled(c: str) -> Column:
        value = F.coalesce(F.col(c).cast("decimal(38,10)"), _median(df, c).cast("decimal(38,8)"))
        return F.bround(value, 2)

    out = df.select(
        "product_id", *PRODUCT_FILLS, filled("_cost").alias("_cost2"), filled("_sell").alias("_sell2"))
    return out.select(
        "product_id", *PRODUCT_FILLS,
        F.least(F.col("_cost2"), F.col("_sell2")).cast("double").alias("cost_price"),
        F.col("_sell2").cast("double").alias("selling_price"),
    )


def parsed_orders(raw: DataFrame, date: Callable[[Column], Column] = parse_calendar_date) -> DataFrame:
    """De-duplicated orders with normalised codes; `_order_date` and `_ship` (read by `date`) before imputation."""
    df = keep_first(spread(raw.withColumn("order_id", trim_all(F.col("order_id"))), "order_id"), "order_id")
    payment = title_form(_text("payment_method"))
    status = title_form(_text("order_status"))
    df = df.select(
        "order_id",
        trim_all(_text("customer_id")).alias("customer_id"),
        date(_text("order_date")).alias("_order_date"),
        date(_text("shipment_date")).alias("_ship"),
        F.when(payment == "Pay Pal", F.lit("PayPal")).otherwise(payment).alias("payment_method"),
        F.when(status.isin(*ORDER_STATUSES), status).otherwise(F.lit("Completed")).alias("order_status"),
    )
    return df


def dedup_orders(raw: DataFrame) -> DataFrame:
    """De-duplicated orders with normalised codes and imputed dates, before any
    reference filter and without totals."""
    df = parsed_orders(raw)
    order_date = F.coalesce(F.col("_order_date"), _date_median(df, "_order_date"))
    return df.select(
        "order_id", "customer_id",
        order_date.alias("order_date"),
        F.when(F.col("_ship").isNull() & (F.col("order_status") != "Cancelled"), F.date_add(order_date, 4))
        .otherwise(F.col("_ship")).alias("shipment_date"),
        "payment_method", "order_status",
    )


def parsed_order_items(raw: DataFrame) -> DataFrame:
    """De-duplicated order lines with clean numbers, before any reference filter."""
    df = raw.select(
        *[trim_all(F.col(c)).alias(c) for c in ("order_item_id", "order_id", "product_id")],
        "quantity", "price_per_unit", "discount", "ingest_seq",
    )
    df = keep_first(spread(df, "order_item_id"), "order_item_id")
    quantity = F.coalesce(parse_decimal(_text("quantity")).cast("double"), F.lit(1.0))
    quantity = F.least(F.greatest(quantity, F.lit(1.0)), F.lit(99.0))
    price = F.coalesce(parse_decimal(_text("price_per_unit")), F.lit(0).cast("decimal(38,10)"))
    price = F.bround(F.greatest(price, F.lit(0).cast("decimal(38,10)")), 2)
    discount = F.coalesce(parse_decimal(_text("discount")), F.lit(0).cast("decimal(38,10)"))
    discount = F.bround(F.least(F.greatest(discount, F.lit(0).cast("decimal(38,10)")),
                                F.lit(0.6).cast("decimal(38,10)")), 2)
    return df.select(
        "order_item_id", "order_id", "product_id",
        F.floor(quantity).cast("int").alias("quantity"),
        price.cast("double").alias("price_per_unit"),
        discount.cast("double").alias("discount"),
    )


def lines_of_known_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    return lines.join(products.select("product_id"), "product_id", "left_semi").select(lines.columns)


def clean_order_items(raw: DataFrame, orders_of_known_customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean order lines whose order (of a known customer) and product are known."""
    lines = lines_of_known_products(parsed_order_items(raw), products)
    return lines.join(orders_of_known_customers.select("order_id"), "order_id", "left_semi").select(lines.columns)


def orders_of_known_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer is among `customers`.

    Only the customers' keys are held in memory. Orders pass them unsorted, so an account with a large
    share of all orders takes no more memory than any other.
    """
    return orders.join(customers.select("customer_id").hint("shuffle_hash"), "customer_id", "left_semi")


def clean_keys(raw: DataFrame, key: str) -> DataFrame:
    """The primary keys of a clean table: every trimmed key of its extract (cleaning
    keeps one row per key and drops none), without computing the other columns."""
    return raw.select(trim_all(F.col(key)).alias(key)).distinct()


def line_amount(quantity: Column, price: Column, discount: Column) -> Column:
    """Exact `quantity * price * (1 - discount)` as a decimal with four places."""
    return (quantity.cast("decimal(10,0)") * cents(price) * (F.lit(1).cast("decimal(3,2)") - cents(discount)))


def clean_orders(orders_known: DataFrame, items: DataFrame) -> DataFrame:
    """Clean orders that keep at least one clean line, totals recomputed from the lines."""
    totals = items.groupBy("order_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("price_per_unit"), F.col("discount"))).alias("_total"))
    return orders_known.join(totals, "order_id", "inner").select(
        "order_id", "customer_id", "order_date", "shipment_date", "payment_method", "order_status",
        money(F.col("_total")).alias("total_amount"),
    )


def clean_returns(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean returns of retained orders; a missing return date becomes the last order date."""
    df = raw.select(trim_all(F.col("return_id")).alias("return_id"),
                    trim_all(F.col("order_id")).alias("order_id"),
                    "return_reason", "return_date", "ingest_seq")
    df = keep_first(df, "return_id").join(orders.select("order_id"), "order_id", "left_semi")
    last = orders.agg(F.max("order_date")).scalar()
    return df.select(
        "return_id", "order_id",
        F.coalesce(title_form(_text("return_reason")), F.lit("Unknown")).alias("return_reason"),
        F.coalesce(parse_calendar_date(_text("return_date")), last).alias("return_date"),
    )


def _clean_tables_sql() -> str:
    from basketry.functions import sqltext as q

    def first(table: str, key: str, cols: str) -> str:
        return (f"SELECT {q.trim(key)} AS {key}, {cols} FROM {table} "
                f"QUALIFY row_number() OVER (PARTITION BY {q.trim(key)} ORDER BY ingest_seq) = 1")

    m, t = q.missing, q.title
    gender = t(m("gender"))
    return f"""
cust_d AS ({first("shop_customers", "customer_id",
                  "customer_name, gender, age, city, state, country, signup_date")}),
cust_p AS (SELECT customer_id, {t(m("customer_name"))} AS nm, {gender} AS g,
  CASE WHEN try_cast({m("age")} AS DOUBLE) IS NOT NULL
       THEN round_even(least(greatest(try_cast({m("age")} AS DOUBLE), 18), 90), 0) END AS age_d,
  coalesce({t(m("city"))}, 'Unknown') AS city, coalesce({t(m("state"))}, 'Unknown') AS state,
  coalesce({t(m("country"))}, 'Unknown') AS country, {q.calendar_date(m("signup_date"))} AS sd FROM cust_d),
customers AS (SELECT customer_id,
  CASE WHEN nm IS NULL OR nm = '' THEN 'Customer ' || customer_id ELSE nm END AS customer_name,
  CASE g WHEN 'Female' THEN 'Female' WHEN 'Male' THEN 'Male' WHEN 'Non-Binary' THEN 'Non-binary'
         WHEN 'Prefer Not To Say' THEN 'Prefer not to say' ELSE 'Unknown' END AS gender,
  CAST(trunc(coalesce(age_d, (SELECT median(age_d) FROM cust_p))) AS INTEGER) AS age,
  city, state, country,
  coalesce(sd, (SELECT {q.median_date("sd")} FROM cust_p)) AS signup_date FROM cust_p),
prod_d AS ({first("shop_products", "product_id",
                  "product_name, category, sub_category, brand, cost_price, selling_price")}),
prod_p AS (SELECT product_id, coalesce({q.trim(m("product_name"))}, 'Unknown Product') AS product_name,
  coalesce({q.trim(m("category"))}, 'Uncategorized') AS category,
  coalesce({q.trim(m("sub_category"))}, 'Uncategorized') AS sub_category,
  coalesce({q.trim(m("brand"))}, 'Private Label') AS brand,
  try_cast({m("cost_price")} AS DECIMAL(38,10)) AS cost, try_cast({m("selling_price")} AS DECIMAL(38,10)) AS sell
  FROM prod_d),
prod_f AS (SELECT *,
  round_even(coalesce(cost, CAST((SELECT median(CAST(cost AS DOUBLE)) FROM prod_p) AS DECIMAL(38,8))), 2) AS c2,
  round_even(coalesce(sell, CAST((SELECT median(CAST(sell AS DOUBLE)) FROM prod_p) AS DECIMAL(38,8))), 2) AS s2
  FROM prod_p),
products AS (SELECT product_id, product_name, category, sub_category, brand,
  CAST(least(c2, s2) AS DOUBLE) AS cost_price, CAST(s2 AS DOUBLE) AS selling_price FROM prod_f),
ord_d AS ({first("shop_orders", "order_id",
                 "customer_id, order_date, shipment_date, payment_method, order_status")}),
ord_p AS (SELECT order_id, {q.trim(m("customer_id"))} AS customer_id, {q.calendar_date(m("order_date"))} AS od,
  {q.calendar_date(m("shipment_date"))} AS sd, {t(m("payment_method"))} AS pm, {t(m("order_status"))} AS st FROM ord_d),
ord_f AS (SELECT order_id, customer_id, coalesce(od, (SELECT {q.median_date("od")} FROM ord_p)) AS order_date, sd,
  CASE WHEN pm = 'Pay Pal' THEN 'PayPal' ELSE pm END AS payment_method,
  CASE WHEN st IN ('Completed', 'Shipped', 'Returned', 'Cancelled') THEN st ELSE 'Completed' END AS order_status
  FROM ord_p),
ord_k AS (SELECT order_id, customer_id, order_date,
  CASE WHEN sd IS NULL AND order_status <> 'Cancelled' THEN order_date + 4 ELSE sd END AS shipment_date,
  payment_method, order_status FROM ord_f WHERE customer_id IN (SELECT customer_id FROM customers)),
item_d AS (SELECT {q.trim("order_item_id")} AS order_item_id, {q.trim("order_id")} AS order_id,
  {q.trim("product_id")} AS product_id, quantity, price_per_unit, discount FROM shop_order_items
  QUALIFY row_number() OVER (PARTITION BY {q.trim("order_item_id")} ORDER BY ingest_seq) = 1),
order_items AS (SELECT order_item_id, order_id, product_id,
  CAST(floor(least(greatest(coalesce(try_cast({m("quantity")} AS DOUBLE), 1), 1), 99)) AS INTEGER) AS quantity,
  CAST(round_even(greatest(coalesce(try_cast({m("price_per_unit")} AS DECIMAL(38,10)), 0), 0), 2) AS DOUBLE)
    AS price_per_unit,
  CAST(round_even(least(greatest(coalesce(try_cast({m("discount")} AS DECIMAL(38,10)), 0), 0), 0.6), 2) AS DOUBLE)
    AS discount
  FROM item_d WHERE order_id IN (SELECT order_id FROM ord_k) AND product_id IN (SELECT product_id FROM products)),
ord_tot AS (SELECT order_id, round(sum({q.line_net()}), 2) AS total FROM order_items GROUP BY order_id),
orders AS (SELECT k.order_id, k.customer_id, k.order_date, k.shipment_date, k.payment_method, k.order_status,
  CAST(t.total AS DOUBLE) AS total_amount FROM ord_k k JOIN ord_tot t ON k.order_id = t.order_id),
ret_d AS ({first("shop_returns", "return_id", f"{q.trim('order_id')} AS order_id, return_reason, return_date")}),
returns AS (SELECT return_id, order_id, coalesce({t(m("return_reason"))}, 'Unknown') AS return_reason,
  coalesce({q.calendar_date(m("return_date"))}, (SELECT max(order_date) FROM orders)) AS return_date
  FROM ret_d WHERE order_id IN (SELECT order_id FROM orders))"""


# Reference SQL (DuckDB dialect) of the five clean tables, as common table
# expressions named customers, products, orders, order_items and returns over
# views of the raw extracts; analyses append their own final SELECT.
CLEAN_TABLES_SQL = _clean_tables_sql()

CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM customers"
CLEAN_PRODUCTS_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM products"
CLEAN_ORDERS_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM orders"
CLEAN_ORDER_ITEMS_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM order_items"
CLEAN_RETURNS_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM returns"
