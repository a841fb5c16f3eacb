"""Questions about groups and periods of customers, answered from stored summaries, against plain counts over the orders."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.operators import approx, cohorts
from basketry.plans import catalog
from basketry.plans.shop import Shop
from basketry.sources.scratch import saved


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def shop(spark, folder):
    raw = Shop.from_extracts(spark, folder)
    return Shop.from_clean(spark, {name: saved(df) for name, df in raw.clean_tables().items()})


@pytest.fixture(scope="module")
def bought(shop):
    """(country, customer, day) of every valid order."""
    return [tuple(r) for r in shop.valid_orders.join(shop.customers, "customer_id").select("country", "customer_id", "order_date").collect()]


def close(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_customers_of_every_run_of_months(spark, folder, bought):
    rows = catalog.customers_in_period(spark, folder).collect()
    months = sorted({r.from_month for r in rows})
    seen = 0
    for country in {c for c, *_ in bought}:
        own = [(customer, day.replace(day=1)) for c, customer, day in bought if c == country]
        found = {(r.from_month, r.to_month): r for r in rows if r.country == country}
        for first in months[::7]:
            for last in (m for m in months if m >= first):
                inside = [customer for customer, month in own if first <= month <= last]
                before = {customer for customer, month in own if month < first}
                if not inside:
                    assert (first, last) not in found
                    continue
                r, seen = found[first, last], seen + 1
                assert r.orders == len(inside) and close(r.approx_customers, len(set(inside)))
                assert close(r.approx_known_customers, len(set(inside) & before))
    assert seen > 100


def test_customers_between_any_days(shop, bought):
    first, last = dt.date(2024, 5, 17), dt.date(2025, 2, 3)
    got = {r.country: r for r in approx.customers_between(approx.daily_customers(shop.orders, shop.customers), first, last).collect()}
    inside, before = defaultdict(list), defaultdict(set)
    for country, customer, day in bought:
        if first <= day <= last:
            inside[country].append(customer)
        elif day < first:
            before[country].add(customer)
    assert {c: (r.orders, r.approx_customers, r.approx_known_customers) for c, r in got.items()} == {
        c: (len(ids), len(set(ids)), len(set(ids) & before[c])) for c, ids in inside.items()}


def test_retention_of_a_filtered_group(shop):
    segments = shop.customers.select("customer_id", F.lit("all").alias("customer_segment"), F.lit("x").alias("churn_status"))
    profiles = cohorts.purchase_profiles(shop.orders, shop.customers, segments)
    young = F.col("age") < 40
    got = cohorts.retention_of(profiles.where(young), []).select("cohort_month", "cohort_index", "customers")
    want = cohorts.cohort_counts(shop.orders.join(shop.customers.where(young).select("customer_id"), "customer_id", "left_semi"))
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() > 20


def test_segment_moves_keep_every_customer(spark, folder, bought):
    moves = catalog.segment_moves(spark, folder).collect()
    days = sorted({r.as_of for r in moves})
    assert len(days) == 12 and days[0] == dt.date(2023, 4, 1)
    for before, day in zip([None, *days], days):
        now = [r for r in moves if r.as_of == day]
        assert sum(r.customers for r in now) == len({customer for _, customer, bought_on in bought if bought_on < day})
        came, left = Counter(), Counter()
        for r in now:
            came[r.from_segment] += r.customers
        for r in moves:
            left[r.to_segment] += r.customers * (r.as_of == before)
        assert {s: n for s, n in came.items() if s} == {s: n for s, n in left.items() if n}
        assert all(r.share == pytest.approx(r.customers / came[r.from_segment]) for r in now)
    last = Counter({r.customer_segment: r.n for r in catalog.rfm_segments(spark, folder).groupBy("customer_segment").agg(F.count("*").alias("n")).collect()})
    assert last == sum((Counter({r.to_segment: r.customers}) for r in moves if r.as_of == days[-1]), Counter())
