"""Returned goods and expected subscriber revenue, against reference SQL and one-by-one matching."""

import datetime as dt
import random

import pytest

from tests.conftest import assert_matches_sql
from tillcast.plans import customers_sql as sql
from tillcast.plans import retention, returns


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job, want", [
    (returns.retail_returns_match, sql.RETAIL_RETURNS_SQL),
    (retention.subscriber_value, sql.SUBSCRIBER_VALUE_SQL)])
def test_job_matches_reference_sql(spark, request, folder, job, want):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), want, tables_dir)


def one_by_one(lines):
    """Takes back unit after unit: [gross, returned units, returned value, unmatched] per customer."""
    totals, bought = {}, {}
    order = lambda r: (r[3], r[2] < 0)
    for invoice, code, quantity, at, price, customer in sorted(lines, key=order):
        if customer is None or quantity == 0:
            continue
        units = bought.setdefault((customer, code.strip().lower()), [])
        if quantity > 0 and not (invoice or "").startswith("C"):
            totals.setdefault(customer, [0.0, 0, 0.0, 0])[0] += quantity * price
            units += [(at, price)] * quantity
        elif quantity < 0 and (invoice or "")[:1] in ("C", "c"):
            total = totals.setdefault(customer, [0.0, 0, 0.0, 0])
            for _ in range(-quantity):
                if units:
                    last = max(units)
                    units.remove(last)
                    total[1] += 1
                    total[2] += last[1]
                else:
                    total[3] += 1
    return totals


@pytest.mark.parametrize("seed", range(3))
def test_returns_match_unit_by_unit(spark, seed):
    # Made-up lines of few items over four months, with equal times, repeated lines and unknown customers.
    draw = random.Random(seed)
    lines = [(draw.choice(["1", "2", None, "C3", "c4", "C5"]), draw.choice(["a", " A", "b"]), draw.randint(-4, 4),
              dt.datetime(2024, draw.randint(1, 4), draw.randint(1, 3)), float(draw.randint(1, 5)),
              draw.choice([1, 1, 1, 2, None])) for _ in range(400)]
    df = spark.createDataFrame(lines, "invoice string, stock_code string, quantity long, invoice_date timestamp_ntz, "
                                      "price double, customer_id long")
    got = {r.customer_id: [r.gross_value, r.returned_units, r.returned_value, r.unmatched_units]
           for r in returns.net_customer_value(df).collect()}
    assert got == one_by_one(lines) and any(v[1] for v in got.values()) and any(v[3] for v in got.values())


def test_chances_beyond_the_longest_stay(spark):
    # Made-up subscribers: of three who reached month 1 one left in it; nobody stayed longer than 2 months.
    rows = [("a", 1, "Yes"), ("a", 1, "No"), ("a", 2, "No"), ("b", 0, "No")]
    got = {(r.contract, r.tenure): (r.p_stay, r.paid_months) for r in retention.chances_to_stay(
        spark.createDataFrame(rows, "contract string, tenure long, churn string"), months=2).collect()}
    later = 1 - 1 / 7
    assert got == {("a", 1): pytest.approx((later, 1 + later)), ("b", 0): (1.0, 2.0),
                   ("a", 2): pytest.approx((later ** 2, later + later ** 2))}
