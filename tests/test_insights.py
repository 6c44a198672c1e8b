"""Basket rules and stock-out periods against their SQL statement and small cases."""

import datetime as dt

import pytest

from shoplake.plans import baskets, stockouts
from tests.conftest import assert_same, data_dir, duck_over


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_basket_rules_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(baskets.basket_rules(spark, folder), duck_over(folder), baskets.BASKET_RULES_SQL)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stockouts_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(stockouts.stockout_lost_sales(spark, folder), duck_over(folder), stockouts.STOCKOUT_LOST_SALES_SQL)


def test_a_share_equal_to_the_least_support_is_enough(spark):
    rows = [(1, 7), (1, 8), (2, 7), (2, 8), (2, 9), *[(n, 7) for n in range(3, 21)]]
    items = spark.createDataFrame(rows, "order_id int, product_id int")
    rules = {(r.antecedent, r.consequent): r for r in baskets.association_rules(items, 0.1).collect()}
    assert set(rules) == {(7, 8), (8, 7)}
    assert (rules[8, 7].n_orders, rules[8, 7].confidence, rules[7, 8].confidence) == (2, 1.0, 0.1)
    assert rules[8, 7].lift == rules[7, 8].lift == 1.0


def test_a_feed_gap_does_not_end_a_stockout(spark):
    def day(n):
        return dt.date(2026, 4, n)

    covered = spark.createDataFrame([(day(d), i) for i, d in enumerate((1, 2, 5, 6), 1)], "date date, position int")
    history = spark.createDataFrame([(7, day(2)), (7, day(5)), (7, day(3)), (8, day(1)), (8, day(6))], "product_id int, date date")
    fct = spark.createDataFrame(
        [(7, 6, day(1)), (7, 1, day(2)), (7, 50, day(3)), (7, None, day(1)), (None, 9, day(1))],
        "product_id int, quantity int, order_date date",
    )
    got = sorted(tuple(r) for r in stockouts.lost_sales(fct, history, covered).collect())
    assert got == [
        (7, day(2), day(5), 2, 1, 6.0, 5.0),
        (8, day(1), day(1), 1, 0, 0.0, 0.0),
        (8, day(6), day(6), 1, 0, 0.0, 0.0),
    ]
