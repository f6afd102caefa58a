"""Product return rates and basket value by weekday on built rows with
known answers: returns without sales, zero quantities, lines outside the
period, products and stores that are NULL, and a receipt whose lines fall
on two weekdays."""

import datetime as dt
from decimal import Decimal as D

from tillbook.operators.reports import basket_value_by_weekday, material_return_rate
from tillbook.schemas import BILLS_HEAD, BILLS_ITEM

d = dt.date
START, END = d(2021, 1, 1), d(2021, 2, 28)


def line(bill, item, material, qty, amount, day):
    return (bill, item, material, qty, None, None, amount, day)


def test_return_rate_sets_returned_units_against_sold_units(spark):
    items = spark.createDataFrame([
        line(1, 1, 1, 5, D("50.00"), d(2021, 1, 4)),
        line(2, 1, 1, -2, D("-20.00"), d(2021, 1, 6)),
        line(3, 1, 1, 3, D("30.00"), d(2021, 3, 1)),  # after the period
        line(4, 1, 2, -1, D("-7.50"), d(2021, 2, 1)),  # returned, never sold
        line(5, 1, 3, 4, D("8.00"), d(2021, 2, 2)),
        line(5, 2, 3, 0, D("0.00"), d(2021, 2, 2)),
        line(6, 1, None, -9, D("-9.00"), d(2021, 1, 9))], BILLS_ITEM)
    got = {r.material: tuple(r)[1:] for r in material_return_rate(items, START, END).collect()}
    assert got == {1: (5, 2, D("20.00"), 0.4), 2: (0, 1, D("7.50"), None),
                   3: (4, 0, D("0.00"), 0.0)}


def test_basket_value_by_weekday_counts_receipts_per_weekday_of_their_lines(spark):
    monday, tuesday, sunday = d(2021, 1, 4), d(2021, 1, 5), d(2021, 1, 10)
    items = spark.createDataFrame([
        line(1, 1, 1, 1, D("10.00"), monday), line(1, 2, 2, 1, D("20.00"), monday),
        line(1, 3, 3, 1, D("3.00"), tuesday),  # the same receipt, a day later
        line(2, 1, 1, 1, D("5.00"), monday),
        line(3, 1, 1, 1, D("7.00"), sunday),
        line(4, 1, 1, 1, D("1.00"), monday),   # head without a store
        line(5, 1, 1, 1, D("2.00"), d(2021, 3, 1))], BILLS_ITEM)
    heads = spark.createDataFrame([(1, "A", monday), (2, "A", monday), (3, "A", sunday),
                                   (4, None, monday), (5, "A", d(2021, 3, 1))], BILLS_HEAD)
    got = {(r.plant, r.weekday): tuple(r)[2:]
           for r in basket_value_by_weekday(items, heads, START, END).collect()}
    assert got == {("A", 1): (2, 3, D("35.00"), D("17.50"), D("1.50")),
                   ("A", 2): (1, 1, D("3.00"), D("3.00"), D("1.00")),
                   ("A", 7): (1, 1, D("7.00"), D("7.00"), D("1.00"))}
