"""Returns, name periods and similar names against plain versions. All lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from martsmith import datasets
from martsmith.plans import product_names, returns
from tests.conftest import data_dir

DAY = dt.datetime(2023, 1, 1)
LINES = "customer_id int, stock_code string, invoice_no string, invoice_timestamp timestamp_ntz, unit_price decimal(12,4), quantity int"


def unit_by_unit(bought: list[tuple], returned: list[tuple]) -> Counter:
    """Every returned unit looks for the earliest free one."""
    free = [[*line, line[5]] for line in sorted(bought, key=lambda r: (r[3], r[2], r[4]))]
    found = Counter()
    for customer, code, invoice, at, _, units in sorted(returned, key=lambda r: (r[3], r[2])):
        for _ in range(units):
            line = next((f for f in free if f[:2] == [customer, code] and f[3] < at and f[6]), None)
            if line:
                line[6] -= 1
            found[customer, code, invoice, at, *((line[2], line[3], line[4]) if line else (None,) * 3)] += 1
    return found


def test_returned_units_take_the_earliest_unit_bought_before(spark):
    pick = random.Random(2)

    def lines(n: int, prefix: str) -> list[tuple]:
        return [(pick.randint(1, 4), pick.choice("AaB"), f"{prefix}{pick.randint(1, 9)}", DAY + dt.timedelta(days=pick.randint(0, 12)),
                 Decimal(pick.randint(1, 3)), pick.randint(1, 5)) for _ in range(n)]

    bought, returned = lines(120, ""), lines(80, "C")
    found = returns.match_returns(spark.createDataFrame(bought, LINES), spark.createDataFrame(returned, LINES)).collect()
    assert {tuple(r)[:-1]: r["units"] for r in found} == dict(unit_by_unit(bought, returned))
    assert len(found) == len({tuple(r)[:-1] for r in found})


def test_all_returned_units_are_listed(spark):
    folder = data_dir("sf0.001")
    matched = datasets.match_returns_to_sales(spark, folder)
    assert matched.where("purchase_invoice_no is not null").count() > 0
    assert matched.where("purchase_timestamp >= return_timestamp or units <= 0 or return_invoice_no not like 'C%'").count() == 0


def test_name_periods(spark):
    months = {(2023, 1): "AAB", (2023, 3): "BB", (2023, 4): "AC", (2023, 5): "A"}
    rows = [("x", dt.date(y, m, 9 + i), name, Decimal("1.0050")) for (y, m), names in months.items() for i, name in enumerate(names)]
    rows += [("X", dt.date(2023, 1, 1), "Z", Decimal("1.0000"))]
    sales = spark.createDataFrame(rows, "stock_code string, invoice_date date, product_description string, sales_amount decimal(22,4)")
    history = product_names.product_history(sales)
    assert sorted(map(tuple, history.collect())) == [
        ("X", 1, "Z", dt.date(2023, 1, 1), None, True, 1, Decimal("1.00")),
        ("x", 1, "A", dt.date(2023, 1, 1), dt.date(2023, 2, 28), False, 3, Decimal("3.02")),
        ("x", 2, "B", dt.date(2023, 3, 1), dt.date(2023, 3, 31), False, 2, Decimal("2.01")),
        ("x", 3, "A", dt.date(2023, 4, 1), None, True, 3, Decimal("3.02"))]
    named = product_names.with_name_of_the_time(sales, history).collect()
    assert len(named) == len(rows)
    assert {r["product_name"] for r in named if r["invoice_date"].month == 3} == {"B"}


def pieces(name: str) -> set[str]:
    name = " ".join(name.lower().split())
    return {name[i : i + 3] for i in range(max(len(name) - 2, 1))}


def test_similar_names_are_those_that_comparing_all_finds(spark):
    pick = random.Random(3)
    words = ["Small", "Large", "Notebook", "Candle", "Red", "Été", "Xl", "Box", "Of"]
    names = ["Small Notebook", "Small Notebook Xl", " small  notebook", "Ab", "ab ", "A", ""]
    names += [" ".join(pick.choices(words, k=pick.randint(1, 6))) + pick.choice(["", "s", "!"]) for _ in range(400)]
    rows = [(f"{i:03d}", name, "product") for i, name in enumerate(names)] + [("9", "Small Notebook", "department")]
    found = product_names.similar_products(spark.createDataFrame(rows, "product_code string, product_name string, product_level string")).collect()
    own = {code: pieces(name) for code, name, level in rows if level == "product"}
    expected = {}
    for code, mine in own.items():
        near = [(-len(mine & p) / len(mine | p), other) for other, p in own.items() if other != code and 10 * len(mine & p) >= 8 * len(mine | p)]
        if near:
            expected[code] = (len(near), min(near)[1], -min(near)[0])
    assert {r["product_code"]: tuple(r)[2:] for r in found} == expected
    assert {r["product_code"] for r in found} >= {"000", "001", "002"}
