"""Hand-made edge cases for the column functions, cleaning, keys, windows and marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martsmith.functions.ids import hash_record_id
from martsmith.functions.parse import parse_decimal_text, parse_int_text, parse_timestamp_text
from martsmith.functions.text import strip_whitespace, title_case
from martsmith.operators.keys import hashed_keys, ordered_keys, ranked_within
from martsmith.operators.windows import fill_forward_backward, period_growth, quartile_tile
from martsmith.plans import cleaning, staging, warehouse


def test_title_case_matches_python(spark):
    texts = ["RED T-LIGHT 50'S", "  red t-light 50's  ", "SILVER ÉTAGÈRE", "a\tb", "DON'T-STOP9ME", "", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(title_case(strip_whitespace("s")).alias("t")).collect()]
    assert got == [t.strip().title() for t in texts]


def test_guarded_parsers_reject_loose_forms(spark):
    df = spark.createDataFrame([("+1",), ("1.0",), ("1e3",), (" 7 ",), ("-3",)], "s string")
    got = [r.q for r in df.select(parse_int_text("s").alias("q")).collect()]
    assert got == [1, None, None, 7, -3]
    unsigned = [r.q for r in df.select(parse_int_text("s", signed=False).alias("q")).collect()]
    assert unsigned == [None, None, None, 7, None]
    prices = spark.createDataFrame([("2.00005",), ("0.00004",), ("1,25",), (".5",), ("5.",)], "s string")
    got = [r.p for r in prices.select(parse_decimal_text("s", 12, 4).alias("p")).collect()]
    assert got == [Decimal("2.0001"), Decimal("0.0000"), None, None, None]


def test_timestamps_need_a_real_moment(spark):
    df = spark.createDataFrame(
        [("2023-02-30 10:00:00",), ("2022-12-01 15:38:00",), ("12/1/2022 15:38",), ("junk",), ("2022-12-01 15:38:60",)],
        "s string",
    )
    got = [r.t for r in df.select(parse_timestamp_text("s").alias("t")).collect()]
    assert got == [None, dt.datetime(2022, 12, 1, 15, 38), dt.datetime(2022, 12, 1, 15, 38), None, None]


def test_record_ids_match_known_hashes(spark):
    row = spark.sql(
        "SELECT '1001' a, 'A1' b, 'Red T-Light' c, 6 d, CAST('2010-12-01 08:26:00' AS TIMESTAMP_NTZ) e, "
        "CAST(2.55 AS DECIMAL(12,4)) f, 17 g, 'France' h, CAST(15.3 AS DECIMAL(14,4)) i"
    ).select(hash_record_id(*"abcdefghi").alias("id")).first()
    assert row.id == "a77a1c98d4079b124541a62e1f90335b"
    weekly = spark.sql("SELECT 'train' s, 1 st, 2 d, DATE'2010-02-05' dt").select(
        hash_record_id("s", "st", "d", "dt").alias("id")).first()
    assert weekly.id == "9a9b72a03c928023ca72369ed0c0660b"


def _invoice_raw(spark, rows):
    cols = "InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, " \
           "UnitPrice string, CustomerID string, Country string"
    return spark.createDataFrame(rows, cols)


def test_cancellation_is_case_sensitive_and_repeats_go(spark):
    base = ("A1", "MUG", "2", "2022-12-01 10:00:00", "1.50", "17", "France")
    raw = _invoice_raw(spark, [("C100", *base), ("c100", *base), ("101", *base), ("101", *base),
                               ("102", "A1", "   ", "2", "2022-12-01 10:00:00", "1.50", "17.0", " France ")])
    clean = cleaning.clean_invoice_lines(raw)
    got = sorted((r.invoice_no, r.description, r.customer_id, r.country) for r in clean.collect())
    assert got == [("101", "Mug", 17, "France"), ("102", "", 17, "France"), ("c100", "Mug", 17, "France")]
    staged = staging.stage_transactions(clean)
    assert sorted(r.invoice_no for r in staged.collect()) == ["101", "c100"]


def test_case_only_repeats_share_an_id(spark):
    line = ("100", "A1", "RED MUG", "2", "2022-12-01 10:00:00", "1.50", "17", "France")
    lower = ("100", "A1", "red mug", "2", "2022-12-01 10:00:00", "1.50", "17", "France")
    staged = staging.stage_transactions(cleaning.clean_invoice_lines(_invoice_raw(spark, [line, lower])))
    ids = [r.transaction_line_id for r in staged.collect()]
    assert len(ids) == 2 and ids[0] == ids[1]


def test_fill_forward_then_backward_within_store(spark):
    rows = [(1, 1, None), (1, 2, 210.0), (1, 3, None), (1, 4, 212.0), (1, 5, None), (2, 1, None), (2, 2, None)]
    df = spark.createDataFrame(rows, "store int, d int, cpi double")
    out = fill_forward_backward(df, ["store"], [F.col("d")], ["cpi"]).orderBy("store", "d")
    assert [r.cpi for r in out.collect()] == [210.0, 210.0, 210.0, 212.0, 212.0, None, None]


def test_ordered_keys_are_gap_free_in_binary_order(spark):
    df = spark.createDataFrame([(s,) for s in ["2", "10", "1", "b", "B", "a"]], "code string").repartition(3)
    out = ordered_keys(df, [F.col("code")], "k").orderBy("k")
    assert [(r.k, r.code) for r in out.collect()] == [(1, "1"), (2, "10"), (3, "2"), (4, "B"), (5, "a"), (6, "b")]


def test_hashed_keys_follow_group_then_hash(spark):
    import hashlib

    ids = [hashlib.md5(str(i).encode()).hexdigest() for i in range(300)]
    rows = [("b" if i % 3 else "a", h) for i, h in enumerate(ids)]
    df = spark.createDataFrame(rows, "g string, h string").repartition(7)
    out = hashed_keys(df, "g", "h", "k", prefix_len=2)
    got = [(r.g, r.h) for r in out.orderBy("k").collect()]
    assert got == sorted(rows)
    assert sorted(r.k for r in out.collect()) == list(range(1, 301))


def test_quartile_tiles_match_ntile(spark):
    for n in range(1, 14):
        df = spark.range(1, n + 1).withColumn("size", F.lit(n))
        tiles = [r.t for r in df.select(quartile_tile(F.col("id"), F.col("size")).alias("t")).orderBy("id").collect()]
        expected = [r.t for r in spark.range(1, n + 1).selectExpr("ntile(4) OVER (ORDER BY id) t").collect()]
        assert tiles == expected, n
    six = [r.t for r in spark.range(1, 7).select(quartile_tile(F.col("id"), F.lit(6)).alias("t")).collect()]
    assert six == [1, 1, 2, 2, 3, 4]


def test_ranks_within_group(spark):
    df = spark.createDataFrame([("a", 5), ("a", 9), ("b", 1), ("a", 7), ("b", 3)], "g string, v int")
    out = ranked_within(df, "g", [F.col("v").desc()], "r", size_col="n")
    assert sorted((r.g, r.v, r.r, r.n) for r in out.collect()) == [
        ("a", 5, 3, 3), ("a", 7, 2, 3), ("a", 9, 1, 3), ("b", 1, 2, 2), ("b", 3, 1, 2)]


def test_growth_skips_gaps_and_zero(spark):
    rows = [("s", dt.date(2023, 1, 1), Decimal("100.00")), ("s", dt.date(2023, 3, 1), Decimal("150.00")),
            ("s", dt.date(2023, 4, 1), Decimal("0.00")), ("s", dt.date(2023, 5, 1), Decimal("50.00"))]
    df = spark.createDataFrame(rows, "src string, m date, rev decimal(16,2)")
    out = period_growth(df, "src", "m", "rev", "prev", "g").orderBy("m")
    assert [r.g for r in out.collect()] == [None, Decimal("50.00"), Decimal("-100.00"), None]


def test_store_keys_order_references_as_text(spark):
    stores = spark.createDataFrame([(1, "A", 100), (2, "B", 200), (10, "C", 300)],
                                   "store_id int, store_type string, store_size int")
    dim = warehouse.dim_store(stores)
    got = {r.store_reference: r.store_key for r in dim.collect()}
    assert got == {"ONLINE_CHANNEL": 1, "1": 2, "10": 3, "2": 4}


def test_most_frequent_label_ties_go_to_smallest(spark):
    rows = [("A1", "Blue Mug"), ("A1", "Blue Mug"), ("A1", "Azure Mug"), ("A1", "Azure Mug"), ("B2", "X")]
    tx = spark.createDataFrame(rows, "stock_code string, product_description string")
    ws = spark.createDataFrame([], "department_id int")
    dim = warehouse.dim_product(tx, ws)
    assert {r.product_code: r.product_name for r in dim.collect()} == {"A1": "Azure Mug", "B2": "X"}


def test_calendar_attributes(spark):
    tx = spark.createDataFrame([(dt.date(2011, 1, 2),)], "invoice_date date")
    ws = spark.createDataFrame([], "sales_date date")
    ft = spark.createDataFrame([], "feature_date date")
    row = warehouse.dim_date(tx, ws, ft).first()
    assert (row.date_key, row.day_of_week, row.day_name, row.week_of_year, row.year, row.is_weekend) == \
        (20110102, 7, "Sunday", 52, 2011, True)


def test_empty_inputs_keep_fallback_members(spark):
    tx = spark.createDataFrame([], "customer_id int, country string, invoice_date date")
    assert [r.customer_reference for r in warehouse.dim_customer(tx).collect()] == ["UNKNOWN"]
    stores = spark.createDataFrame([], "store_id int, store_type string, store_size int")
    assert [r.store_reference for r in warehouse.dim_store(stores).collect()] == ["ONLINE_CHANNEL"]
    ws = spark.createDataFrame([], "sales_date date")
    ft = spark.createDataFrame([], "feature_date date")
    assert warehouse.dim_date(tx, ws, ft).count() == 0


def test_markdowns_floor_and_malformed_rows(spark):
    raw = spark.createDataFrame(
        [(1, "2020-02-07", "40.00", "2.500", None, "-5", "1", "1", "1", "200.0", "5.0", "TRUE"),
         (1, "2020-02-14", "41.00", "2.500", "abc", "1", "1", "1", "1", "200.0", "5.0", "FALSE")],
        "Store bigint, Date string, Temperature string, Fuel_Price string, MarkDown1 string, MarkDown2 string, "
        "MarkDown3 string, MarkDown4 string, MarkDown5 string, CPI string, Unemployment string, IsHoliday string",
    )
    staged = staging.stage_features(cleaning.clean_store_features(raw)).collect()
    assert len(staged) == 1
    assert (staged[0].markdown_1, staged[0].markdown_2) == (Decimal("0.00"), Decimal("0.00"))
