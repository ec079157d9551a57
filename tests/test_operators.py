"""Edge cases of single operators, on small made-up inputs."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from basketworks import schemas
from basketworks.operators import cleanse, constraints, merge, model, prepare, quality, reports
from basketworks.functions.text import first_words
from tests.fixtures import line


def one_col(spark, values, name="x", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_gift_tag_any_case(spark):
    df = spark.createDataFrame([(1, "[QUÀ TẶNG] Mini Mask"), (2, "Gift Box"), (3, None), (4, "x [gift] ")], "order_id long, product_name string")
    gifts = prepare.gift_rows(df).collect()
    assert [(r.order_id, r.gift_name) for r in gifts] == [(1, "Mini Mask"), (4, "x")]
    assert sorted(r.order_id for r in prepare.product_rows(df).collect()) == [2, 3]


def test_referral_origin_and_channel(spark):
    urls = ["https://m.facebook.com/a b?q=1", "https://example.com/facebook", "facebook.com/x", None,
            "https://google.facebook.example/", " HTTP://User@Shop.Example:8080/x ", "//cdn.example/x"]
    df = one_col(spark, urls).select(prepare.referral_origin("x").alias("o")).select("o", prepare.classify_channel("o").alias("c"))
    got = [(r.o, r.c) for r in df.collect()]
    assert got == [
        ("https://m.facebook.com/", "facebook"), ("https://example.com/", "other"), (None, "none"), (None, "none"),
        ("https://google.facebook.example/", "facebook"), ("http://User@Shop.Example:8080/", "other"),
        ("://cdn.example/", "other"),
    ]


def test_traffic_source_resolution(spark):
    df = spark.createDataFrame([("fb", "google"), ("Facebook", "none"), (None, "instabio"), ("Zalo OA", "other"), ("Referral", "facebook")], "d string, c string")
    got = [r[0] for r in df.select(prepare.resolve_traffic_source("d", "c")).collect()]
    assert got == ["Facebook", "Direct", "Social", "Affiliate", "Affiliate"]


def test_test_accounts(spark):
    emails = ["Tester@example.com", "a@test.example", "attest@example.com", None, " test@x.example", "x@contest.example"]
    kept = [r.customer_email for r in prepare.drop_test_accounts(one_col(spark, emails, "customer_email")).collect()]
    assert kept == ["attest@example.com", None, " test@x.example", "x@contest.example"]


def test_taxonomy_lookup_ignores_case_and_spacing(spark):
    taxonomy = spark.createDataFrame([("Red Lip Tint 5ml", "Makeup", "Lips"), ("Kem d’Or", "Skincare", "Face")], schemas.TAXONOMY)
    names = one_col(spark, [" RED  lip\tTint 5ml", "Kem d'Or", None], "product_name").withColumn("product_category", F.lit("x"))
    got = [(r.product_category, r.sub_category) for r in prepare.apply_taxonomy(names, taxonomy).collect()]
    assert got == [("Makeup", "Lips"), ("Khác", "Khác"), ("Khác", "Khác")]


def test_amount_received_by_status(spark):
    rows = [line(1, "A", 100, order_status=None, discount_amount=-10.0), line(2, "A", 100, order_status="Hủy"),
            line(3, "A", 100, order_status="Đã hủy", discount_amount=-10.0)]
    silver = cleanse.silver_transactions(spark.createDataFrame(rows, schemas.TRANSACTION_FEED))
    got = sorted((r.order_id, r.amount_received) for r in silver.collect())
    assert got == [(1, Decimal("0.00")), (2, Decimal("0.00")), (3, Decimal("90.00"))]


def test_best_line_does_not_depend_on_partitioning(spark):
    rows = [line(1, "A", 100, version=f"v{i}", payment_method=p) for i, p in enumerate(["COD", "Card", "Wallet", None])]
    df = spark.createDataFrame(rows, schemas.TRANSACTION_FEED)
    winners = {tuple(cleanse.silver_transactions(df.repartition(n)).first()) for n in (1, 3, 7)}
    assert len(winners) == 1
    # Version comes before payment method in feed order, so the smallest version wins the tie.
    assert next(iter(winners))[schemas.SILVER_TRANSACTION_COLUMNS.index("version")] == "v0"


def test_region_parsing(spark):
    got = [r[0] for r in one_col(spark, ["A-B – C", "A - B", "A", None, " – X"]).select(model.region_of("x")).collect()]
    assert got == ["A-B", "A", "A", None, ""]


def test_calendar_rows(spark):
    days = spark.createDataFrame([(datetime.date(2020, 2, 27), ), (datetime.date(2020, 3, 1),)], "date date")
    silver = days.withColumn("order_id", F.lit(1))
    cal = model.dim_date(silver)
    assert cal.count() == 4
    jan = model.calendar_rows(spark.createDataFrame([(datetime.date(2021, 1, 3),)], "date date")).first()
    assert (jan.date_id, jan.quarter_name, jan.month_name, jan.week_day, jan.week_day_name) == (20210103, "Q1", "January", 1, "Sunday")


def test_upsert_ignores_null_to_blank(spark):
    spec = model.CUSTOMER
    previous = spark.createDataFrame([(1, "a@x.example", None), (2, "b@x.example", "Bee")], model.GOLD_SCHEMAS["dim_customer"])
    incoming = spark.createDataFrame([("A@x.example", ""), ("b@x.example", "Bea"), ("c@x.example", "Cee")], "customer_email string, customer_name string")
    merged = sorted(tuple(r) for r in merge.upsert(previous, incoming, spec, {"customer_name": "text"}).collect())
    assert merged == [(1, "a@x.example", None), (2, "b@x.example", "Bea"), (3, "c@x.example", "Cee")]


def test_insert_only_keeps_ids_and_appends_in_key_order(spark):
    previous = spark.createDataFrame([(5, "Makeup")], model.GOLD_SCHEMAS["dim_category"])
    incoming = spark.createDataFrame([("skincare",), ("MAKEUP",), ("Body",)], "category_name string")
    merged = sorted(tuple(r) for r in merge.insert_new(previous, incoming, model.CATEGORY).collect())
    assert merged == [(5, "Makeup"), (6, "Body"), (7, "skincare")]


def test_assign_keys_dense_under_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    ids = df.transform(lambda d: merge.assign_keys(d, [F.col("k")], "id", 10)).collect()
    assert sorted(r.id for r in ids) == list(range(11, 5011))
    assert all(r.id == r.k + 11 for r in ids)


def test_label_keeps_first_three_words(spark):
    names = ["Red Lip\tTint  5ml", "Hair Oil", "  ", "A B C D"]
    got = [r[0] for r in one_col(spark, names).select(first_words("x")).collect()]
    assert got == ["Red Lip Tint", "Hair Oil", "", "A B C D"]


def test_formula_check_null_discount(spark):
    rows = [line(1, "A", 100, total_invoice=90.0, discount_amount=-10.0), line(2, "A", 100, total_invoice=100.0, discount_amount=None),
            line(3, "A", 100, total_invoice=50.0, discount_amount=0.0)]
    got = quality.formula_check(spark.createDataFrame(rows, schemas.TRANSACTION_FEED)).first()
    assert tuple(got) == (3, 1, 1, 50.0)


def test_hot_key_keeps_the_best_line(spark):
    # Made-up feed: one (order, product) line repeated many times, plus one better copy.
    base = spark.createDataFrame([line(1, "Hot Item", 100)], schemas.TRANSACTION_FEED)
    copies = base.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), 20000))).drop("_copy").unionByName(
        spark.createDataFrame([line(1, " hot item ", 150, version="v9")], schemas.TRANSACTION_FEED)
    )
    best = cleanse.silver_transactions(copies.repartition(16)).collect()
    assert [(r.revenue, r.version, r.product_name) for r in best] == [(Decimal("150.00"), "v9", "hot item")]


def test_average_price_of_large_amounts(spark):
    lines = [(1, 1, 1, Decimal(9 * 10**15)), (2, 1, 1, Decimal(9 * 10**15)), (3, 2, 1, Decimal(2 * 10**12)), (4, 2, 0, Decimal(5))]
    fact = spark.createDataFrame(lines, "order_id long, product_id long, quantity long, revenue decimal(18,2)")
    got = {r.product_id: (r.line_count, r.average_price) for r in reports.average_price({"fact_order_line": fact}).collect()}
    assert got == {1: (2, 9e15), 2: (2, 2e12)}


def test_each_broken_reference_counts(spark):
    gold = {t: model.empty(spark, t) for t in model.GOLD_SCHEMAS}
    gold["fact_gift"] = spark.createDataFrame([(1, 5, 6), (2, None, 7)], "fact_gift_id long, order_id long, gift_id long")
    counts = {(r["table"], r["check"]): r["violations"] for r in constraints.constraint_violations(gold).collect()}
    assert counts["fact_gift", "foreign_key"] == 3


def test_a_null_revenue_ties_with_zero(spark):
    rows = [line(1, "A", None, version="v2"), line(1, "A", 0, version="v1")]
    best = cleanse.keep_best_lines(spark.createDataFrame(rows, schemas.TRANSACTION_FEED)).collect()
    assert [r.version for r in best] == ["v1"]
