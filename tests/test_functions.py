"""Scalar column functions: lenient numbers, UTC calendar parts, labels and cent shares."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from martflow.functions.json import is_json_object, lenient_decimal, lenient_long, member_json, utc_timestamp
from martflow.functions.labels import age_group, gender_name
from martflow.functions.money import share_cents
from martflow.functions.time import utc_date_from_millis, utc_hour_from_millis


def test_lenient_long_accepts_numbers_and_digit_strings(spark):
    df = spark.createDataFrame([("7",), ("-3",), ("x",), ("2x",), ("",), (None,), ("7.0",), ("99999999999999999999",)],
                               "t string")
    got = [r[0] for r in df.select(lenient_long(F.col("t"))).collect()]
    assert got == [7, -3, None, None, None, None, None, None]


def test_member_json_keeps_quotes_of_strings(spark):
    df = spark.createDataFrame([('{"id":"7"}',), ('{"id":7}',), ('{"id":"x"}',), ("{}",)], "p string")
    got = [tuple(r) for r in df.select(member_json(F.col("p"), "id"), lenient_long(F.get_json_object("p", "$.id")))
           .collect()]
    assert got == [('"7"', 7), ("7", 7), ('"x"', None), (None, None)]


def test_lenient_decimal_rejects_nan_and_text(spark):
    df = spark.createDataFrame([("12.50",), ("NaN",), ("",), ("0",), ("abc",)], "t string")
    got = [r[0] for r in df.select(lenient_decimal(F.col("t"))).collect()]
    assert [str(g) if g is not None else None for g in got] == ["12.50", None, None, "0.00", None]


def test_utc_parts_of_epoch_millis(spark):
    df = spark.createDataFrame([(1597319770000,), (0,), (-1,)], "ts long")
    got = [tuple(r) for r in df.select(utc_date_from_millis(F.col("ts")), utc_hour_from_millis(F.col("ts"))).collect()]
    assert got == [(date(2020, 8, 13), "11"), (date(1970, 1, 1), "00"), (date(1969, 12, 31), "23")]


def test_utc_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([("2026-03-09 19:29:28",), ("bad",)], "t string")
        got = [r[0] for r in df.select(F.unix_seconds(utc_timestamp(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1773084568, None]


def test_age_bands_at_fixed_date(spark):
    as_of = date(2026, 3, 16)
    born = [as_of - timedelta(days=d) for d in (7664, 7665, 11314, 11315)] + [None]
    df = spark.createDataFrame([(b,) for b in born], "b date")
    got = [r[0] for r in df.select(age_group(F.col("b"), as_of.isoformat())).collect()]
    assert got == ["20 and under", "21 to 30", "21 to 30", "over 30", None]


def test_gender_names(spark):
    df = spark.createDataFrame([("F",), ("M",), (None,), ("f",), ("U",), ("F ",)], "g string")
    got = [r[0] for r in df.select(gender_name(F.col("g"))).collect()]
    assert got == ["female", "male", "male", "male", "male", "male"]


def test_share_rounds_half_away_from_zero(spark):
    rows = [(4000, 10000, 12000), (1010, 2500, 3030), (1, 1, 2), (-1, 1, 2), (500, 700, 0)]
    df = spark.createDataFrame(rows, "g long, f long, o long")
    got = [int(r[0]) for r in df.select(share_cents(F.col("g"), F.col("f"), F.col("o"))).collect()]
    assert got == [3333, 833, 1, -1, 0]


def test_long_ids_and_large_prices_survive(spark):
    texts = spark.createDataFrame([('{"id":1234567890123456789,"price":12345678.90}',),
                                   ('{"id":"12345678901234567890","price":"1.5"}',)], "value string")
    parsed = texts.select(F.from_json("value", "id string, price string").alias("j"))
    got = parsed.select(lenient_long(F.col("j.id")), lenient_decimal(F.col("j.price"))).collect()
    assert [(r[0], str(r[1])) for r in got] == [(1234567890123456789, "12345678.90"), (None, "1.50")]


def test_json_objects_are_told_from_other_text(spark):
    cases = {'{"common":"x"}': True, ' {"a":1} ': True, '{"a":1} trailing': False, "{'a':1}": False, "[1]": False,
             '{"a":1},{"b":2}': False, '{"a":': False, "": False, "7": False}
    rows = spark.createDataFrame([(k,) for k in cases], "value string")
    assert {r[0]: bool(r[1]) for r in rows.select("value", is_json_object(F.col("value"))).collect()} == cases
