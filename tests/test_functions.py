"""Column functions: price parsing, formats, exact rounding, day numbers, hash keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.dates import age_years, epoch_days_to_date, truncated_age
from ledgerline.functions.keys import hash_key
from ledgerline.functions.numeric import half_up_mean
from ledgerline.functions.prices import parse_price, price_format
from ledgerline.functions.text import fold_name


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_price_accepts_plain_decimals_only(spark):
    raw = ["123,45", " 123,4 ", "123", "12.5", "\t7,00\n", "n/a", "-", "", "1 234,50", "12,50,0", "1,234", None, "+5", "1e5"]
    got = [x[0] for x in one_column(spark, raw).select(parse_price("v")).collect()]
    assert got == [Decimal("123.45"), Decimal("123.40"), Decimal("123.00"), Decimal("12.50"), Decimal("7.00"),
                   None, None, None, None, None, None, None, None, None]


def test_signed_parsing_accepts_a_sign(spark):
    got = [x[0] for x in one_column(spark, ["-5,5", "+2"]).select(parse_price("v", signed=True)).collect()]
    assert got == [Decimal("-5.50"), Decimal("2.00")]


def test_price_format_classes(spark):
    raw = [None, "  ", "1,25", "1.5", "12", " 1,25", "n/a", "1 234,5", "1,2,3"]
    got = [x[0] for x in one_column(spark, raw).select(price_format("v")).collect()]
    assert got == ["null", "empty", "comma", "point", "integer", "padded", "unparseable", "unparseable", "unparseable"]


def test_half_up_mean_is_exact_past_many_rows(spark):
    # 10001 rows whose mean is 0.004999..., which a pre-rounded quotient would turn into 0.01.
    df = spark.createDataFrame([(Decimal("0.01"),)] * 5000 + [(Decimal("0.00"),)] * 5001, "v decimal(18,2)")
    got = df.agg(half_up_mean(F.sum("v"), F.count("v")).alias("m")).first()["m"]
    assert got == Decimal("0.00")
    df2 = spark.createDataFrame([(Decimal("45.12"),), (Decimal("45.13"),)], "v decimal(18,2)")
    assert df2.agg(half_up_mean(F.sum("v"), F.count("v"))).first()[0] == Decimal("45.13")


def test_epoch_days_and_ages(spark):
    df = one_column(spark, [0, -1, 3653, -3653, 19417, None], "bigint")
    got = df.select(epoch_days_to_date(F.col("v")), truncated_age(F.col("v")), age_years(F.col("v"))).collect()
    assert [g[0] for g in got] == [dt.date(1970, 1, 1), dt.date(1969, 12, 31), dt.date(1980, 1, 2),
                                   dt.date(1960, 1, 1), dt.date(2023, 3, 1), None]
    assert [g[1] for g in got] == [53, 53, 43, 63, 0, None]
    assert abs(got[0][2] - 19417 / 365.25) < 1e-12


def test_negative_age_truncates_toward_zero(spark):
    df = one_column(spark, [19417 + 400], "bigint")
    assert df.select(truncated_age(F.col("v"))).first()[0] == -1


def test_hash_key_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a", "", "b")], "x string, y string, z string")
    keys = [r[0] for r in df.select(hash_key("x", "y", "z")).collect()]
    assert len(set(keys)) == 3
    assert all(len(k) == 64 for k in keys)


def test_fold_name(spark):
    got = [x[0] for x in one_column(spark, ["  Alpha ", "ALPHA", "Горверск ", "ГОРВЕРСК"]).select(fold_name(F.col("v"))).collect()]
    assert got == ["alpha", "alpha", "горверск", "горверск"]
