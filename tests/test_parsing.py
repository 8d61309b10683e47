"""Field, number, time and token rules, checked on rows built here."""

import datetime

import pytest
from pyspark.sql import functions as F

from rillet.functions import (code_points, double_text, email_is_valid, java_trim, parse_double,
                              parse_int, parse_local_datetime, split_fields, trimmed_fields, word_tokens)
from rillet.operators.ingest import ingest_card, ingest_taxi


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,fields", [
    ("a,b,c", ["a", "b", "c"]),
    ("a,b,c,", ["a", "b", "c"]),          # a trailing empty field is dropped
    ("a,,c,,,", ["a", "", "c"]),          # inner empty fields stay
    ("", [""]),                            # an empty line is one empty field
    ("a, b ,c ", ["a", " b ", "c "]),      # spaces are not empty fields
])
def test_split_fields_drops_trailing_empty_fields(spark, text, fields):
    assert one(spark, split_fields(F.col("v")), text) == fields


@pytest.mark.parametrize("text", ["a,b c,d", " a,b", "a\t,b", "a, b", "a,b\n", "\x00", "a,,b", "a, ,b, ", "", ",", " ", "a\x01 ,b", None])
def test_trimmed_fields_are_the_fields_trimmed_one_by_one(spark, text):
    fields = split_fields(F.col("v"))
    same = trimmed_fields(F.col("v"), fields).eqNullSafe(F.transform(fields, lambda field: java_trim(field)))
    assert one(spark, same, text) is True


@pytest.mark.parametrize("ingest,columns", [
    (ingest_taxi, ["line_id", "source_file", "line_no", "line"]),
    (ingest_card, ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value"]),
])
def test_the_jvm_compiles_all_code_of_an_ingest(spark, ingest, columns):
    rows = spark.range(1).select(*[F.col("id").cast("string").alias(name) for name in columns])
    stages = ingest(rows).accepted._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000


def test_java_trim_removes_control_characters(spark):
    assert one(spark, java_trim(F.col("v")), "\t \x01 x y\x00 \n") == "x y"


@pytest.mark.parametrize("text,value", [
    ("36", 36.0), (" 85", 85.0), ("1e2", 100.0), ("-25.10", -25.1), ("+5", 5.0), (".5", 0.5),
    ("5.", 5.0), ("Infinity", float("inf")), ("-Infinity", float("-inf")),
    ("47q", None), ("", None), ("N/A", None), ("abc", None), ("1,000", None), ("inf", None),
    ("nan", None), ("0x1p3", None),
])
def test_parse_double_accepts_decimal_text_only(spark, text, value):
    assert one(spark, parse_double(F.col("v")), text) == value


def test_parse_double_nan(spark):
    got = one(spark, parse_double(F.col("v")), "NaN")
    assert got != got


@pytest.mark.parametrize("text,value", [
    ("1", 1), ("-7", -7), ("+3", 3), ("007", 7), ("1.0", None), ("", None), ("2147483648", None),
])
def test_parse_int(spark, text, value):
    assert one(spark, parse_int(F.col("v")), text) == value


@pytest.mark.parametrize("amount,text", [
    (38.36, "42.196000000000005"), (53.06, "58.36600000000001"), (100.0, "110.00000000000001"),
    (20.0, "22.0"), (1e7 / 1.1, "1.0E7"), (float("inf"), "Infinity"), (float("nan"), "NaN"),
])
def test_double_text_matches_java(spark, amount, text):
    expr = double_text(F.col("v") * F.lit(1.1))
    assert one(spark, expr, amount, "v double") == text


@pytest.mark.parametrize("text,value", [
    ("2023-01-01 00:26:10", datetime.datetime(2023, 1, 1, 0, 26, 10)),
    ("2023-02-30 10:00:00", datetime.datetime(2023, 2, 28, 10, 0, 0)),   # day clamped
    ("2024-02-31 10:00:00", datetime.datetime(2024, 2, 29, 10, 0, 0)),   # leap year
    ("2023-12-31 24:00:00", datetime.datetime(2024, 1, 1, 0, 0, 0)),     # next-day midnight
    ("2023-01-01T00:26:10", None), ("2023-01-32 00:00:00", None), ("2023-13-01 00:00:00", None),
    ("2023-01-01 24:00:01", None), ("2023-1-01 00:00:00", None), ("", None),
])
def test_smart_local_datetime(spark, text, value):
    assert one(spark, parse_local_datetime(F.col("v")), text) == value


def test_strict_local_datetime_rejects_adjustments(spark):
    strict = parse_local_datetime(F.col("v"), sep="T", smart=False)
    assert one(spark, strict, "2024-02-30T01:00:00") is None
    assert one(spark, strict, "2024-02-28T24:00:00") is None
    assert one(spark, strict, "2024-02-28 01:00:00") is None
    assert one(spark, strict, "2024-02-28T01:02:03") == datetime.datetime(2024, 2, 28, 1, 2, 3)


def test_a_filter_on_a_time_matches_its_text_only_twice(spark):
    timed = spark.range(1).select(F.col("id").cast("string").alias("v")).select("v", parse_local_datetime("v", sep="T", smart=False).alias("ts"))
    plan = timed.where("ts IS NOT NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("RLIKE") <= 2


@pytest.mark.parametrize("line,tokens", [
    ("The cat, the hat!", ["the", "cat", "the", "hat"]),
    ("", [""]),
    ('"a b', ["", "a", "b"]),
    ("!!!", []),
    ("   ", []),
    ("Café olé", ["caf", "ol"]),
    ("don't a_b 1", ["don", "t", "a_b", "1"]),
    ("K", []),               # the Kelvin sign is not an ASCII letter
])
def test_word_tokens(spark, line, tokens):
    assert one(spark, word_tokens(F.col("v")), line) == tokens


def test_code_points_keep_supplementary_characters(spark):
    assert one(spark, code_points(F.col("v")), "a\U0001F600b") == ["a", "\U0001F600", "b"]
    assert one(spark, code_points(F.col("v")), "") == []


@pytest.mark.parametrize("email,ok", [
    ("ann@uni.example", True), ("ANN@UNI.EXAMPLE", True), (None, False), ("", False),
    ("ann.uni.example", False), ("a@b@c", False), (" ann@uni.example", False),
    ("ann @uni.example", False), ("@uni.example", False), ("ann@", False), ("ann@uni x", False),
])
def test_email_validity(spark, email, ok):
    assert one(spark, email_is_valid(F.col("v")), email) is ok
