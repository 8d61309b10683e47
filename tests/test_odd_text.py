"""Odd characters, very long runs and empty tables."""

import time

import pytest
from pyspark.sql import functions as F

from rillet.functions import email_is_valid, parse_local_datetime, split_fields, word_tokens
from rillet.plans.records import sum_by_type


@pytest.mark.parametrize("end", ["\n", "\u0085", "\u2028", "\u2029"])
def test_a_final_line_end_is_not_ignored(spark, end):
    df = spark.createDataFrame([("a@b" + end, "2023-01-01 10:00:00" + end)], "mail string, time string")
    row = df.select(email_is_valid("mail").alias("mail"), parse_local_datetime("time").alias("time")).first()
    assert row.mail is False and row.time is None


def test_a_million_separators_parse_quickly(spark):
    df = spark.createDataFrame([("x" + "," * 1_000_000 + "y", "x" + " " * 1_000_000 + "y")], "a string, b string")
    begin = time.time()
    row = df.select(F.size(split_fields("a")).alias("fields"), word_tokens("b").alias("words")).first()
    assert row.fields == 1_000_001 and row.words == ["x", "y"] and time.time() - begin < 60


def test_sums_of_empty_tables(spark, tmp):
    spark.createDataFrame([], "employee_id long, name string, age int, salary int").write.parquet(tmp + "/employees.parquet")
    spark.createDataFrame([], "seq long, name string, age int, has_current_shots boolean").write.parquet(tmp + "/dogs.parquet")
    assert [tuple(r) for r in sum_by_type(spark, tmp).collect()] == [(0, 0, 0, False)]
