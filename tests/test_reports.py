"""Customer, account and journey reports: laws that hold whatever the rows, and their file-to-file jobs."""

import datetime
import os
import statistics

import pytest

from rillet.functions import parse_english_date
from rillet.operators.ordering import class_bounds, class_of
from rillet.plans import accounts, customers


def test_english_dates(spark):
    texts = {"15-Jan-14": (2014, 1, 15), "01-DEC-99": (2099, 12, 1), "29-feb-16": (2016, 2, 29), "29-Feb-15": None, "31-Apr-14": None,
             "1-Jan-14": None, "15-Jan-2014": None, "15-Jän-14": None, "15-anf-14": None, "": None, None: None, " 15-Jan-14": None, "00-Jan-14": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_english_date("t").alias("d"))
    assert {r.t: r.d for r in df.collect()} == {t: d and datetime.date(*d) for t, d in texts.items()}


@pytest.mark.parametrize("n", [1, 4, 7, 100])
def test_classes_follow_strictly_lower_values(spark, n):
    values = [i * i % 17 for i in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
    found = class_of(df, "v", class_bounds(df, "v", 5), "c").collect()
    assert all(r.c == 1 + 5 * sum(v < r.v for v in values) // n for r in found) and len(found) == n
    assert class_of(df.where("false"), "v", class_bounds(df.where("false"), "v", 5), "c").count() == 0


def test_repeated_and_reordered_lines_leave_retention_as_it_is(spark):
    rows = [("A", "15-Jan-14"), ("A", "01-Mar-14"), ("B", "02-Jan-14"), ("a", "02-Mar-14"), ("", "02-Mar-14"), ("A", "never")]
    purchases = lambda r: customers.dated_purchases(spark.createDataFrame([(*x, 1.0) for x in r], "customer_id string, transaction_date string, transaction_amount double"))
    found = {tuple(r) for r in customers.retention(purchases(rows)).collect()}
    jan, mar = datetime.date(2014, 1, 1), datetime.date(2014, 3, 1)
    assert found == {(jan, jan, 2, 2, 1.0), (jan, mar, 1, 2, 0.5), (mar, mar, 2, 2, 1.0)}
    assert found == {tuple(r) for r in customers.retention(purchases(rows[::-1] * 3)).collect()}


def _timed(spark, rows):
    rows = [(0, i, a, datetime.datetime(2023, 1, 1) + datetime.timedelta(seconds=s) if s is not None else None, x) for i, (a, s, x) in enumerate(rows)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, account_number string, ts timestamp_ntz, amount double")


def test_unusual_amounts_at_the_edges_of_the_history(spark):
    day = 86_400
    history = [("a", i * day, 10.0) for i in range(5)]
    rows = history + [("a", 90 * day, 31.0),                                # the first is exactly 90 days old: 5 of 10
                      ("a", 90 * day, 900.0),                               # the same second isn't history
                      ("b", 3 * day, 999.0), ("a", None, 999.0), ("a", 5 * day, float("inf")), ("a", 5 * day, -1e9)]
    found = {r.kafka_offset: (r.n_before, r.mean_before) for r in accounts.unusual_transactions(_timed(spark, rows)).collect()}
    assert found == {5: (5, 10.0), 6: (5, 10.0)}
    later = history + [("a", 90 * day + 1, 31.0)]
    assert accounts.unusual_transactions(_timed(spark, later)).count() == 0
    huge = [("a", 0, 1e300)] + [("a", 100 * day + i, 1.0) for i in range(6)] + [("a", 101 * day, 3.5)]
    assert [(r.kafka_offset, r.mean_before) for r in accounts.unusual_transactions(_timed(spark, huge)).collect()] == [(7, 1.0)]


def test_finished_jobs_leave_no_scratch_folder(spark, tmp):
    os.makedirs(f"{tmp}/in")
    with open(f"{tmp}/in/a.csv", "w", encoding="utf-8") as out:
        out.write("customer_id,trans_date,tran_amount\nCS1,15-Jan-14,98\nCS2,16-Feb-14,5\nCS1,17-Feb-14,1\n")
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    before = set(os.listdir(root)) if os.path.exists(root) else set()
    customers.run_customer_reports(spark, f"{tmp}/in", f"{tmp}/out")
    assert set(os.listdir(root)) == before
    assert spark.read.parquet(f"{tmp}/out/retention").count() == 3 and spark.read.parquet(f"{tmp}/out/scores").count() == 2
