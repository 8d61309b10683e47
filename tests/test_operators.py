"""Operators on rows built here: ingest policies, filters, means, medians,
positions, sketches and typed sums."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.operators.aggregates import (approx_medians, exact_medians, typed_sums)
from rillet.operators.ingest import (ingest_card, ingest_retail, ingest_retail_clean, ingest_taxi,
                                     mark_first_lines)
from rillet.operators.ordering import top_n, with_positions
from rillet.operators.sketch import build_sketch, dimensions, estimate, merge_sketches
from rillet.plans.cards import uplifted_records

LINES = "line_id bigint, source_file string, line_no int, line string"


def line_table(spark, lines, name="f.csv", start_id=1):
    rows = [(start_id + i, name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINES)


# Six retail rows with a header line in front.
RETAIL = ["customer_id,trans_date,tran_amount", "CS6043,15-Jan-14,98", "CS4147,08-Jul-13,121",
          "CS4655,30-Mar-13,93", "CS3904,20-Jul-14,103", "CS4102,09-Jul-13,96", "CS2086,05-Mar-13,75"]


# A dirty retail file: two bad amounts and a row whose delimiters were lost.
DIRTY = ["customer_id,trans_date,tran_amount", "CS5295,11-Feb-13,35", "CS4768,15-Mar-15,39",
         "CS2122,26-Feb-13,52x", "CS1217,16-Nov-11,99", "CS1850,20-Nov-13,78", "CS5539,26-Mar-14,81y",
         "CS2724,06-Feb-12,93", "CS590230-Jan-1589"]


def test_clean_ingest_quarantines_and_keeps_the_rest(spark):
    result = ingest_retail(line_table(spark, DIRTY))
    accepted, rejected = result.accepted.collect(), result.rejected.collect()
    assert len(accepted) == 5 and sum(r.transaction_amount for r in accepted) == 344
    assert sorted(r.reason for r in rejected) == ["bad_amount", "bad_amount", "short_row"]


def test_strict_ingest_fails_even_for_a_count(spark):
    strict = ingest_retail(line_table(spark, DIRTY), on_error="fail").accepted
    with pytest.raises(Exception, match="malformed retail line"):
        strict.count()
    assert ingest_retail(line_table(spark, RETAIL), on_error="fail").accepted.count() == 6


def test_first_line_of_each_file_is_dropped_whatever_it_holds(spark):
    a = line_table(spark, ["CS1,01-Jan-14,5", "CS2,01-Jan-14,6"], "a.csv")
    b = line_table(spark, ["x", "CS3,01-Jan-14,7"], "b.csv", start_id=10)
    marked = mark_first_lines(a.unionByName(b)).where("_first").select("line_id").collect()
    assert sorted(r.line_id for r in marked) == [1, 10]
    assert [r.customer_id for r in ingest_retail(a.unionByName(b)).accepted.orderBy("line_id").collect()] == ["CS2", "CS3"]


def test_accepted_plus_rejected_equals_input(spark):
    rng = random.Random(7)
    pieces = ["CS1", "01-Jan-14", "5", "x", "", " 7", "NaN", "1e3", "-"]
    lines = [",".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(400)]
    table = line_table(spark, lines)
    result = ingest_retail(table)
    ids_ok = {r.line_id for r in result.accepted.collect()}
    ids_bad = {r.line_id for r in result.rejected.collect()}
    assert not ids_ok & ids_bad and len(ids_ok) + len(ids_bad) == len(lines) - 1


MESSAGES = "topic string, kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, published_at timestamp"


def messages(spark, values):
    rows = [("t", 0, i, str(i), v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES)


def test_card_edge_cases(spark):
    values = ["1, GOLD ,10,a,e,t", "1,GOLD,10,a,e,t,", "1,,10,a,e,t", "1,GOLD,10,a,e,",
              '1,"GO,LD",10,a,e,t', "1,GOLD,abc,a,e,t", None, "1,GOLD,10,a,e, "]
    result = ingest_card(messages(spark, values))
    ok = {r.kafka_offset: r for r in result.accepted.collect()}
    bad = {r.kafka_offset: r.reason for r in result.rejected.collect()}
    assert sorted(ok) == [0, 1, 2, 7]
    assert ok[0].card_type == "GOLD" and ok[2].card_type == "" and ok[7].transaction_time == ""
    assert bad == {3: "bad_arity", 4: "bad_arity", 5: "bad_amount", 6: "null_value"}


def test_uplift_rendering(spark):
    df = ingest_card(messages(spark, ["1,PLATINUM,38.36,x792666,2027-03-09T14:08:06,2024-06-25T14:08:06",
                                      "2,BRONZE,25.15,x544527,2027-11-01T15:27:57,2024-10-21T15:27:57"])).accepted
    got = [r.out_value for r in uplifted_records(df).orderBy("source_offset").collect()]
    assert got == ["Transaction(1,PLATINUM,42.196000000000005,x792666,2027-03-09T14:08:06,2024-06-25T14:08:06)",
                   "Transaction(2,BRONZE,27.665,x544527,2027-11-01T15:27:57,2024-10-21T15:27:57)"]


# A made-up valid trip line and variants of it.
TRIP = "2,2023-01-01 00:26:10,2023-01-01 00:37:11,N,1,166,143,1,2.58,14.9,1,0.5,4.03,0,,1,24.18,1,1,2.75"


def test_taxi_variants(spark):
    f = TRIP.split(",")
    def with_field(i, v):
        g = list(f)
        g[i] = v
        return ",".join(g)
    lines = [TRIP, TRIP + ",x", with_field(3, ""), with_field(9, "-14.9"), with_field(14, "junk"),
             "VendorID,pickup," + ",".join(["h"] * 18), with_field(7, ""), with_field(7, "1.0"),
             with_field(19, ""), with_field(1, "2023-01-01T00:26:10"), TRIP[:40], with_field(9, "abc")]
    result = ingest_taxi(line_table(spark, lines), on_error="quarantine")
    ok = sorted(r.line_id for r in result.accepted.collect())
    bad = {r.line_id: r.reason for r in result.rejected.collect()}
    assert ok == [1, 2, 3, 4, 5]
    assert bad == {6: "bad_datetime", 7: "bad_integer", 8: "bad_integer", 9: "too_few_fields",
                   10: "bad_datetime", 11: "too_few_fields", 12: "bad_number"}


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_exact_median_matches_numpy_with_hot_values(spark, partitions):
    rng = np.random.default_rng(3)
    g = rng.integers(0, 4, 5001)
    x = np.round(rng.normal(10, 50, 5001), 2)
    x[:1700] = 12.5               # one value holds a third of the rows
    x[10], x[11], x[12] = np.inf, -np.inf, np.nan
    rows = [(int(a) if a else None, float(b)) for a, b in zip(g, x)]   # group 0 is null
    df = spark.createDataFrame(rows, "g int, x double")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.g or 0: (r.n_values, r.median) for r in exact_medians(df, "x", ["g"]).collect()}
        whole = exact_medians(df, "x").first()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for key in range(4):
        vals = x[(g == key) & ~np.isnan(x)]
        assert got[key][0] == len(vals) and got[key][1] == pytest.approx(np.median(vals))
    assert whole.n_values == 5000 and whole.median == np.median(x[~np.isnan(x)])


def test_exact_median_of_very_large_values(spark):
    df = spark.createDataFrame([("one", 1.2e308), ("two", 1.2e308), ("two", 1.4e308)], "g string, x double")
    got = {r.g: r.median for r in exact_medians(df, "x", ["g"]).collect()}
    assert got["one"] == 1.2e308 and got["two"] == pytest.approx(1.3e308)


def test_first_lines_and_positions_follow_a_changed_table(spark, tmp):
    def write(files):
        rows = [(i * 10 + n, f"f{i}", n, f"CS{n},11-Jun-15,{n}") for i in range(files) for n in (1, 2, 3)]
        spark.createDataFrame(rows, "line_id long, source_file string, line_no int, line string").write.mode("overwrite").parquet(tmp + "/t")

    def read():
        spark.catalog.refreshByPath(tmp + "/t")
        lines = spark.read.parquet(tmp + "/t")
        return ingest_retail_clean(lines).accepted.count(), with_positions(lines, [F.col("line_id")]).count()

    write(4)
    assert read() == (8, 12)
    write(2)
    assert read() == (4, 6)


def test_exact_median_of_even_count_and_of_nothing(spark):
    df = spark.createDataFrame([(1.0,), (4.0,), (2.0,), (10.0,)], "x double")
    assert exact_medians(df, "x").first().median == 3.0
    assert tuple(exact_medians(df.where("x > 100"), "x").first()) == (0, None)


def test_approx_median_rank_error(spark):
    rng = np.random.default_rng(5)
    x = rng.exponential(30, 20000)
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    r = approx_medians(df, "x").first()
    rank = np.searchsorted(np.sort(x), r.approx_median)
    assert r.n_values == 20000 and abs(rank - 10000) <= 0.01 * 20000 and r.approx_median in set(x)


def test_positions_match_a_sorted_list(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(["b", "a", "c", None]), rng.choice([1, 2, None])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, name string, age int")
    order = [F.col("name").asc_nulls_last(), F.col("age").asc_nulls_last(), F.col("id")]
    got = [(r.position, r.id) for r in with_positions(df, order).collect()]
    key = lambda r: (r[1] is None, r[1] or "", r[2] is None, r[2] or 0, r[0])
    want = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=key))]
    assert sorted(got) == want


def test_top_n_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count long")
    got = [(r.position, r.word) for r in top_n(df, 3, [F.desc("count"), F.asc("word")]).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_sketch_never_underestimates_and_merges(spark):
    rng = random.Random(2)
    keys = [f"k{int(rng.paretovariate(1.2))}" for _ in range(4000)]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    eps, delta = 0.01, 0.01
    sketch = build_sketch(df, "key", eps, delta)
    depth, width = dimensions(eps, delta)
    assert sketch.count() <= depth * width
    est = {r.key: r.est_count for r in estimate(sketch, df, "key", eps, delta).collect()}
    exact = {k: keys.count(k) for k in set(keys)}
    assert all(est[k] >= exact[k] for k in exact)
    within = sum(est[k] <= exact[k] + eps * len(keys) for k in exact)
    assert within >= (1 - delta) * len(exact)
    ided = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key string")
    halves = merge_sketches(build_sketch(ided.where("id < 1500"), "key", eps, delta),
                            build_sketch(ided.where("id >= 1500"), "key", eps, delta))
    cells = {(r.row, r.bucket): r.cnt for r in sketch.collect()}
    assert {(r.row, r.bucket): r.cnt for r in halves.collect()} == cells
    counted = df.groupBy("key").count()
    weighted = build_sketch(counted, "key", eps, delta, weight="count")
    assert {(r.row, r.bucket): r.cnt for r in weighted.collect()} == cells


def test_typed_sums(spark):
    df = spark.createDataFrame([(1, 10, True), (None, 5, False), (3, None, None)],
                               "a int, b int, c boolean")
    assert tuple(df.agg(*typed_sums(df)).first()) == (4, 15, True)
    empty = df.where("a > 100")
    assert tuple(empty.agg(*typed_sums(empty)).first()) == (0, 0, False)
    with pytest.raises(TypeError):
        typed_sums(spark.createDataFrame([("x",)], "s string"))
