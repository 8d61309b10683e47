"""File-to-file jobs on files the tests write: results read back from the
sinks must equal the same operators run on the rows directly."""

import os
from rillet.operators.ingest import ingest_retail_strict
from rillet.sources.lines import read_line_table, read_text_optional


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")


def test_line_table_numbers_lines_across_splits(spark, tmp):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    write_files(tmp, {"big.txt": lines, "small.txt": ["a", "", "c"]})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")   # force several splits
    try:
        table = read_line_table(spark, tmp)
        assert table.rdd.getNumPartitions() > 2
        rows = table.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r.line_no, r.line) for r in rows if r.source_file.endswith("big.txt"))
    assert big == [(i + 1, t) for i, t in enumerate(lines)]
    small = sorted((r.line_no, r.line) for r in rows if r.source_file.endswith("small.txt"))
    assert small == [(1, "a"), (2, ""), (3, "c")]
    assert len({r.line_id for r in rows}) == len(rows)


def test_optional_scan_skips_missing_files(spark, tmp):
    write_files(tmp, {"a.txt": ["x", "y"]})
    got = read_text_optional(spark, [os.path.join(tmp, "a.txt"), os.path.join(tmp, "nope.txt"),
                                     os.path.join(tmp, "a.txt")])
    assert sorted(r.line for r in got.collect()) == ["x", "y"]
    assert read_text_optional(spark, [os.path.join(tmp, "nope.txt")]).count() == 0


def test_strict_ingest_writes_nothing_on_a_bad_line(spark, tmp):
    src, out = os.path.join(tmp, "in"), os.path.join(tmp, "out")
    write_files(src, {"a.csv": ["customer_id,trans_date,tran_amount", "CS1,15-Jan-14,98",
                                "CS2,08-Jul-13,12x"]})
    strict = ingest_retail_strict(read_line_table(spark, src))
    try:
        strict.write.parquet(out)
        raised = False
    except Exception as error:
        raised = "malformed retail line" in str(error)
    assert raised
    written = [f for _, _, files in os.walk(out) for f in files if f.endswith(".parquet")] \
        if os.path.exists(out) else []
    assert written == []
