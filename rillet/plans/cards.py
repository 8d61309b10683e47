"""Card transactions: messages from a topic to typed rows, summaries, hourly
totals, a Count-Min Sketch of accounts and the batch replay of the uplift
stream.

Queries take ``(spark, folder)`` where ``folder`` holds the Parquet table
``card_messages`` (a stored dump of the topic). Summaries count a message
delivered more than once (same partition and offset) once; the replay and
ingest keep every delivery, as the stream does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import is_finite, parse_local_datetime
from rillet.operators.aggregates import count_by, exact_medians
from rillet.operators.ingest import distinct_deliveries, ingest_card, parse_card
from rillet.operators.joins import materialize
from rillet.operators.ordering import with_positions
from rillet.operators.sketch import build_sketch, estimate
from rillet.operators.transactions import above, render_card, uplift
from rillet.session import frees_scratch
from rillet.sources.lines import read_table
from rillet.sources.sinks import write_table
from rillet.sources.topic import FolderTopic, KafkaTopic, read_messages, write_messages

HIGH_VALUE_THRESHOLD = 100.0
UPLIFT_FACTOR = 1.1
CMS_EPSILON = 0.001
CMS_DELTA = 0.01
HEAVY_HITTER_PHI = 0.01

INGEST_COLUMNS = ["kafka_partition", "kafka_offset", "msg_key", "number", "card_type", "amount",
                  "account_number", "expiry", "transaction_time"]
HIGH_VALUE_COLUMNS = ["kafka_partition", "kafka_offset", "number", "card_type", "amount",
                      "account_number", "transaction_time"]


def card_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_messages", spread=True)


def accepted_cards(messages: DataFrame, *columns: str) -> DataFrame:
    """Accepted transactions, one per message position, with only ``columns``.

    Projection comes before the de-duplication so that its shuffle carries
    only the columns the caller needs.
    """
    keep = ["topic", "kafka_partition", "kafka_offset", *[c for c in columns if c not in
                                                           ("topic", "kafka_partition", "kafka_offset")]]
    return distinct_deliveries(ingest_card(messages).accepted.select(*keep))


def uplifted_records(accepted: DataFrame, factor: float = UPLIFT_FACTOR) -> DataFrame:
    """The records the uplift job publishes, one per accepted delivery."""
    raised = uplift(accepted, "amount", factor)
    return raised.select(F.col("kafka_partition").alias("source_partition"),
                         F.col("kafka_offset").alias("source_offset"),
                         F.col("msg_key").alias("out_key"),
                         render_card(F.col("amount")).alias("out_value"))


def timed_cards(accepted: DataFrame) -> DataFrame:
    """Add ``ts``, the zone-less time of ``transaction_time`` in exactly ``yyyy-MM-ddTHH:mm:ss`` form, else null."""
    return accepted.withColumn("ts", parse_local_datetime("transaction_time", sep="T", smart=False))


def hourly_card_totals(accepted: DataFrame) -> DataFrame:
    """Count and finite amount per one-hour tumbling window of transaction time.

    Rows without a readable time are left out.
    """
    timed = timed_cards(accepted)
    finite = F.when(is_finite("amount"), F.col("amount"))
    # Rows without a time form one null window, removed after aggregating:
    # a filter before it would repeat the time parsing inside the filter.
    return (timed.groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 F.coalesce(F.sum(finite), F.lit(0.0)).alias("total_amount"))
            .where(F.col("w").isNotNull())
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_transactions", "total_amount"))


# ---------------------------------------------------------------- queries


def card_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed card transactions, every delivery kept."""
    return ingest_card(card_messages(spark, folder)).accepted.select(*INGEST_COLUMNS)


def card_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that do not parse, with their reason (every delivery)."""
    return ingest_card(card_messages(spark, folder)).rejected.drop("topic")


def card_high_value(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accepted transactions with amount strictly above 100."""
    accepted = ingest_card(card_messages(spark, folder)).accepted
    high = above(accepted, "amount", HIGH_VALUE_THRESHOLD)
    return distinct_deliveries(high.select("topic", *HIGH_VALUE_COLUMNS)).select(*HIGH_VALUE_COLUMNS)


def card_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct transactions per card type."""
    accepted = accepted_cards(card_messages(spark, folder), "card_type")
    return count_by(accepted, "card_type", name="n_transactions")


def card_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per card type: count, and total, mean and exact median of finite amounts.

    The de-duplicated rows are written once and read by both aggregates.
    """
    accepted = materialize(accepted_cards(card_messages(spark, folder), "card_type", "amount")
                           .select("card_type", "amount"))
    finite = F.when(is_finite("amount"), F.col("amount"))
    stats = accepted.groupBy("card_type").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum(finite).alias("total_amount"),
        F.avg(finite).alias("avg_amount"))
    medians = exact_medians(accepted.where(is_finite("amount")), "amount", ["card_type"],
                            median_name="median_amount").drop("n_values")
    return stats.join(medians, "card_type", "left").select(
        "card_type", "n_transactions", "total_amount", "avg_amount", "median_amount")


def card_amount_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of distinct accepted amounts (NaN out, infinities in)."""
    accepted = accepted_cards(card_messages(spark, folder), "amount")
    return exact_medians(accepted, "amount", median_name="median_amount")


def card_uplift_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The uplift job's published records, replayed from the stored topic."""
    return uplifted_records(ingest_card(card_messages(spark, folder)).accepted)


def hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions and their finite amount per hour of transaction time."""
    accepted = accepted_cards(card_messages(spark, folder), "amount", "transaction_time")
    return hourly_card_totals(accepted)


def account_sketch(accepted: DataFrame) -> DataFrame:
    """Count-Min Sketch cells ``(row, bucket, cnt)`` of account numbers."""
    return build_sketch(accepted, "account_number", CMS_EPSILON, CMS_DELTA)


def cms_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated and exact count per account number.

    The exact counts are needed for the output anyway, so they are written
    once and the sketch is built from them (the sketch is linear): the rows
    are parsed and aggregated a single time.
    """
    accepted = accepted_cards(card_messages(spark, folder), "account_number")
    exact = materialize(accepted.where(F.col("account_number").isNotNull())
                        .groupBy("account_number").agg(F.count(F.lit(1)).alias("true_count")))
    sketch = build_sketch(exact, "account_number", CMS_EPSILON, CMS_DELTA, weight="true_count")
    est = estimate(sketch, exact, "account_number", CMS_EPSILON, CMS_DELTA)
    return est.join(exact, "account_number")


def account_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose estimated count reaches 1% of all distinct transactions."""
    accepted = accepted_cards(card_messages(spark, folder), "account_number")
    sketch = account_sketch(accepted)
    # The sketch's row 0 sums to N, the number of keys added.
    n_total = sketch.where(F.col("row") == 0).groupBy(F.lit(0).alias("_one")).agg(
        F.sum("cnt").alias("_n"))
    est = estimate(sketch, accepted, "account_number", CMS_EPSILON, CMS_DELTA)
    heavy = (est.withColumn("_one", F.lit(0)).join(F.broadcast(n_total), "_one")
             .where(F.col("est_count") >= F.col("_n") * HEAVY_HITTER_PHI))
    ranked = with_positions(heavy.select("account_number", "est_count"),
                            [F.desc("est_count"), F.asc("account_number")], position="rank")
    return ranked.select(F.col("rank").cast("int"), "account_number", "est_count")


# ---------------------------------------------------------------- jobs


def _source(source: KafkaTopic | FolderTopic | str) -> KafkaTopic | FolderTopic:
    return FolderTopic(source) if isinstance(source, str) else source


@frees_scratch
def run_card_ingest(spark: SparkSession, source: KafkaTopic | FolderTopic | str,
                    output_path: str) -> dict[str, int]:
    """Type a stored topic: ``transactions`` (accepted, every delivery) and
    ``quarantine`` (rejected messages with reason) under ``output_path``.

    The messages are parsed once (cached while both tables are written);
    returns the row counts, which add up to the messages read.
    """
    parsed = parse_card(read_messages(spark, _source(source))).persist()
    try:
        ok = F.col("reason").isNull()
        write_table(parsed.where(ok).select(*INGEST_COLUMNS), f"{output_path}/transactions")
        write_table(parsed.where(~ok).select("kafka_partition", "kafka_offset", "msg_key",
                                             "msg_value", "reason"), f"{output_path}/quarantine")
    finally:
        parsed.unpersist()
    return {name: spark.read.parquet(f"{output_path}/{name}").count()
            for name in ("transactions", "quarantine")}


@frees_scratch
def run_card_backfill(spark: SparkSession, source: KafkaTopic | FolderTopic | str,
                      sink: KafkaTopic | str) -> None:
    """Replay a stored topic (a folder path or a topic) through the uplift job
    and publish ``(key, value)`` records to a topic or an output folder."""
    records = uplifted_records(ingest_card(read_messages(spark, _source(source))).accepted)
    write_messages(records, sink, key="out_key", value="out_value")


@frees_scratch
def run_hourly_totals(spark: SparkSession, source: FolderTopic | KafkaTopic | str,
                      output_path: str) -> None:
    """Batch hourly totals of a stored topic (folder path or topic), written as a table."""
    accepted = accepted_cards(read_messages(spark, _source(source)), "amount", "transaction_time")
    write_table(hourly_card_totals(accepted), output_path)


@frees_scratch
def run_account_sketch(spark: SparkSession, source: FolderTopic | KafkaTopic | str,
                       output_path: str) -> None:
    """Build the account Count-Min Sketch of a stored topic (folder path or
    topic); write the cells and the estimates under ``output_path``."""
    accepted = accepted_cards(read_messages(spark, _source(source)), "account_number")
    sketch = account_sketch(accepted)
    write_table(sketch, f"{output_path}/sketch")
    cells = spark.read.parquet(f"{output_path}/sketch")
    write_table(estimate(cells, accepted, "account_number", CMS_EPSILON, CMS_DELTA),
                f"{output_path}/estimates")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view ``card_messages``; tests compare them with
# the Spark queries.

#: Parsed messages (CTE ``parsed``), accepted rows (``accepted``) and one
#: accepted row per message position (``distinct_accepted``).
PARSED_CARDS_SQL = r"""
WITH fields AS (
  SELECT *, list_transform(string_split(regexp_replace(msg_value, ',+$', ''), ','),
                           lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM card_messages),
parsed AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key, msg_value,
         f[1] AS number, f[2] AS card_type,
         CASE WHEN regexp_full_match(f[3],
                   '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(f[3] AS DOUBLE) END AS amount,
         f[4] AS account_number, f[5] AS expiry, f[6] AS transaction_time,
         CASE WHEN msg_value IS NULL THEN 'null_value'
              WHEN len(f) <> 6 THEN 'bad_arity'
              WHEN NOT regexp_full_match(f[3],
                   '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN 'bad_amount' END AS reason
  FROM fields),
accepted AS (SELECT * FROM parsed WHERE reason IS NULL),
distinct_accepted AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset) = 1)
"""

CARD_INGEST_SQL = PARSED_CARDS_SQL + """
SELECT kafka_partition, kafka_offset, msg_key, number, card_type, amount, account_number,
       expiry, transaction_time FROM accepted
"""

CARD_DEAD_LETTERS_SQL = PARSED_CARDS_SQL + """
SELECT kafka_partition, kafka_offset, msg_key, msg_value, reason FROM parsed WHERE reason IS NOT NULL
"""

CARD_HIGH_VALUE_SQL = PARSED_CARDS_SQL + """
SELECT kafka_partition, kafka_offset, number, card_type, amount, account_number, transaction_time
FROM distinct_accepted WHERE amount > 100 AND NOT isnan(amount)
"""

CARD_HIGH_VALUE_DELIVERIES_SQL = PARSED_CARDS_SQL + """
SELECT kafka_partition, kafka_offset, number, card_type, amount, account_number, transaction_time
FROM accepted WHERE amount > 100 AND NOT isnan(amount)
"""

CARD_TYPE_COUNTS_SQL = PARSED_CARDS_SQL + """
SELECT card_type, count(*) AS n_transactions FROM distinct_accepted GROUP BY card_type
"""

CARD_TYPE_SUMMARY_SQL = PARSED_CARDS_SQL + """,
marked AS (SELECT *, NOT isnan(amount) AND NOT isinf(amount) AS finite FROM distinct_accepted)
SELECT card_type, count(*) AS n_transactions,
       sum(CASE WHEN finite THEN amount END) AS total_amount,
       avg(CASE WHEN finite THEN amount END) AS avg_amount,
       median(CASE WHEN finite THEN amount END) AS median_amount
FROM marked GROUP BY card_type
"""

CARD_AMOUNT_MEDIAN_SQL = PARSED_CARDS_SQL + """
SELECT count(*) AS n_values, median(amount) AS median_amount
FROM distinct_accepted WHERE NOT isnan(amount)
"""

#: ``Double.toString`` of ``x`` for the plain range [1e-3, 1e7), zero and the
#: special values (the only ones uplifted card amounts reach).
_JAVA_DOUBLE_TEXT = """CASE WHEN isnan(x) THEN 'NaN' WHEN x = 'Infinity'::DOUBLE THEN 'Infinity'
      WHEN x = '-Infinity'::DOUBLE THEN '-Infinity' WHEN x = 0 THEN '0.0'
      ELSE CAST(x AS VARCHAR) END"""

CARD_UPLIFT_SQL = PARSED_CARDS_SQL + """,
raised AS (SELECT *, amount * 1.1::DOUBLE AS x FROM accepted)
SELECT kafka_partition AS source_partition, kafka_offset AS source_offset, msg_key AS out_key,
       'Transaction(' || concat_ws(',', number, card_type, """ + _JAVA_DOUBLE_TEXT + """,
       account_number, expiry, transaction_time) || ')' AS out_value
FROM raised
"""

CARD_STREAM_METRICS_SQL = PARSED_CARDS_SQL + """
SELECT count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_out,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected,
       coalesce(sum(amount * 1.1::DOUBLE) FILTER (
           WHERE reason IS NULL AND NOT isnan(amount) AND NOT isinf(amount)), 0.0) AS amount_out
FROM parsed
"""

HOURLY_CARD_TOTALS_SQL = PARSED_CARDS_SQL + """,
timed AS (
  SELECT *, try_strptime(transaction_time, '%Y-%m-%dT%H:%M:%S') AS ts FROM distinct_accepted
  WHERE regexp_full_match(transaction_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_transactions,
       coalesce(sum(CASE WHEN NOT isnan(amount) AND NOT isinf(amount) THEN amount END), 0.0)
         AS total_amount
FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2
"""

#: Exact per-account counts and the Count-Min estimate, rebuilt with md5
#: buckets (depth 5, width 2719 for epsilon 0.001 and delta 0.01).
CMS_FREQUENCIES_SQL = PARSED_CARDS_SQL + """,
keys AS (SELECT account_number FROM distinct_accepted WHERE account_number IS NOT NULL),
hits AS (
  SELECT r AS row, CAST(('0x' || substr(md5(CAST(r AS VARCHAR) || ':' || account_number), 1, 8))::UBIGINT
         % 2719 AS INTEGER) AS bucket
  FROM (SELECT account_number, unnest(range(5)) AS r FROM keys)),
cells AS (SELECT row, bucket, count(*) AS cnt FROM hits GROUP BY row, bucket),
accounts AS (SELECT account_number, count(*) AS true_count FROM keys GROUP BY account_number),
probes AS (
  SELECT account_number, true_count, r AS row,
         CAST(('0x' || substr(md5(CAST(r AS VARCHAR) || ':' || account_number), 1, 8))::UBIGINT
         % 2719 AS INTEGER) AS bucket
  FROM (SELECT account_number, true_count, unnest(range(5)) AS r FROM accounts))
SELECT p.account_number, min(coalesce(c.cnt, 0)) AS est_count, any_value(p.true_count) AS true_count
FROM probes p LEFT JOIN cells c ON p.row = c.row AND p.bucket = c.bucket
GROUP BY p.account_number
"""
