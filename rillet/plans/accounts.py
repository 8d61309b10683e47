"""Card accounts over time: monthly statements and transactions far above an account's habits.

Queries take ``(spark, folder)`` where ``folder`` holds the Parquet table
``card_messages``. They use the accepted transactions with a readable time,
each message position once; a message published late counts at its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions import is_finite
from rillet.plans.cards import PARSED_CARDS_SQL, _source, accepted_cards, card_messages, timed_cards
from rillet.session import frees_scratch
from rillet.sources.sinks import write_table
from rillet.sources.topic import FolderTopic, KafkaTopic, read_messages

#: A transaction is compared with the account's transactions of so many days before.
HISTORY_DAYS = 90
#: Least number of transactions in that history, and how many times their mean is unusual.
LEAST_HISTORY, UNUSUAL_FACTOR = 5, 3.0


def monthly_statements(timed: DataFrame) -> DataFrame:
    """Transactions, total and running total per account and calendar month.

    ``timed`` has account_number, amount and ``ts``. Months are added up inside each
    task first, so an account with very many transactions reaches the running total
    as one row a month. NaN and infinite amounts count as transactions only.
    """
    finite = F.when(is_finite("amount"), F.col("amount"))
    months = timed.groupBy("account_number", F.trunc("ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_transactions"), F.coalesce(F.sum(finite), F.lit(0.0)).alias("total_amount"))
    so_far = Window.partitionBy("account_number").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # Rows without a time form null months, which sort first; they are removed after adding up, since a
    # filter before the aggregate would parse each time again.
    return (months.where(F.col("month").isNotNull())
            .withColumn("running_total", F.sum("total_amount").over(so_far)))


def unusual_transactions(timed: DataFrame, days: int = HISTORY_DAYS, least: int = LEAST_HISTORY,
                         factor: float = UNUSUAL_FACTOR) -> DataFrame:
    """Transactions above ``factor`` times the mean of the account's transactions of the ``days`` before.

    Only finite amounts above 0 take part, and a history holds strictly earlier seconds.
    An account's time is cut into blocks of ``days`` days. The history of a second is
    then the start of its own block and the end of the block before, which are two
    running sums in opposite directions: every row is added once, whatever the length of
    the history, and no total is ever subtracted, so a huge amount leaves no rounding
    error behind. Seconds are summed first, so a block holds at most one row a second.
    """
    span = days * 86_400
    spent = timed.where(is_finite("amount") & (F.col("amount") > 0) & F.col("ts").isNotNull()).withColumn(
        "second", F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts")))
    seconds = spent.groupBy("account_number", "second").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    block = F.floor(F.col("second") / span)
    # Each second serves its own block and, moved on by one block, as the tail of history of the next.
    copies = seconds.select("account_number", "n", "total", F.explode(F.array(F.lit(0), F.lit(1))).alias("moved"), "second", block.alias("own"))
    laid = copies.select("account_number", "n", "total", "moved", (F.col("own") + F.col("moved")).alias("block"),
                         (F.col("second") + F.col("moved") * span).alias("at"))
    in_block = Window.partitionBy("account_number", "block")
    earlier = in_block.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    still = in_block.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    now, before = F.col("moved") == 0, F.col("moved") == 1

    def held(column: str) -> Column:
        return (F.coalesce(F.sum(F.when(now, F.col(column))).over(earlier), F.lit(0))
                + F.coalesce(F.sum(F.when(before, F.col(column))).over(still), F.lit(0)))

    histories = (laid.withColumn("n_before", held("n")).withColumn("total_before", held("total"))
                 .where(now & (F.col("n_before") >= least))
                 .select("account_number", F.col("at").alias("second"), "n_before",
                         (F.col("total_before") / F.col("n_before")).alias("mean_before")))
    return (spent.join(histories, ["account_number", "second"]).where(F.col("amount") > factor * F.col("mean_before"))
            .select("kafka_partition", "kafka_offset", "account_number", F.col("ts").alias("transaction_time"), "amount",
                    "n_before", "mean_before"))


# ---------------------------------------------------------------- queries


def card_account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statement rows of every account."""
    return monthly_statements(timed_cards(accepted_cards(card_messages(spark, folder), "account_number", "amount", "transaction_time")))


def card_unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions above three times what their account usually spent in the 90 days before."""
    return unusual_transactions(timed_cards(accepted_cards(card_messages(spark, folder), "account_number", "amount", "transaction_time")))


# ---------------------------------------------------------------- job


@frees_scratch
def run_account_reports(spark: SparkSession, source: KafkaTopic | FolderTopic | str, output_path: str) -> None:
    """Read a stored topic (folder path or topic); write ``statements`` and ``unusual`` under ``output_path``."""
    timed = timed_cards(accepted_cards(read_messages(spark, _source(source)), "account_number", "amount", "transaction_time"))
    write_table(monthly_statements(timed), f"{output_path}/statements")
    write_table(unusual_transactions(timed), f"{output_path}/unusual")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view ``card_messages``; tests compare them with the
# Spark queries.

#: Distinct accepted transactions with a readable time ``ts`` (CTE ``timed``).
TIMED_CARDS_SQL = PARSED_CARDS_SQL + """,
timed AS (
  SELECT * FROM (SELECT *, try_strptime(transaction_time, '%Y-%m-%dT%H:%M:%S') AS ts FROM distinct_accepted
    WHERE regexp_full_match(transaction_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}'))
  WHERE ts IS NOT NULL)
"""

STATEMENTS_SQL = TIMED_CARDS_SQL + """,
months AS (
  SELECT account_number, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_transactions,
         coalesce(sum(CASE WHEN NOT isnan(amount) AND NOT isinf(amount) THEN amount END), 0.0) AS total_amount
  FROM timed GROUP BY 1, 2)
SELECT *, sum(total_amount) OVER (PARTITION BY account_number ORDER BY month) AS running_total FROM months
"""

UNUSUAL_TRANSACTIONS_SQL = TIMED_CARDS_SQL + """,
spent AS (SELECT * FROM timed WHERE amount > 0 AND NOT isnan(amount) AND NOT isinf(amount)),
compared AS (
  SELECT kafka_partition, kafka_offset, account_number, ts AS transaction_time, amount,
         count(*) OVER history AS n_before, avg(amount) OVER history AS mean_before
  FROM spent WINDOW history AS (PARTITION BY account_number ORDER BY ts
    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 SECOND PRECEDING))
SELECT * FROM compared WHERE n_before >= 5 AND amount > 3 * mean_before
"""
