"""Retail customers over time: how many of them come back, and how each compares with all others.

Queries take ``(spark, folder)`` where ``folder`` holds the Parquet table
``retail_lines``. Both use the purchases with a real date: rows the cleaning
ingest accepts whose ``transaction_date`` is a day written ``dd-MMM-yy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions import is_finite, parse_english_date
from rillet.operators.ingest import rows_where
from rillet.operators.joins import materialize
from rillet.operators.ordering import class_bounds, class_of
from rillet.plans.retail import PARSED_RETAIL_SQL, accepted_transactions, read_retail_files
from rillet.session import frees_scratch
from rillet.sources.sinks import write_table

SCORES = 5


def dated_purchases(transactions: DataFrame) -> DataFrame:
    """Accepted transactions with their ``purchase_date``; rows without a real date are left out.

    Each date is worked out once, since the rows are split after it (see :func:`rows_where`).
    """
    dated = transactions.withColumn("purchase_date", parse_english_date("transaction_date"))
    return rows_where(dated, F.col("purchase_date").isNotNull(), ["customer_id", "transaction_amount", "purchase_date"])


def retention(purchases: DataFrame) -> DataFrame:
    """Active customers per month of first purchase (cohort) and month of purchase.

    Purchases shrink to one row per customer and month before anything else, inside
    each task first, so a customer with very many purchases costs as much as one who
    buys once a month. Each customer's first month is then a window over those few rows.
    """
    months = purchases.select("customer_id", F.trunc("purchase_date", "month").alias("purchase_month")).distinct()
    first = F.min("purchase_month").over(Window.partitionBy("customer_id"))
    active = (months.withColumn("cohort_month", first).groupBy("cohort_month", "purchase_month")
              .agg(F.count(F.lit(1)).alias("n_active")))
    # All customers of a cohort buy in its first month.
    size = F.max(F.when(F.col("purchase_month") == F.col("cohort_month"), F.col("n_active")))
    sized = active.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month")))
    return sized.select("cohort_month", "purchase_month", "n_active", "cohort_size",
                        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def customer_scores(purchases: DataFrame) -> DataFrame:
    """Recency, frequency and amount of every customer, each rated 1 (lowest) to 5 against all customers.

    A rating is 1 + the whole part of 5 L / N, where L of the N customers have a
    strictly lower value, so equal customers are rated equally. Each rating needs only
    the values at which it starts, found from counts of distinct values in range
    partitions; no task ranks all customers.
    """
    amount = F.col("transaction_amount")
    customers = materialize(purchases.where(is_finite("transaction_amount")).groupBy("customer_id").agg(
        F.max("purchase_date").alias("last_purchase"), F.count(F.lit(1)).alias("n_purchases"),
        F.round(F.sum(amount), 2).alias("total_amount")))
    for value, score in (("last_purchase", "recency_score"), ("n_purchases", "frequency_score"),
                         ("total_amount", "monetary_score")):
        customers = class_of(customers, value, class_bounds(customers, value, SCORES), score)
    return customers


# ---------------------------------------------------------------- queries


def retail_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each cohort buy in each later month."""
    return retention(dated_purchases(accepted_transactions(spark, folder)))


def retail_customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's last purchase, number of purchases and total amount, each with a rating."""
    return customer_scores(dated_purchases(accepted_transactions(spark, folder)))


# ---------------------------------------------------------------- jobs


@frees_scratch
def run_customer_reports(spark: SparkSession, input_path: str, output_path: str) -> None:
    """File-to-file job: retail CSV files in, the tables ``retention`` and ``scores`` under ``output_path``.

    Lines that don't parse and purchases without a real date are left out.
    """
    purchases = dated_purchases(read_retail_files(spark, input_path, "drop").accepted)
    write_table(retention(purchases), f"{output_path}/retention")
    write_table(customer_scores(purchases), f"{output_path}/scores")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view ``retail_lines``; tests compare them with the
# Spark queries.

#: Accepted rows with a real date (CTE ``purchases``).
PURCHASES_SQL = PARSED_RETAIL_SQL + """,
purchases AS (
  SELECT customer_id, transaction_amount, purchase_date FROM (
    SELECT *, CAST(try_strptime(transaction_date, '%d-%b-%y') AS DATE) AS parsed,
           make_date(2000 + year(parsed) % 100, month(parsed), day(parsed)) AS purchase_date
    FROM accepted WHERE regexp_full_match(transaction_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}'))
  WHERE parsed IS NOT NULL)
"""

RETENTION_SQL = PURCHASES_SQL + """,
months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month FROM purchases),
cohorts AS (SELECT customer_id, min(purchase_month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, purchase_month, count(*) AS n_active, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, purchase_month
"""

CUSTOMER_SCORES_SQL = PURCHASES_SQL + """,
customers AS (
  SELECT customer_id, CAST(max(purchase_date) AS DATE) AS last_purchase, count(*) AS n_purchases,
         round(sum(transaction_amount), 2) AS total_amount
  FROM purchases WHERE NOT isnan(transaction_amount) AND NOT isinf(transaction_amount) GROUP BY customer_id),
ranked AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_purchase) - 1 AS r,
         rank() OVER (ORDER BY n_purchases) - 1 AS f, rank() OVER (ORDER BY total_amount) - 1 AS m
  FROM customers)
SELECT customer_id, last_purchase, n_purchases, total_amount, CAST(1 + 5 * r // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * f // n AS INTEGER) AS frequency_score, CAST(1 + 5 * m // n AS INTEGER) AS monetary_score
FROM ranked
"""
