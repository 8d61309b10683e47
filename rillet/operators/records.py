"""Record-table operators: greetings, descriptions, data-quality flags,
roster and subject filters, score averages, dog samples and credit checks.

Each is a ``DataFrame -> DataFrame`` function taking column values and
parameters explicitly; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import email_is_valid


def _text_or_null(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def greet(df: DataFrame, name: str = "name", out: str = "greeting") -> DataFrame:
    """Add ``'Hello, <name>!'``; a null name is written as ``null``."""
    return df.withColumn(out, F.concat(F.lit("Hello, "), _text_or_null(name), F.lit("!")))


def describe_students(scores: DataFrame, out: str = "description") -> DataFrame:
    """Add ``'name: …, email: …, subject: …, score: …'`` (nulls as ``null``)."""
    parts = []
    for i, c in enumerate(["name", "email", "subject", "score"]):
        parts += [F.lit(("" if i == 0 else ", ") + c + ": "), _text_or_null(c)]
    return scores.withColumn(out, F.concat(*parts))


def flag_emails(scores: DataFrame, email: str = "email", out: str = "email_valid") -> DataFrame:
    """Add whether the email is well formed (see :func:`email_is_valid`)."""
    return scores.withColumn(out, email_is_valid(email))


def names_in_country(roster: DataFrame, country: str) -> DataFrame:
    """Roster rows whose country equals ``country`` exactly (null never matches)."""
    return roster.where(F.col("country") == F.lit(country))


def score_averages(scores: DataFrame, *keys: str) -> DataFrame:
    """Per group: ``n_records``, ``n_scored`` (non-null scores), ``avg_score``."""
    return scores.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("avg_score"))


def stem_scores(scores: DataFrame, subjects: DataFrame) -> DataFrame:
    """Score records whose subject is listed as STEM (exact match)."""
    stem = subjects.where(F.col("is_stem")).select("subject").distinct()
    return scores.join(stem, "subject")


def first_by(df: DataFrame, order: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` (a unique key)."""
    return df.orderBy(order).limit(n)


def sample_mean_age(dogs: DataFrame, n: int) -> DataFrame:
    """Size and mean non-null age of the first ``n`` dogs by ``seq``."""
    sample = first_by(dogs, "seq", n)
    return sample.agg(F.count(F.lit(1)).alias("sample_size"), F.avg("age").alias("avg_age"))


def credit_check(requests: DataFrame, scores: DataFrame, threshold: int) -> DataFrame:
    """Pass or fail per distinct requested applicant: ``score >= threshold``.

    Applicants without a score row or with a null score fail.
    """
    applicants = requests.where(F.col("applicant_id").isNotNull()).select("applicant_id").distinct()
    looked = applicants.join(scores.select("applicant_id", "score"), "applicant_id", "left")
    return looked.select("applicant_id", "score",
                         F.coalesce(F.col("score") >= F.lit(threshold), F.lit(False)).alias("passed"))


def batch_credit_means(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Per request batch: rows, rows with a score and the mean of those scores.

    A repeated applicant counts again; unknown ids and null scores are ignored.
    """
    # Rows without an id match nothing; in the join they would all meet in one task.
    named = F.col("applicant_id").isNotNull()
    looked = (requests.where(named).join(scores.select("applicant_id", "score"), "applicant_id", "left").select("batch_id", "score")
              .unionByName(requests.where(~named).select("batch_id", F.lit(None).cast(scores.schema["score"].dataType).alias("score"))))
    return looked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_requested"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("avg_score"))
