"""Record tables: roster, student scores, subjects, employees, dogs and
credit checks.

Queries take ``(spark, folder)`` where ``folder`` holds the Parquet tables
``roster``, ``student_scores``, ``subjects``, ``employees``, ``dogs``,
``credit_scores`` and ``credit_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import records as R
from rillet.operators.aggregates import count_by, typed_sums
from rillet.operators.ordering import top_n, with_positions
from rillet.session import frees_scratch
from rillet.sources.lines import read_table
from rillet.sources.sinks import write_table

COUNTRY = "Canada"
CREDIT_THRESHOLD = 650
DOG_SAMPLE = 100
FIRST_DOGS = 5

EMPLOYEE_COLUMNS = ["employee_id", "name", "age", "salary"]


def greet_names(spark: SparkSession, folder: str) -> DataFrame:
    return R.greet(read_table(spark, folder, "roster")).select("student_id", "greeting")


def describe_students(spark: SparkSession, folder: str) -> DataFrame:
    return R.describe_students(read_table(spark, folder, "student_scores")).select(
        "score_id", "description")


def validate_emails(spark: SparkSession, folder: str) -> DataFrame:
    return R.flag_emails(read_table(spark, folder, "student_scores")).select(
        "score_id", "email", "email_valid")


def names_by_country(spark: SparkSession, folder: str, country: str = COUNTRY) -> DataFrame:
    return R.names_in_country(read_table(spark, folder, "roster"), country).select(
        "student_id", "name")


def count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return count_by(read_table(spark, folder, "roster"), "country", name="n_students")


def stem_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subjects").where(F.col("is_stem")).select("subject")


def avg_score_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_averages(read_table(spark, folder, "student_scores"), "subject")


def avg_score_by_student(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_averages(read_table(spark, folder, "student_scores"), "name", "email")


def stem_score_averages(spark: SparkSession, folder: str) -> DataFrame:
    scores = R.stem_scores(read_table(spark, folder, "student_scores"),
                           read_table(spark, folder, "subjects"))
    return R.score_averages(scores, "subject")


def employees_default_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with its place by name, age, salary (nulls last), then id."""
    order = [F.col("name").asc_nulls_last(), F.col("age").asc_nulls_last(),
             F.col("salary").asc_nulls_last(), F.col("employee_id").asc()]
    return with_positions(read_table(spark, folder, "employees").select(*EMPLOYEE_COLUMNS), order)


def employees_by_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with its place by salary (highest first), name, age, id."""
    order = [F.col("salary").desc_nulls_last(), F.col("name").asc_nulls_last(),
             F.col("age").asc_nulls_last(), F.col("employee_id").asc()]
    return with_positions(read_table(spark, folder, "employees").select(*EMPLOYEE_COLUMNS), order)


def sum_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Type-directed sums: employee records field by field, dog ages, OR of shots."""
    employees = read_table(spark, folder, "employees").select(
        F.col("age").alias("employee_age_sum"), F.col("salary").alias("employee_salary_sum"))
    dogs = read_table(spark, folder, "dogs").select(
        F.col("age").alias("dog_age_sum"), F.col("has_current_shots").alias("any_dog_has_shots"))
    records = employees.unionByName(dogs, allowMissingColumns=True)
    return records.agg(*typed_sums(records))


def healthy_dogs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dogs").where(F.col("has_current_shots")).select(
        "seq", "name", "age")


def avg_healthy_age(spark: SparkSession, folder: str, n: int = DOG_SAMPLE) -> DataFrame:
    return R.sample_mean_age(healthy_dogs(spark, folder), n)


def first_n_dogs(spark: SparkSession, folder: str, n: int = FIRST_DOGS) -> DataFrame:
    head = top_n(read_table(spark, folder, "dogs"), n, [F.asc("seq")])
    return head.select("position", "seq", "name", "age", "has_current_shots")


def credit_check(spark: SparkSession, folder: str, threshold: int = CREDIT_THRESHOLD) -> DataFrame:
    return R.credit_check(read_table(spark, folder, "credit_requests"),
                          read_table(spark, folder, "credit_scores"), threshold)


def avg_credit_score(spark: SparkSession, folder: str) -> DataFrame:
    return R.batch_credit_means(read_table(spark, folder, "credit_requests"),
                                read_table(spark, folder, "credit_scores"))


def invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Score records whose e-mail is not well formed: the data-quality table."""
    scores = R.flag_emails(read_table(spark, folder, "student_scores"))
    return scores.where(~F.col("email_valid")).select("score_id", "name", "email", "subject")


# ---------------------------------------------------------------- jobs


@frees_scratch
def run_email_quality(spark: SparkSession, folder: str, output_path: str) -> None:
    """Write the score records whose e-mail is not well formed to a data-quality table."""
    write_table(invalid_emails(spark, folder), output_path)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named as the tables; tests compare them with
# the Spark queries.

GREETINGS_SQL = """
SELECT student_id, 'Hello, ' || coalesce(name, 'null') || '!' AS greeting FROM roster
"""

DESCRIPTIONS_SQL = """
SELECT score_id, 'name: ' || coalesce(name, 'null') || ', email: ' || coalesce(email, 'null')
       || ', subject: ' || coalesce(subject, 'null') || ', score: '
       || coalesce(CAST(score AS VARCHAR), 'null') AS description
FROM student_scores
"""

EMAIL_FLAGS_SQL = r"""
SELECT score_id, email,
       coalesce(regexp_full_match(email, '[^@\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+@[^@\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), false)
         AS email_valid
FROM student_scores
"""

INVALID_EMAILS_SQL = """
SELECT s.score_id, s.name, s.email, s.subject
FROM student_scores s JOIN (""" + EMAIL_FLAGS_SQL + """) f ON s.score_id = f.score_id
WHERE NOT f.email_valid
"""

NAMES_IN_COUNTRY_SQL = """
SELECT student_id, name FROM roster WHERE country = 'Canada'
"""

COUNTRY_COUNTS_SQL = """
SELECT country, count(*) AS n_students FROM roster GROUP BY country
"""

STEM_SUBJECTS_SQL = """
SELECT subject FROM subjects WHERE is_stem
"""

SUBJECT_AVERAGES_SQL = """
SELECT subject, count(*) AS n_records, count(score) AS n_scored, avg(score) AS avg_score
FROM student_scores GROUP BY subject
"""

STUDENT_AVERAGES_SQL = """
SELECT name, email, count(*) AS n_records, count(score) AS n_scored, avg(score) AS avg_score
FROM student_scores GROUP BY name, email
"""

STEM_AVERAGES_SQL = """
SELECT s.subject, count(*) AS n_records, count(score) AS n_scored, avg(score) AS avg_score
FROM student_scores s JOIN (SELECT DISTINCT subject FROM subjects WHERE is_stem) t
  ON s.subject = t.subject
GROUP BY s.subject
"""

EMPLOYEE_DEFAULT_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY name NULLS LAST, age NULLS LAST, salary NULLS LAST,
                          employee_id) AS position, employee_id, name, age, salary
FROM employees
"""

EMPLOYEE_SALARY_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, name NULLS LAST, age NULLS LAST,
                          employee_id) AS position, employee_id, name, age, salary
FROM employees
"""

TYPED_SUMS_SQL = """
SELECT (SELECT coalesce(sum(age), 0) FROM employees)::BIGINT AS employee_age_sum,
       (SELECT coalesce(sum(salary), 0) FROM employees)::BIGINT AS employee_salary_sum,
       (SELECT coalesce(sum(age), 0) FROM dogs)::BIGINT AS dog_age_sum,
       (SELECT coalesce(bool_or(has_current_shots), false) FROM dogs) AS any_dog_has_shots
"""

HEALTHY_DOGS_SQL = """
SELECT seq, name, age FROM dogs WHERE has_current_shots
"""

HEALTHY_SAMPLE_SQL = """
SELECT count(*) AS sample_size, avg(age) AS avg_age
FROM (SELECT * FROM dogs WHERE has_current_shots ORDER BY seq LIMIT 100)
"""

FIRST_DOGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS position, seq, name, age,
       has_current_shots
FROM dogs ORDER BY seq LIMIT 5
"""

CREDIT_CHECK_SQL = """
SELECT a.applicant_id, s.score, coalesce(s.score >= 650, false) AS passed
FROM (SELECT DISTINCT applicant_id FROM credit_requests WHERE applicant_id IS NOT NULL) a
LEFT JOIN credit_scores s ON a.applicant_id = s.applicant_id
"""

BATCH_CREDIT_MEANS_SQL = """
SELECT r.batch_id, count(*) AS n_requested, count(s.score) AS n_scored, avg(s.score) AS avg_score
FROM credit_requests r LEFT JOIN credit_scores s ON r.applicant_id = s.applicant_id
GROUP BY r.batch_id
"""
