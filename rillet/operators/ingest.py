"""Ingest jobs: raw lines or messages to typed rows, with explicit error policies.

Every parser returns the input rows with typed columns and a nullable
``reason``: null for an accepted row, else a short code naming the first rule
it broke. Accepted and rejected rows are then two filters of one plan, so a
row is never in both and ``accepted + rejected`` always equals the input.
All parsing is built-in Column functions; no Python runs per row.

Error policies (``on_error``):

* ``"fail"``       -- any rejected row fails the job, naming its ``line_id``.
* ``"drop"``       -- rejected rows are left out.
* ``"quarantine"`` -- rejected rows are kept aside with their reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import field, parse_double, parse_int, parse_local_datetime, split_fields, trimmed_fields
from rillet.sources.lines import spread_rows


class Ingested(NamedTuple):
    """Accepted rows and rejected rows of one parse."""

    accepted: DataFrame
    rejected: DataFrame


# --------------------------------------------------------------------------
# First line of each file


def mark_first_lines(lines: DataFrame) -> DataFrame:
    """Add ``_first``: true for the line with the smallest ``line_no`` of its file.

    The per-file minimum is a partial aggregate (one row per file), joined back
    to the lines; a file with very many lines is split by adaptive execution.
    """
    firsts = lines.groupBy("source_file").agg(F.min("line_no").alias("_first_no"))
    return lines.join(firsts, "source_file", "left").withColumn(
        "_first", F.coalesce(F.col("line_no") == F.col("_first_no"), F.lit(False))).drop("_first_no")


def drop_first_lines(lines: DataFrame) -> DataFrame:
    """Remove the first line (smallest ``line_no``) of every ``source_file``."""
    return mark_first_lines(lines).where(~F.col("_first")).drop("_first")


# --------------------------------------------------------------------------
# Retail transactions: customer_id,trans_date,tran_amount

RETAIL_COLUMNS = ["line_id", "source_file", "line_no", "customer_id", "transaction_date",
                  "transaction_amount"]
QUARANTINE_COLUMNS = ["line_id", "source_file", "line", "reason"]


def parse_retail(lines: DataFrame) -> DataFrame:
    """Type retail CSV lines (header lines already removed).

    Fields are split on ``,`` with trailing empty fields discarded; at least
    three are needed and extra ones are ignored. ``customer_id`` and
    ``transaction_date`` are kept verbatim; ``transaction_amount`` is a
    decimal floating-point number, surrounding blanks allowed.
    Reasons: ``short_row`` (fewer than 3 fields, blank lines included) and
    ``bad_amount``.
    """
    fields = split_fields("line")
    parsed = lines.withColumn("_f", fields)
    amount = parse_double(field(F.col("_f"), 2))
    return (parsed
            .withColumn("customer_id", field(F.col("_f"), 0))
            .withColumn("transaction_date", field(F.col("_f"), 1))
            .withColumn("transaction_amount", amount)
            .withColumn("reason", F.when(F.size("_f") < 3, F.lit("short_row"))
                        .when(F.col("transaction_amount").isNull(), F.lit("bad_amount")))
            .drop("_f"))


def ingest_retail(lines: DataFrame, on_error: str = "quarantine") -> Ingested:
    """Retail ingest of a line table under an error policy.

    The first line of every file is dropped unconditionally, header or not.
    The per-file minimum reads the narrow ``source_file, line_no`` scan; the
    marked lines are then spread over the cores (when the scan has fewer
    tasks than cores) before the parse.
    """
    parsed = parse_retail(spread_rows(mark_first_lines(lines), probe=lines))
    return _apply_policy(parsed, RETAIL_COLUMNS, QUARANTINE_COLUMNS, on_error, "retail line",
                         skip="_first")


def ingest_retail_strict(lines: DataFrame) -> DataFrame:
    """Retail ingest that fails the whole job on the first malformed line."""
    return ingest_retail(lines, "fail").accepted.drop("source_file", "line_no")


def ingest_retail_clean(lines: DataFrame) -> Ingested:
    """Retail ingest that keeps good rows and quarantines the rest; never fails."""
    return ingest_retail(lines, "quarantine")


# --------------------------------------------------------------------------
# Card transactions: number,card_type,amount,account_number,expiry,transaction_time

CARD_FIELDS = ["number", "card_type", "amount", "account_number", "expiry", "transaction_time"]
CARD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "number", "card_type", "amount",
                "account_number", "expiry", "transaction_time"]
DEAD_LETTER_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "reason"]


def parse_card(messages: DataFrame) -> DataFrame:
    """Type card messages (``msg_value`` holds the CSV record).

    Fields are split on ``,`` (quotes have no meaning) with trailing empty
    fields discarded; exactly six are required. Each is trimmed of characters
    at or below U+0020; all stay text except ``amount``, a decimal
    floating-point number. Reasons: ``null_value``, ``bad_arity``,
    ``bad_amount``. Works on batch and streaming DataFrames alike.
    """
    parsed = messages.withColumn("_f", split_fields("msg_value")).withColumn("_f", trimmed_fields("msg_value", "_f"))
    for i, name in enumerate(CARD_FIELDS):
        value = field(F.col("_f"), i)
        parsed = parsed.withColumn(name, parse_double(value, trim=False) if name == "amount" else value)
    reason = (F.when(F.col("msg_value").isNull(), F.lit("null_value"))
              .when(F.size("_f") != 6, F.lit("bad_arity"))
              .when(F.col("amount").isNull(), F.lit("bad_amount")))
    return parsed.withColumn("reason", reason).drop("_f")


def ingest_card(messages: DataFrame, on_error: str = "quarantine") -> Ingested:
    """Card ingest of a message table or stream under an error policy."""
    return _apply_policy(parse_card(messages), CARD_COLUMNS, DEAD_LETTER_COLUMNS, on_error,
                         "card message", id_column="kafka_offset")


def distinct_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message position (topic, partition, offset).

    A redelivered message is a copy identical in every column, so keeping
    distinct rows of the projected columns keeps one row per position. The
    de-duplication is a hash aggregate on those columns, with no per-group
    buffers and no sort.
    """
    return messages.distinct()


# --------------------------------------------------------------------------
# Taxi trips: 20 positional fields, index 14 ignored

TRIP_TEXT = {0: "vendor_id", 3: "store_and_fwd_flag"}
TRIP_TIMES = {1: "pickup_datetime", 2: "dropoff_datetime"}
TRIP_INTS = {4: "ratecode_id", 5: "pu_location_id", 6: "do_location_id", 7: "passenger_count",
             17: "payment_type", 18: "trip_type"}
TRIP_DOUBLES = {8: "trip_distance", 9: "fare_amount", 10: "extra", 11: "mta_tax",
                12: "tip_amount", 13: "tolls_amount", 15: "improvement_surcharge",
                16: "total_amount", 19: "congestion_surcharge"}
TRIP_COLUMNS = ["line_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
                "ratecode_id", "pu_location_id", "do_location_id", "passenger_count",
                "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge", "total_amount", "payment_type", "trip_type",
                "congestion_surcharge"]
TRIP_REJECT_COLUMNS = ["line_id", "source_file", "line_no", "line", "reason"]


def parse_trip(lines: DataFrame) -> DataFrame:
    """Type taxi trip CSV lines; a header line simply fails.

    Fields are split on ``,`` with trailing empty fields discarded; at least
    20 are needed and fields after index 19 are ignored. Every field is
    trimmed of characters at or below U+0020. Times are
    ``yyyy-MM-dd HH:mm:ss`` with the smart resolution of
    :func:`rillet.functions.parse_local_datetime`; integers are signed digits;
    decimals are decimal floating-point text; field 14 is ignored.
    Reason: ``too_few_fields``, else that of the lowest failing field:
    ``bad_datetime``, ``bad_integer`` or ``bad_number``.
    """
    fields = lines.withColumn("_f", split_fields("line")).withColumn("_f", trimmed_fields("line", "_f"))
    # Fields of one kind are parsed as an array, by one expression: an expression for each field makes
    # a generated method so long that the JVM never compiles it.
    kinds = {"_times": (TRIP_TIMES, lambda text: parse_local_datetime(text), "bad_datetime"),
             "_ints": (TRIP_INTS, lambda text: parse_int(text, trim=False), "bad_integer"),
             "_doubles": (TRIP_DOUBLES, lambda text: parse_double(text, trim=False), "bad_number")}
    parsed = fields.withColumns({kind: F.transform(F.array(*[field(F.col("_f"), i) for i in names]), parse)
                                 for kind, (names, parse, _) in kinds.items()})
    values = {i: (name, field(F.col("_f"), i), None) for i, name in TRIP_TEXT.items()}
    for kind, (names, _, code) in kinds.items():
        values |= {i: (name, field(F.col(kind), place), code) for place, (i, name) in enumerate(names.items())}
    codes = [F.when(value.isNull(), F.lit(code)) for _, (_, value, code) in sorted(values.items()) if code]
    reason = F.when(F.size("_f") < 20, F.lit("too_few_fields")).otherwise(F.coalesce(*codes))
    return parsed.select(*lines.columns, *[value.alias(name) for _, (name, value, _) in sorted(values.items())],
                         reason.alias("reason"))


def ingest_taxi(lines: DataFrame, on_error: str = "drop") -> Ingested:
    """Taxi ingest of a line table or stream under an error policy."""
    return _apply_policy(parse_trip(lines), TRIP_COLUMNS, TRIP_REJECT_COLUMNS, on_error, "trip line")


# --------------------------------------------------------------------------


def rows_where(parsed: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    """The ``columns`` of the rows where ``keep`` holds, as a generator.

    A plain filter on a column computed from the parse would be pushed below
    the parse and would repeat every parsing expression inside the filter.
    Emitting each kept row as a one-element array, and no array otherwise,
    splits the rows after the parse, which then runs once per row.
    """
    record = F.array(F.struct(*[F.col(c) for c in columns]))
    return parsed.select(F.inline(F.when(keep, record)))


def _apply_policy(parsed: DataFrame, good_columns: list[str], bad_columns: list[str],
                  on_error: str, what: str, id_column: str = "line_id",
                  skip: str | None = None) -> Ingested:
    """Split parsed rows by ``reason`` under a policy; rows flagged by the
    boolean column ``skip`` (such as header lines) belong to neither side."""
    ok = F.col("reason").isNull()
    skipped = F.col(skip) if skip else F.lit(False)
    if on_error == "fail":
        # The check runs in the generator that emits accepted rows, so it
        # runs for every row whatever columns a later step keeps; even a
        # count of the result fails on a malformed row.
        error = F.raise_error(F.concat(
            F.lit(f"malformed {what} {id_column}="), F.col(id_column).cast("string"),
            F.lit(" reason="), F.col("reason")))
        record = F.array(F.struct(*[F.col(c) for c in good_columns]))
        accepted = parsed.select(F.inline(
            F.when(skipped, F.lit(None)).when(ok, record).otherwise(error)))
        return Ingested(accepted, rows_where(parsed, F.lit(False), bad_columns))
    if on_error not in ("drop", "quarantine"):
        raise ValueError(f"on_error must be fail, drop or quarantine, not {on_error!r}")
    return Ingested(rows_where(parsed, ~skipped & ok, good_columns),
                    rows_where(parsed, ~skipped & ~ok, bad_columns))
