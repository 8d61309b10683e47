"""Landing job: trip CSV files that arrive in a folder become typed trips, rejects and a ledger of files.

The folder holds plain text files, each in a folder of its own that carries its
name (``source_file=<name>/``, as :func:`rillet.sources.lines.write_text_files`
lays them out). The file source hands over each file whole, in one micro-batch,
and records it in the checkpoint; a batch that is run again after a failure
replaces its own output. So every file is accounted for exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.ingest import TRIP_COLUMNS, TRIP_REJECT_COLUMNS, parse_trip
from rillet.sources.lines import number_lines, text_pieces
from rillet.streaming.runner import Trigger, prepare, read_batches, write_batch

LEDGER_SCHEMA = ("source_file string, n_lines bigint, n_accepted bigint, n_rejected bigint, total_amount double, "
                 "batch_id bigint")
#: The file source forgets files older than this and would then pass over late ones; it is never reached.
MAX_FILE_AGE = "36500d"


def stream_named_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the text files landing in ``folder``: their lines, and which piece of which file each is from."""
    reader = spark.readStream.schema("value string, source_file string").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return text_pieces(reader.format("text").load(folder), "source_file")


def file_ledger(parsed: DataFrame) -> DataFrame:
    """Lines, accepted and rejected lines and total accepted amount of every file of parsed trip lines."""
    ok = F.col("reason").isNull()
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(ok, 1)).alias("n_accepted"),
        F.count(F.when(~ok, 1)).alias("n_rejected"),
        F.coalesce(F.sum(F.when(ok, F.col("total_amount"))), F.lit(0.0)).alias("total_amount"))


def start_trip_landing(spark: SparkSession, folder: str, output: str, checkpoint: str, trigger: Trigger = Trigger(),
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process the trip files landing in ``folder``.

    Writes under ``output``: ``trips`` (typed), ``rejects`` (with source_file, line_no,
    line and reason) and ``files`` (the ledger). Lines are numbered within their file, so equal lines of a
    file stay apart and a reject can be found in its file. Each batch's lines are parsed once.
    """
    prepare(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_trip(number_lines(batch)).persist()
        try:
            ok = F.col("reason").isNull()
            write_batch(parsed.where(ok).select("source_file", "line_no", *TRIP_COLUMNS), f"{output}/trips", batch_id)
            write_batch(parsed.where(~ok).select(*TRIP_REJECT_COLUMNS), f"{output}/rejects", batch_id)
            write_batch(file_ledger(parsed), f"{output}/files", batch_id)
        finally:
            parsed.unpersist()

    lines = stream_named_files(spark, folder, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def landed_files(spark: SparkSession, output: str) -> DataFrame:
    """One row per file that :func:`start_trip_landing` has processed.

    A name whose lines landed in several files, hence maybe in several batches, is added up.
    """
    ledger = read_batches(spark, f"{output}/files", LEDGER_SCHEMA)
    counts = [F.sum(c).alias(c) for c in ("n_lines", "n_accepted", "n_rejected", "total_amount")]
    return ledger.groupBy("source_file").agg(*counts)
