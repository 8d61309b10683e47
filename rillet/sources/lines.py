"""Line tables: text files as they land, one row per physical line.

A line table has the columns ``line_id bigint, source_file string,
line_no int, line string``. Jobs take line tables so that the same code runs
over a stored table of raw lines or over text files read here. Files are
read with the text source, never the CSV reader: the CSV reader would honour
quotes, type fields and skip blank lines, all of which change the result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.joins import materialize

LINE_COLUMNS = ["line_id", "source_file", "line_no", "line"]


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``.

    With ``spread`` the rows are dealt out over every core when the scan
    itself yields fewer tasks than that (see :func:`spread_rows`).
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame, probe: DataFrame | None = None) -> DataFrame:
    """Deal rows round-robin over all cores if the input has fewer partitions.

    A table stored as a few large row groups scans as a few tasks, leaving
    CPU-heavy parsing on a handful of cores. Parsing costs far more than a
    round-robin exchange of the raw rows, so the rows are spread first. When
    the scan already has at least one task per core, as it does for large
    inputs, nothing is added. ``probe`` (default ``df``) is the plan whose
    partition count decides; pass the plain scan when ``df`` holds joins, so
    that planning runs no stage.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (probe if probe is not None else df).rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def text_pieces(text: DataFrame, name: str | None = None) -> DataFrame:
    """Lines of a text scan (batch or stream) with their file and the piece of it that a task reads.

    ``source_file`` is the column ``name`` of the scan, or the file's path.
    """
    path = F.col("_metadata.file_path")
    return text.select(F.col("value").alias("line"), (F.col(name) if name else path).alias("source_file"),
                       path.alias("file_path"), F.col("_metadata.file_block_start").alias("block_start"))


def number_lines(pieces: DataFrame) -> DataFrame:
    """The line table of :func:`text_pieces`, with exact 1-based line numbers.

    A task reads its pieces one after the other, so a line's place in its task, less that of the
    piece's first line, plus the lines of the file's earlier pieces gives its number.
    A first scan counts the lines of each piece, a small table; the second numbers the lines as
    it reads them. The lines themselves are neither copied nor shuffled. If the second scan cuts
    the files in another way, or they have changed, the job fails instead of numbering wrongly.
    """
    placed = pieces.withColumn("_row", F.monotonically_increasing_id())
    counts = placed.groupBy("file_path", "block_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    place = F.col("_row") - F.col("_first")
    number = F.when((place >= 0) & (place < F.col("_n")), F.col("_before") + place + 1).otherwise(
        F.raise_error(F.concat(F.lit("changed, or read in other pieces, while its lines were numbered: "), F.col("file_path"))))
    return (placed.join(counts, ["file_path", "block_start"], "left")
            .select("source_file", number.cast("int").alias("line_no"), "line", "file_path")
            .select(F.xxhash64("file_path", "line_no").alias("line_id"), "source_file", "line_no", "line"))


def _hold_pieces(spark: SparkSession) -> None:
    """Cut files into the same pieces in every read of the session.

    Small inputs are cut by the number of cores, which changes when executors come and go.
    """
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))


def read_line_table(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read text files into a line table; ``source_file`` is each file's path.

    Large files are read in several pieces, which leaves the numbers as they are. ``line_id`` is
    a hash of file and number.
    """
    _hold_pieces(spark)
    return number_lines(text_pieces(spark.read.text([paths] if isinstance(paths, str) else list(paths))))


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write a line table as real text files, one for each ``source_file``.

    The lines of a file, in order of line_no and line_id, each end in a line feed. The file lies in
    the folder ``source_file=<name>``, the name escaped as Spark does for partitions, so
    that any reader gets the names back. Files are written side by side, each by one task, and
    added to what the folder holds.
    """
    (lines.repartition("source_file").sortWithinPartitions("source_file", "line_no", "line_id")
     .select("source_file", F.col("line").alias("value")).write.mode("append").partitionBy("source_file").text(folder))


def read_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """The line table of the files that :func:`write_text_files` wrote, under their stored names."""
    _hold_pieces(spark)
    return number_lines(text_pieces(spark.read.schema("value string, source_file string").text(folder), "source_file"))


def lines_of_files(lines: DataFrame, names: Iterable[str]) -> DataFrame:
    """Lines of the listed files of a line table; absent names add no rows.

    A name listed twice is read once. The list is a filter on the scan, which
    skips row groups that hold none of the files.
    """
    return lines.where(F.col("source_file").isin(list(dict.fromkeys(names))))


def read_text_optional(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the lines of the listed text files that exist; missing ones add nothing.

    Existence is checked through the Hadoop file system of each path, so the
    read never fails on a missing file and no other error is swallowed.
    """
    existing = [p for p in dict.fromkeys(paths) if _path_exists(spark, p)]
    if not existing:
        return spark.createDataFrame([], "line_id bigint, source_file string, line_no int, line string")
    return read_line_table(spark, existing)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
