"""Bounded samples of labelled texts, from which the classifiers learn."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(doc_id: Column, n: int) -> Column:
    """CRC-32 of an id written as text, modulo ``n``: splits documents into fixed folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, *, rows: int) -> DataFrame:
    """At most ``rows`` whole texts of each label as (doc_id, text, label, weight), picked evenly by hashed id.

    Null labels and null texts are left out first. Of rows that share an id one counts, with
    the smallest label and text. ``weight`` is the number of labelled documents that each row of the sample stands for.
    """
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).alias("label")).join(texts.select("doc_id"), "doc_id", "left_semi")
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    counts = known.groupBy("label").agg(F.count("*").alias("n"))
    # Hashes are spread evenly, so the first ones of each label all lie below twice their expected share.
    spread = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0 ** 53)
    first = known.join(F.broadcast(counts), "label").withColumn("at", spread).where(F.col("at") * F.col("n") <= 2 * rows + 100)
    order = Window.partitionBy("label").orderBy("at", "doc_id")
    chosen = (first.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows)
              .select("doc_id", "label", F.greatest(F.col("n") / rows, F.lit(1.0)).alias("weight")))
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))


def weights(examples: DataFrame) -> Column:
    """The examples' weight; 1 where they have none."""
    return F.col("weight") if "weight" in examples.columns else F.lit(1.0)


def log_odds_shift(labels: np.ndarray, weight: np.ndarray) -> float:
    """What to add to log-odds learned from a sample so that they hold for all rows it stands for."""
    if len(np.unique(labels)) < 2:
        return 0.0
    return float(np.log(weight[labels == 1].mean() / weight[labels == 0].mean()))
