"""Link documents whose SimHash fingerprints differ in a few bits, by fuzzy hashing with the Golay code.

The perfect binary Golay code lays codewords so that every 23-bit word is within three
bits of exactly one. Two words that differ in up to two bits always share a codeword
within four bits of both, and a word has one or six of these. A fingerprint is cut into two
23-bit segments and a rest; each way in which three differing bits can fall on them leaves a
combination of codewords and equal bits that both fingerprints share. These combinations
are the keys of the join, and each candidate pair is then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh64_intdigest

from rillet.llm.components import components, saved

#: Fingerprints that differ in up to this many bits are linked; the keys below are made for three.
DIFFERENT_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
#: A key shared by more fingerprints than this is crowded: they are linked by way of their neighbours.
CROWD = 64
#: Fingerprints of more than this share of all documents are joined apart from the others.
FREQUENT_SHARE = 0.001

_SEGMENT, _CHECK_BITS = 23, 11
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
_GENERATOR = 0b101011100011


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator; codewords have remainder 0."""
    for bit in range(_SEGMENT - 1, _CHECK_BITS - 1, -1):
        values = values ^ (values >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return values


def _error_patterns() -> np.ndarray:
    """For each remainder the one or six patterns of up to four bits that have it, filled up with -1."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(_SEGMENT), n)])
    remainder = _syndromes(patterns)
    order = np.argsort(remainder, kind="stable")
    first = np.searchsorted(remainder[order], np.arange(1 << _CHECK_BITS))
    table = np.full((1 << _CHECK_BITS, 6), -1)
    table[remainder[order], np.arange(len(order)) - first[remainder[order]]] = patterns[order]
    return table


_PATTERNS = _error_patterns()


def near_codewords(segments: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each 23-bit word, six columns filled up with -1."""
    patterns = _PATTERNS[_syndromes(segments)]
    return np.where(patterns < 0, -1, (segments[:, None] ^ patterns) >> _CHECK_BITS)


@F.arrow_udf(ArrayType(LongType()))
def fuzzy_keys(fingerprints: pa.Array) -> pa.Array:
    """Keys of which two fingerprints share one whenever they differ in up to three bits.

    With a, b and r differing bits in the two segments and the 18 bits of the rest:
    r <= 1 leaves half of the rest equal, and both codewords are shared unless a or b is 3;
    r >= 2 leaves one segment equal and the other's codeword shared; and where a or b
    is 3, all else is equal.
    """
    bits = fingerprints.to_numpy(zero_copy_only=False)
    n = len(bits)
    one, other, rest = bits & (1 << _SEGMENT) - 1, bits >> _SEGMENT & (1 << _SEGMENT) - 1, bits >> 2 * _SEGMENT & (1 << 18) - 1
    near_one, near_other = near_codewords(one), near_codewords(other)
    both = np.where((near_one[:, :, None] < 0) | (near_other[:, None, :] < 0), -1, near_one[:, :, None] << 12 | near_other[:, None, :]).reshape(n, -1)
    families = [np.where(both < 0, -1, both << 9 | (rest & 511)[:, None]), np.where(both < 0, -1, both << 9 | (rest >> 9)[:, None]),
                np.where(near_other < 0, -1, one[:, None] << 12 | near_other), np.where(near_one < 0, -1, other[:, None] << 12 | near_one),
                (one << 18 | rest)[:, None], (other << 18 | rest)[:, None]]
    keys = np.hstack([np.where(keys < 0, -1, keys | family << 48) for family, keys in enumerate(families)])
    offsets = np.append(0, np.cumsum((keys >= 0).sum(1)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[keys >= 0]))


def _majority(found: list[bytes]) -> int:
    joined = b" ".join(found)
    end = np.cumsum([len(w) + 1 for w in found]).tolist()
    length = min(SHINGLE_WORDS, len(found))
    hashes = np.fromiter((xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *end], end[length - 1:])), "<u8")
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def simhash(texts: pa.Array) -> pa.Array:
    """64-bit fingerprint of each text: a bit is set if it is set in over half of the hashed three-word runs.

    A to Z count as small letters, runs repeat as often as they occur, and a shorter text is one run. Texts
    without words have fingerprint 0.
    """
    split = ((text.as_py() or "").encode().lower().split() for text in texts)
    return pa.array([_majority(found) if found else 0 for found in split], pa.int64())


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _links_by_neighbours(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints within three bits of each other, without comparing pairs.

    Of three differing bits two lie in one half of the fingerprint. Turning these two in one
    fingerprint and the third in the other gives the same value. So each fingerprint
    visits the values one turned bit away and those two away in one half, and all visitors of a
    value are linked to the first one that came over one bit. Both sides of that join are sorted: Spark judges
    the size of the visits before each fingerprint makes its thousand, and would send them all to every task.
    """
    near = [0] + [1 << i for i in range(64)]
    far = [1 << i | 1 << j for half in (range(32), range(32, 64)) for i, j in combinations(half, 2)]
    signed = [v - (1 << 64) if v >> 63 else v for v in near + far]
    visits = prints.select("fingerprint", "first_id", F.posexplode(F.lit(signed)).alias("step", "bits"))
    visits = visits.select("first_id", F.col("fingerprint").bitwiseXOR(F.col("bits")).alias("value"), (F.col("step") < len(near)).alias("near"))
    hosts = visits.where("near").groupBy("value").agg(F.min("first_id").alias("b"))
    return visits.hint("merge").join(hosts, "value").where("first_id <> b").select(F.col("first_id").alias("a"), "b").distinct()


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the ``first_id`` of distinct fingerprints, enough to connect all within three bits."""
    entries = prints.select("fingerprint", "first_id", F.explode(fuzzy_keys("fingerprint")).alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = saved(entries.join(shared, "key"))
    few = entries.where(F.col("n") <= CROWD).drop("n")
    other = few.select("key", F.col("fingerprint").alias("other"), F.col("first_id").alias("b"))
    pairs = few.join(other, "key").where((F.col("first_id") < F.col("b")) & (_differing("fingerprint", "other") <= DIFFERENT_BITS))
    crowded = entries.where(F.col("n") > CROWD).select("fingerprint", "first_id").distinct()
    return pairs.select(F.col("first_id").alias("a"), "b").distinct().union(_links_by_neighbours(crowded))


def simhash_components(documents: DataFrame) -> DataFrame:
    """Every document's fingerprint (a long) and component_id: the smallest doc_id that links of up to three bits reach.

    ``documents`` has doc_id and text; other columns are ignored. Null, empty and blank texts have fingerprint 0
    and are linked like others. A null doc_id names no component, but its row belongs to that of its fingerprint.
    Rows that repeat an id stay rows.
    """
    prints = saved(documents.select("doc_id", simhash("text").alias("fingerprint")))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    named = components(fingerprint_links(distinct.where("first_id IS NOT NULL")))
    found = (distinct.join(named, distinct.first_id == named.node, "left")
             .select("fingerprint", F.coalesce("component", "first_id").alias("component_id"), "n"))
    found = saved(found)
    # at most 1 / FREQUENT_SHARE fingerprints are this frequent, so they are sent to every task
    frequent = F.col("n") > FREQUENT_SHARE * prints.count()
    marked = prints.join(F.broadcast(found.where(frequent).select("fingerprint", "component_id", F.lit(True).alias("done"))), "fingerprint", "left")
    rest = marked.where("done IS NULL").select("doc_id", "fingerprint").join(found.where(~frequent), "fingerprint")
    columns = ["doc_id", "fingerprint", "component_id"]
    return marked.where("done").select(columns).union(rest.select(columns))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and component of every document."""
    found = simhash_components(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
