"""Recognise licence texts by a digest of their canonical form.

Case, punctuation, layout, copyright notices and spellings that mean the same are
levelled out; what is left is hashed and joined with the digests of known licences.
Whole texts are looked up, and so is every single line that mentions a licence, since
documents often carry a one-line notice. Everything runs in built-in column functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whole texts of licences, one file each, named by SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"
#: One-line notices and the licence they name.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the Apache License 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0",
}
#: Spellings, after punctuation is gone, that count as the second one.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "sub licence": "sublicense",
    "sublicence": "sublicense", "non commercial": "noncommercial", "non infringement": "noninfringement",
    "organisation": "organization", "whilst": "while", "fulfil": "fulfill", "favour": "favor", "cancelled": "canceled",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "http": "https",
}
#: What follows a copyright notice; line ends can't tell, as they change with the width of a text.
AFTER_NOTICE = (r"all rights reserved|(?:copyright(?: c)?|c) [12][0-9]{3}|permission|redistribution|everyone is|licen[cs]ed under|released under|"
                r"this (?:program|library|software|work|file|project|is)|gnomovision comes|(?:the )?(?:mit|isc|apache) licen[cs]e|"
                r"(?:the )?(?:new |simplified )?bsd|gnu|mozilla public")
#: Words of terms, which no list of holders has: a text that goes on with them is more than a notice.
TERMS = "must|shall|should|not|cannot|without|unless|only|are|is|be|been|has|have|you|your|this|these|any|pay|agree|require[sd]?"
#: A copyright notice among words in small letters: sign or word with a year or its placeholder, then the holders, however many.
NOTICE = (rf"\b(?:copyright c|(?:copyright|c) (?:year|yyyy|[12][0-9][0-9xy]{{2}}))(?= |$)(?: (?!(?:{TERMS})(?: |$))[^ ]++)*?"
          rf"(?=$| (?:{AFTER_NOTICE})\b)(?: all rights reserved\b)?+")


def canonical(text: Column) -> Column:
    """The words of a text in small letters, without copyright notices and with one spelling each."""
    spaced = F.trim(F.regexp_replace(F.lower(F.replace(text, F.lit("©"), F.lit(" c "))), r"[^\p{L}\p{N}]++", " "))
    plain = F.trim(F.regexp_replace(F.regexp_replace(spaced, NOTICE, " "), "  +", " "))
    any_spelling = "|".join(sorted(SPELLINGS, key=len, reverse=True))
    odd = F.concat(F.lit(" "), F.regexp_replace(plain, " ", "  "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        odd = F.replace(odd, F.lit(f" {spelling.replace(' ', '  ')} "), F.lit(f" {usual.replace(' ', '  ')} "))
    return F.when(plain.rlike(rf"\b(?:{any_spelling})\b"), F.trim(F.regexp_replace(odd, "  ", " "))).otherwise(plain)


def digest(text: Column) -> Column:
    """Digest of a text's canonical form; null for a text without words."""
    plain = canonical(text)
    return F.when(plain != "", F.sha2(plain, 256))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digests of the licences and notices that come with the library: digest and license_id."""
    texts = [(file.read_text(encoding="utf-8"), file.stem) for file in sorted(TEXTS.glob("*.txt"))] + list(NOTICES.items())
    rows = F.explode(F.array(*(F.struct(F.lit(text).alias("text"), F.lit(name).alias("license_id")) for text, name in texts)))
    return spark.range(1).select(rows.alias("r")).select(digest(F.col("r.text")).alias("digest"), "r.license_id")


def license_matches(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of every document: doc_id, license_id of the whole text, and notices.

    ``known`` has digest and license_id; of several names for one digest the smallest
    counts. ``notices`` lists, in order of name, the licences that single lines stand
    for. Null and empty texts, and those unlike any licence, have a null license_id
    and no notices. Rows that repeat a doc_id are one document.
    """
    known = known.where("digest IS NOT NULL").groupBy("digest").agg(F.min("license_id").alias("license_id"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("(?i)licen[cs]e"))
    digests = documents.select("doc_id", digest(F.col("text")).alias("whole"),
                               F.when(F.col("text").rlike("(?i)licen[cs]e"), F.transform(lines, digest)).alias("lines"))
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("whole").alias("digest"))),
                     F.coalesce(F.transform("lines", lambda d: F.struct(F.lit(False).alias("whole"), d.alias("digest"))), F.array()))
    found = digests.select("doc_id", F.explode(parts).alias("p")).select("doc_id", "p.whole", "p.digest").join(known, "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document as a whole, and of its notice lines."""
    return license_matches(spark.read.parquet(f"{folder}/documents.parquet"), known_licenses(spark))
