"""Line dedup: drop the lines that many documents share, such as menus and notices.

Lines are compared by a hash of their text without outer white space and case. The hashes are
range-partitioned with the document as a second key and sorted by document and position, so a
line that a third of all documents have spreads over many tasks, and one look back over sorted
rows finds its first occurrence in each document. Texts stay where they are: a document that
loses lines gets a bitmap of those it keeps, compressed to its runs of ones.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.llm.storage import keyed_rows, stored, unpacked

LEAST_DOCUMENTS, LEAST_CHARACTERS = 10, 1
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WHITE_SPACE = " \t\n\x0b\x0c\r"

#: The report over table ``documents`` with the default limits, in DuckDB's SQL.
REPORT_SQL = """
WITH l AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS i
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), k AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l
), c AS (SELECT key FROM k WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(c.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (c.key IS NULL), '')) AS kept_sha256
FROM k LEFT JOIN c USING (key) GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(rows: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``key, check, row_id, line, n_lines, first`` of every line long enough to be compared.

    ``key`` and ``check`` are two hashes of the line; ``first`` marks its first occurrence in the row.
    """
    lines = rows.select("row_id", _lines(F.col("text")).alias("lines"))
    each = lines.select("row_id", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("line", "text"))
    keys = each.withColumn("text", F.translate(F.btrim("text", F.lit(_WHITE_SPACE)), _UPPER, _UPPER.lower())) \
        .where(F.char_length("text") >= max(1, least_characters)) \
        .select(F.xxhash64("text").alias("key"), F.hash("text").alias("check"), "row_id", "line", "n_lines")
    in_order = Window.partitionBy("key", "check", "row_id").orderBy("line")
    return keys.repartitionByRange("key", "check", "row_id").withColumn("first", F.row_number().over(in_order) == 1)


def keep_bitmaps(rows: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_characters: int = LEAST_CHARACTERS,
                 keep_first: bool = False) -> DataFrame:
    """``row_id, n_dropped, kept`` of the rows that lose lines: those found in ``least_documents``
    rows or more. ``kept`` has the runs of lines to keep, as (start, lines), counted from 0.

    ``rows`` has row_id, a unique whole number, and text. With ``keep_first`` the first row that
    has a common line keeps its first occurrence.
    """
    hashes = stored(line_hashes(rows, least_characters), "line-hashes")
    found = F.min(F.struct("row_id", "line")).alias("origin")
    common = hashes.where("first").groupBy("key", "check").agg(F.count(F.lit(1)).alias("n"), found) \
        .where(F.col("n") >= least_documents).drop("n")
    lost = hashes.join(common, ["key", "check"])
    if keep_first:
        lost = lost.where(F.struct("row_id", "line") != F.col("origin"))
    per_row = lost.groupBy("row_id", "n_lines").agg(F.sort_array(F.collect_list("line")).alias("lost"))
    runs = F.zip_with(F.concat(F.array(F.lit(0)), F.transform("lost", lambda i: i + 1)), F.concat("lost", F.array("n_lines")),
                      lambda start, end: F.struct(start.alias("start"), (end - start).alias("lines")))
    return per_row.select("row_id", F.size("lost").alias("n_dropped"), F.filter(runs, lambda r: r["lines"] > 0).alias("kept"))


def apply_bitmap(text: Column, kept: Column) -> Column:
    """The lines of ``text`` that ``kept`` names, joined; the whole text if it is null."""
    lines = F.flatten(F.transform(kept, lambda r: F.slice(_lines(text), r["start"] + 1, r["lines"])))
    return F.when(kept.isNull(), text).otherwise(F.array_join(lines, "\n"))


def _cut(documents: DataFrame, text: str, **limits) -> DataFrame:
    rows = keyed_rows(documents, text)
    return rows.join(keep_bitmaps(rows.select("row_id", "text"), **limits), "row_id", "left")


def drop_common_lines(documents: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The documents, with their own columns, without the lines that ``keep_bitmaps`` drops.

    Null texts stay null; a text of which nothing is left is empty. Rows that share a doc_id, or
    have none, are documents of their own.
    """
    cut = _cut(documents, text, **limits)
    return unpacked(cut.withColumn("text", apply_bitmap(F.col("text"), F.col("kept"))), documents.columns, text)


def line_report(documents: DataFrame) -> DataFrame:
    """Per document: lines, lines dropped, and the SHA-256 of what is left. No text is one empty line."""
    left = F.coalesce(apply_bitmap(F.col("text"), F.col("kept")), F.lit(""))
    return _cut(documents.select("doc_id", "text"), "text").select(
        "rest.doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), F.sha2(left.cast("binary"), 256).alias("kept_sha256"))
