"""Lines that many documents share, dropped from all documents but one."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriflux.session import materialize

WHITE = " \t\n\x0b\f\r"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes lines equal: white space at the ends and case of A-Z do not count."""
    return F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


def keep_bitmaps(df: DataFrame, documents: int = 5, characters: int = 40, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Which lines stay in each document that loses some, without moving any text.

    Line keys of at least ``characters`` code points found in at least ``documents`` documents stay in
    the document with the largest ``key`` only, there in all places. Returns ``key``, ``text_hash``
    and ``kept``: a bitmap of the lines in run-length form, the first and last line (from 0) of each
    run that stays. Documents not returned keep all lines.

    Lines travel as 128-bit hashes, range-partitioned by hash and document, so even a line that every
    other document holds spreads over many tasks. Each range is sorted by hash, document and position;
    runs of equal hashes stream into their first occurrence, and the ranges' results are combined.

    Null keys sort before all others. Rows that share a key but not a text are documents of their own,
    and all with the largest key keep the line; rows that repeat both count as one document.
    """
    line = line_key(F.col("_line"))
    lines = df.select(F.col(key).alias("_key"), F.xxhash64(text).alias("text_hash"), split_lines(F.col(text)).alias("_lines"))
    long = (lines.select("_key", "text_hash", F.size("_lines").alias("_size"), F.posexplode("_lines").alias("_at", "_line"))
            .filter(F.length(F.btrim("_line", F.lit(WHITE))) >= characters)
            .select(F.xxhash64(line).alias("_hash"), F.xxhash64(F.lit(1), line).alias("_more"),
                    "_key", "text_hash", "_size", "_at"))
    order = [F.col("_hash"), F.col("_more"), F.col("_key").desc()]
    ranges = long.repartitionByRange(*order).sortWithinPartitions(*order, "text_hash", "_at")
    found = materialize(ranges.groupBy("_hash", "_more", "_key", "text_hash", "_size")
                        .agg(F.collect_list("_at").alias("_places")))
    # written, so that the join deals both sides anew and can split a line that very many documents hold
    first = materialize(found.groupBy("_hash", "_more").agg(F.count("*").alias("_documents"), F.max("_key").alias("_first"))
                        .filter(F.col("_documents") >= documents))
    dropped = (found.join(first, ["_hash", "_more"]).filter(~F.col("_key").eqNullSafe(F.col("_first")))
               .groupBy("_key", "text_hash", "_size")
               .agg(F.array_sort(F.flatten(F.collect_list("_places"))).alias("_dropped")))
    between = F.zip_with(F.concat(F.array(F.lit(-1)), "_dropped"), F.concat("_dropped", F.array("_size")),
                         lambda before, after: F.struct((before + 1).alias("first"), (after - 1).alias("last")))
    return dropped.select(F.col("_key").alias(key), "text_hash",
                          F.filter(between, lambda run: run["first"] <= run["last"]).alias("kept"))


def apply_bitmaps(df: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop the lines that ``keep_bitmaps`` drops; adds ``n_lines`` (as they were) and ``n_dropped``.

    A document left without lines has an empty text, as has one whose text is null. Rows and other
    columns stay as they are; columns already called ``n_lines`` or ``n_dropped`` are replaced.
    """
    runs = bitmaps.select(F.col(key).alias("_key"), F.col("text_hash").alias("_text_hash"), F.col("kept").alias("_kept"))
    marked = df.join(runs, df[key].eqNullSafe(F.col("_key")) & (F.xxhash64(df[text]) == F.col("_text_hash")), "left")
    # the array of one element lets the lines be split once, not for every run
    lines = F.transform(F.array(split_lines(F.col(text))), lambda lines: F.flatten(F.transform(
        F.col("_kept"), lambda run: F.slice(lines, run["first"] + 1, run["last"] - run["first"] + 1))))[0]
    stay = F.aggregate("_kept", F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1)
    n_lines = F.size(split_lines(F.col(text)))
    return marked.withColumns({
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.coalesce(n_lines - stay, F.lit(0)).cast("long"),
        text: F.when(F.col("_kept").isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(lines, "\n")),
    }).drop("_key", "_text_hash", "_kept")
