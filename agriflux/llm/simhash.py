"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agriflux.llm.components import connected_components
from agriflux.session import materialize

# Bytes of a text whose words are held in memory at once.
STRETCH = 1_000_000


def word_stretches(text: str, overlap: int) -> Iterator[list[bytes]]:
    """The text's words, lower-cased in A-Z and split at ASCII white space, a stretch at a time.

    Each stretch begins with the last ``overlap`` words of the one before.
    """
    data, start, words = text.encode().lower(), 0, []
    while start < len(data):
        gap = re.compile(rb"[\x20\x09-\x0D]").search(data, start + STRETCH)
        end = gap.start() if gap else len(data)
        words = words[len(words) - min(overlap, len(words)):] + data[start:end].split()
        start = end
        yield words


def fingerprint(text: str, width: int) -> int:
    """64-bit SimHash: a bit is set when it is set in over half the XXH64 hashes of the shingles."""
    counts, total, words = np.zeros(64, np.int64), 0, []

    def add(grams: Iterable[tuple[bytes, ...]]) -> None:
        nonlocal counts, total
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(gram), 42) for gram in grams), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)

    for words in word_stretches(text, width - 1):
        add(zip(*(words[at:] for at in range(width))))
    if words and not total:
        add([tuple(words)])
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, width: int = 3) -> Column:
    """The SimHash of a text as a signed 64-bit integer; null and blank texts have fingerprint 0."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", width) for t in texts], dtype=np.uint64).astype(np.int64)

    return simhash(text)


def changed_bits(value: str, bits: int) -> str:
    """SQL for an array: a value of so many bits, then the value with each one of them flipped."""
    return f"concat(array({value}), transform(sequence(0, {bits - 1}), i -> {value} ^ shiftleft(1L, i)))"


def link_crowded(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join fingerprints at most two bits apart, however many are alike.

    Each is listed under itself and itself with one bit flipped: two fingerprints differ in one or two
    bits exactly when they share such an entry. An entry has at most 65 members, all linked to the smallest.
    """
    entries = prints.select("fingerprint", F.explode(F.expr(changed_bits("fingerprint", 64))).alias("entry"))
    return entries.select(F.col("fingerprint").alias("a"), F.min("fingerprint").over(Window.partitionBy("entry")).alias("b"))


def link_fingerprints(distinct: DataFrame, crowd: int = 64) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at most two bits apart, directly or through others.

    Multi-index hashing: one table for each 32-bit half of the fingerprint. Of two bits that differ, one
    half has at most one, so each fingerprint looks up its halves and all their one-bit changes, and
    the complete distance to every match is verified. A table place with more than ``crowd``
    fingerprints is not matched pair by pair: whoever looks it up is linked by ``link_crowded``.

    A fingerprint makes 66 lookups, which size estimates miss; the join is told to shuffle, so that they
    are never gathered to be sent to every task.
    """
    halves = F.expr("inline(array(struct(0 AS half, fingerprint & 4294967295L AS place), "
                    "struct(1 AS half, shiftrightunsigned(fingerprint, 32) AS place)))")
    table = distinct.select("fingerprint", halves)
    order = Window.partitionBy("half", "place").orderBy("fingerprint")
    places = (table.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= crowd + 1)
              .groupBy("half", "place").agg(F.collect_list("fingerprint").alias("members")))
    ball = F.explode(F.expr(changed_bits("place", 32))).alias("place")
    found = materialize(table.select("fingerprint", "half", ball).join(places.hint("merge"), ["half", "place"])
                        .filter("size(members) > 1 or members[0] != fingerprint").select("fingerprint", "members"))
    near = (found.filter(F.size("members") <= crowd).select(F.col("fingerprint").alias("a"), F.explode("members").alias("b"))
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))
    crowded = link_crowded(found.filter(F.size("members") > crowd).select("fingerprint").distinct())
    return near.union(crowded).filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(df: DataFrame, width: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``fingerprint`` and ``component_id``, the smallest key reachable by links.

    Shingles of ``width`` words are hashed; fingerprints link at two or fewer differing bits, equal
    ones always. Work runs on distinct fingerprints, so a group of copies counts once. Blank and
    null texts share fingerprint 0 and so form a group. Rows with a null key get the smallest
    key of their group, or null if it has none; repeated rows are all returned.
    """
    prints = materialize(df.select(key, fingerprints(F.col(text), width).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = connected_components(link_fingerprints(distinct)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    members = distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(key, "fingerprint", "component_id")


def keep_one(df: DataFrame, width: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest key and text hash.

    Rows without a key come last. Different texts under one key are documents of their own; rows
    that repeat both key and text count as one. Columns and kept rows are unchanged.
    """
    named = df.withColumn("_row", F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"),
                                           F.xxhash64(text).alias("text")))
    roles = materialize(near_duplicates(named, width, "_row", text).groupBy("_row")
                        .agg(F.bool_or(F.col("_row") == F.col("component_id")).alias("stays"), F.count("*").alias("rows"))
                        .filter("not stays or rows > 1"))
    repeated = named.join(roles.filter("stays"), "_row", "left_semi").dropDuplicates(["_row"])
    return named.join(roles, "_row", "left_anti").select(df.columns).union(repeated.select(df.columns))
