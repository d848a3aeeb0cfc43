"""The operators of this package applied to the standard tables of a folder.

Every job takes ``(spark, tables_dir)`` and covers the whole table. Vocabulary files of public
tokenizers are read from the folder that ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agriflux.llm import (
    collocations,
    decontamination,
    fertility,
    line_dedup,
    main_text,
    ngram_scoring,
    packing,
    quality_classifier,
    sharding,
    simhash,
    token_files,
    toxicity,
    whitening,
)
from agriflux.session import new_run_dir
from agriflux.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, key: str = "doc_id") -> Column:
    """A document's fold, 0 to ``folds - 1``, fixed by its id alone."""
    return F.crc32(F.col(key).cast("string")) % folds


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page, without menus, adverts, comments and markup."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; labels of a quarter of the documents are never learned from."""
    docs, held_out = read_table(spark, folder, "documents"), fold(4) == 2
    model = quality_classifier.train(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; labels of a fifth of the documents are never learned from."""
    docs, held_out = read_table(spark, folder, "documents"), fold(5) == 0
    model = toxicity.train(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), width=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts, tokenizer measures and verdict of the quality rules for every document."""
    judged = fertility.quality_verdict(F.col("text"), F.col("lang"), vocabulary("piece_bpe_32k.model"))
    return (read_table(spark, folder, "documents").select("doc_id", judged.alias("rules"))
            .select("doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines",
                    "rules.n_repeat_words", "rules.base_failed", "rules.kept", "rules.chars_per_token",
                    "rules.byte_share", "rules.token_entropy"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with up to one edit in ten characters."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a bigram model of the corpus, beside a smoothed unigram
    one; a seventh of the documents is never learned from."""
    docs, held_out = read_table(spark, folder, "documents"), fold(7) == 2
    scores = ngram_scoring.score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 training shards of equal row counts, each with the corpus's
    mixture of sources.

    ``size`` is the text's UTF-8 length plus an 8-byte header. ``grown_shard`` is null: another
    number of shards deals all rows anew.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "source")
    dealt = sharding.interleave(rows, 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row per piece with its place."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back: place, length and checksum of their ids."""
    store = new_run_dir(spark, "token-ids")
    files = token_files.write_store(read_table(spark, folder, "documents"), store, vocabulary("byte_bpe_50k.json"))
    return token_files.read_store(files, store).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after dropping those that five documents share, and a checksum of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    stripped = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return stripped.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first eight whitened components, one row each.

    Vectors are put on a grid of whole numbers first, so that ``deviation``, the squared distance
    from the mean times the squared number of vectors, is exact (an error beyond 64 bits).
    """
    on_grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    rows = (read_table(spark, folder, "embeddings").filter(whitening.usable(F.col("embedding")))
            .select("vec_id", on_grid.alias("vector")))
    model = whitening.fit(rows, "vector", 8)
    if model is None:
        return rows.limit(0).select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
            ("explained", "double"), ("identity_error", "double"))))
    count, sums = F.lit(model.count).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in model.sums])
    squares = F.zip_with("vector", sums, lambda x, s: (count * x - s) * (count * x - s))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return (rows.select("vec_id", F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x).alias("deviation"),
                        F.posexplode(whitening.whitened(F.col("vector"), model)).alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), count.alias("n"), "deviation", "whitened",
                    explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"), top=2000)
