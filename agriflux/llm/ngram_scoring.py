"""Log probabilities of documents under an interpolated bigram model of the whole corpus.

The model is as large as the corpus, so no task ever holds it. Documents are read in chunks of half
a million tokens. A chunk asks for the corpus counts of its distinct n-grams; the requests are dealt
by n-gram to tasks that add the counts up and answer every chunk. Each n-gram of a chunk travels
once, however often it occurs, and frequent n-grams make no hot keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from agriflux.llm.simhash import word_stretches
from agriflux.session import materialize

CHUNK_TOKENS = 500_000
# Tokens for which a task adds up the counts of n-grams.
PART_TOKENS = 4_000_000
SINGLE, PAIR = 1, 2
END, START = np.uint64(1), np.uint64(2)
CONTEXT_BUCKETS = 40
# Log probabilities are rounded to a quarter of a power of two when the mixture is learned.
STEPS, MOST_STEPS = 4, 255

CHUNK = "chunk string, lengths binary, training binary, words binary, vocabulary binary, tokens long, training_tokens long"
REQUEST = "chunk string, kind int, part int, grams binary, counts binary"
ANSWER = "chunk string, kind int, part int, totals binary, known long"


def pack(values: np.ndarray) -> bytes:
    """Compress numbers with bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def read_chunks(df: DataFrame, training: Column, key: str, text: str) -> DataFrame:
    """Number the words of each document within its chunk; an end token follows each document."""
    schema = StructType([StructField("keys", ArrayType(df.schema[key].dataType)), *StructType.fromDDL(CHUNK).fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk() -> pa.RecordBatch:
            hashes = np.array([END, *(xxhash.xxh64_intdigest(word) for word in list(numbers)[1:])], np.uint64)
            sizes, learned = np.array(lengths, np.int64), np.array(trained, bool)
            row = [pa.array([keys], pa.list_(kind)), *([x] for x in (
                uuid.uuid4().hex, pack(sizes), pack(learned), pack(np.concatenate(words)), pack(hashes),
                int(sizes.sum()), int(sizes[learned].sum())))]
            return pa.RecordBatch.from_arrays([row[0], *map(pa.array, row[1:])], names=schema.names)

        numbers, keys, lengths, trained, words, held = {b"": 0}, [], [], [], [], 0
        for batch in batches:
            kind = batch.column(0).type
            for key_, learn, value in zip(*(column.to_pylist() for column in batch.columns)):
                before = held
                for stretch in word_stretches(value or "", 0):
                    words.append(np.array([numbers.setdefault(word, len(numbers)) for word in stretch], np.int32))
                    held += len(stretch)
                words.append(np.zeros(1, np.int32))
                held += 1
                keys.append(key_)
                lengths.append(held - before)
                trained.append(bool(learn))
                if held >= CHUNK_TOKENS:
                    yield chunk()
                    numbers, keys, lengths, trained, words, held = {b"": 0}, [], [], [], [], 0
        if keys:
            yield chunk()

    return df.select(key, training.alias("_training"), text).mapInArrow(read, schema)


class Chunk:
    """A chunk's tokens with the 64-bit names of their words and of their word pairs."""

    def __init__(self, row: dict):
        self.lengths, self.training = unpack(row["lengths"], np.int64), unpack(row["training"], bool)
        self.documents = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        singles = unpack(row["vocabulary"], np.uint64)[unpack(row["words"], np.int32)]
        before = np.roll(singles, 1)
        before[self.firsts] = START
        pairs = (before * np.uint64(0x9E3779B97F4A7C15) ^ singles) * np.uint64(0xC2B2AE3D27D4EB4F)
        pairs ^= pairs >> np.uint64(29)
        self.grams, self.places = {}, {}
        for kind, names in ((SINGLE, singles), (PAIR, pairs)):
            self.grams[kind], self.places[kind] = np.unique(names, return_inverse=True)

    def counts(self, kind: int) -> np.ndarray:
        """How often each distinct n-gram occurs in the chunk's training documents."""
        return np.bincount(self.places[kind], self.training[self.documents], len(self.grams[kind])).astype(np.int64)

    def own_counts(self, kind: int) -> np.ndarray:
        """For each token, what its own document adds to the corpus count of its n-gram."""
        _, same, counts = np.unique(self.documents * len(self.grams[kind]) + self.places[kind],
                                    return_inverse=True, return_counts=True)
        return counts[same] * self.training[self.documents]

    def before(self, values: np.ndarray, first: np.ndarray | int) -> np.ndarray:
        """Each token's value moved to the token after it; a document's first token gets ``first``."""
        moved = np.roll(values, 1)
        moved[self.firsts] = first
        return moved


def gather_counts(chunks: DataFrame, parts: int) -> DataFrame:
    """Answer every chunk with the corpus-wide training counts of its n-grams, in ``parts`` ranges."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in REQUEST.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                for kind, grams in chunk.grams.items():
                    counts = chunk.counts(kind)
                    cuts = np.searchsorted((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
                    rows = [(row["chunk"], kind, part, pack(np.diff(grams[start:end], prepend=np.uint64(0))),
                             pack(counts[start:end])) for part, (start, end) in enumerate(zip(cuts, cuts[1:]))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, kind_) for values, kind_ in
                         zip(zip(*rows), (pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=names)

    def answer(requests: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpack(grams, np.uint64), dtype=np.uint64) for grams in requests["grams"].to_pylist()]
        counts = np.concatenate([unpack(data, np.int64) for data in requests["counts"].to_pylist()])
        distinct, places = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
        answers = np.split(totals[places], np.cumsum([len(grams) for grams in asked])[:-1])
        known = [int((totals > 0).sum()), *[0] * (len(asked) - 1)]
        return pa.table({**{name: requests[name] for name in ("chunk", "kind", "part")},
                         "totals": [pack(values) for values in answers], "known": known})

    return chunks.select("chunk", "lengths", "training", "words", "vocabulary").mapInArrow(ask, REQUEST).groupBy(
        "kind", "part").applyInArrow(answer, ANSWER)


def answered(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Bring each chunk together with the answers to it, which are no larger than the chunk."""
    replies = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("kind", "part", "totals"))).alias("replies"))
    return chunks.join(replies, "chunk")


def corpus_counts(row: dict, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Corpus counts of each token's word and word pair."""
    return tuple(np.concatenate([unpack(reply["totals"], np.int64) for reply in row["replies"] if reply["kind"] == kind])
                 [chunk.places[kind]] for kind in (SINGLE, PAIR))


def estimates(single: np.ndarray, pair: np.ndarray, context: np.ndarray, tokens) -> tuple[np.ndarray, ...]:
    """Maximum-likelihood estimates of both orders, and the bucket of the context's frequency."""
    bucket = np.ceil(np.log2(np.maximum(context, 0) + 1.0)).astype(np.int64)
    return single / np.maximum(tokens, 1), pair / np.maximum(context, 1), np.minimum(bucket, CONTEXT_BUCKETS - 1)


def learn_mixture(chunks: DataFrame, answers: DataFrame, tokens: int, documents: int, known: int) -> np.ndarray:
    """Mixture weights of pair, single and uniform estimates for each bucket of context frequency.

    Deleted interpolation: every training document is held out in turn. Its own counts are taken out
    of the corpus counts before its tokens are predicted, and expectation-maximisation fits the
    weights to those predictions, gathered in a table of bounded size (bucket by rounded estimates)
    that does not depend on how documents fall into chunks.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                single, pair = corpus_counts(row, chunk)
                own_single, own_pair = chunk.own_counts(SINGLE), chunk.own_counts(PAIR)
                context = chunk.before(single - own_single, documents - 1)
                one, two, bucket = estimates(single - own_single, pair - own_pair, context,
                                             tokens - chunk.lengths[chunk.documents])
                with np.errstate(divide="ignore"):
                    steps = [np.minimum(np.rint(-STEPS * np.log2(p)), MOST_STEPS).astype(np.int64) for p in (one, two)]
                cell = (bucket * (MOST_STEPS + 1) + steps[0]) * (MOST_STEPS + 1) + steps[1]
                cells, many = np.unique(cell[chunk.training[chunk.documents]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(many)], names=["cell", "many"])

    table = (answered(chunks, answers).select("lengths", "training", "words", "vocabulary", "replies")
             .mapInArrow(predict, "cell long, many long").groupBy("cell").agg(F.sum("many").alias("many"))
             .toArrow().sort_by("cell"))
    cells, many = (table[name].to_numpy() for name in ("cell", "many"))
    rest, two = np.divmod(cells, MOST_STEPS + 1)
    bucket, one = np.divmod(rest, MOST_STEPS + 1)
    given = np.stack([np.where(steps < MOST_STEPS, 2.0 ** (-steps / STEPS), 0) for steps in (two, one)]
                     + [np.full(len(cells), 1 / (known + 1))], axis=1)
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    for _ in range(100):
        shares = weights[bucket] * given
        shares *= (many / shares.sum(1))[:, None]
        # one made-up token for each estimate keeps every weight above zero
        expected = np.stack([np.bincount(bucket, part, CONTEXT_BUCKETS) for part in shares.T], axis=1) + 1
        weights = expected / expected.sum(1, keepdims=True)
    return weights


def score_documents(df: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts with counts of all rows for which ``training`` holds.

    Tokens are words lower-cased in A-Z and split at ASCII white space, then one end token. Returns
    key, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability with unigram counts plus one) and ``score`` (log10 probability under the mixture of
    ``learn_mixture``). Null and blank texts are an end token alone. Null and repeated keys and
    equal rows are scored each. Without training rows all estimates are uniform.
    """
    chunks = materialize(read_chunks(df, training, key, text))
    tokens, all_tokens = chunks.agg(F.coalesce(F.sum("training_tokens"), F.lit(0)),
                                    F.coalesce(F.sum("tokens"), F.lit(0))).first()
    documents = df.filter(training).count()
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), all_tokens // PART_TOKENS)
    answers = materialize(gather_counts(chunks, parts))
    known = answers.filter(F.col("kind") == SINGLE).agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    weights = learn_mixture(chunks, answers, tokens, documents, known)
    schema = StructType([df.schema[key], *StructType.fromDDL(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double").fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.drop_columns(["keys"]).to_pylist()):
                chunk = Chunk(row)
                single, pair = corpus_counts(row, chunk)
                one, two, bucket = estimates(single, pair, chunk.before(single, documents), tokens)
                mixed = (weights[bucket] * np.stack([two, one, np.full(len(one), 1 / (known + 1))], axis=1)).sum(1)
                base = np.log10((single + 1) / (tokens + known + 1))
                sums = [np.add.reduceat(values, chunk.firsts) for values in ((single > 0).astype(np.int64), base, np.log10(mixed))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[at].values, pa.array(chunk.lengths), pa.array(sums[0]),
                     pa.array(np.full(len(chunk.lengths), tokens)), pa.array(sums[1]), pa.array(sums[2])], names=schema.names)

    return answered(chunks, answers).select("keys", "lengths", "training", "words", "vocabulary", "replies").mapInArrow(score, schema)
