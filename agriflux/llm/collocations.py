"""Phrases whose words occur together far more often than apart."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agriflux.session import materialize

# Lower-cases A-Z, and turns what parts pieces of text into full stops, which no word holds.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)

# Words of one language that are numbered and counted together.
CHUNK_WORDS = 500_000
COUNT = "lang string, phrase string, many long"
# Candidates are ranked within so many parts of a language before the whole language is.
PARTS = 64


def words_and_stops(text: str) -> list[bytes]:
    """The words of a text, and a full stop wherever a piece ends."""
    return text.encode().translate(_PLAIN).replace(b".", b" . ").split()


class PhraseTrie:
    """A double-array trie of phrases of one length, read for all places of a text at once.

    State ``s`` goes on with word code ``c`` to state ``base[s] + c`` if ``check`` names ``s`` there. Code
    0 stands for unknown words and ends of pieces, and state 0 for places that are out. It starts
    with single words, given as texts and grouped by language; ``extend`` makes the phrases longer.
    """

    ROOT = 1

    def __init__(self, langs: list[str], words: list[str]):
        self.codes: dict[str, dict[bytes, int]] = {}
        for code, (lang, word) in enumerate(zip(langs, words), 1):
            self.codes.setdefault(lang, {})[word.encode()] = code
        self.width, self.depth = len(words) + 1, 0
        self.base, self.check = np.zeros(2, np.int32), np.zeros(2, np.int32)
        self.extend(self.ROOT * self.width + np.arange(1, self.width))

    def extend(self, grams: np.ndarray) -> None:
        """Make room for phrases one word longer, each named ``state * width + code``."""
        self.free, self.fits = self.check == 0, (0, 0)
        parents, codes = np.divmod(np.sort(grams), self.width)
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(grams))
        for at in np.argsort(-sizes, kind="stable")[:int((sizes > 1).sum())]:
            self._place(parents[starts[at]], codes[starts[at]:starts[at] + sizes[at]])
        self._place_single(parents[starts[sizes == 1]], codes[starts[sizes == 1]])
        self.depth += 1
        del self.free, self.fits

    def _place(self, parent: int, children: np.ndarray, window: int = 4096) -> None:
        """Give a state a base from which the slots of all its children are free.

        States come by falling number of children. The search goes on where it found room for the last
        one, and starts again when there are half as many children. Slots begin at ``width``, so that no
        base is negative.
        """
        steps = children - children[0]
        if len(steps).bit_length() != self.fits[0]:
            self.fits = len(steps).bit_length(), self.width
        while True:
            slot = self.fits[1]
            self._grow(slot + window + self.width)
            slots = slot + np.flatnonzero(self.free[slot:slot + window])
            for step in steps[1:10]:
                slots = slots[self.free[slots + step]]
            found = next((first for first in slots[:50] if self.free[first + steps].all()), None)
            if found is not None:
                break
            self.fits = self.fits[0], slot + window
        self.base[parent], self.free[found + steps], self.check[found + steps] = found - children[0], False, parent

    def _place_single(self, parents: np.ndarray, children: np.ndarray) -> None:
        """States with one child take any free slots."""
        self._grow(self.width + np.count_nonzero(~self.free) + len(parents))
        slots = self.width + np.flatnonzero(self.free[self.width:])[:len(parents)]
        self.base[parents], self.free[slots], self.check[slots] = slots - children, False, parents

    def _grow(self, size: int) -> None:
        if size > len(self.free):
            more = 2 * size - len(self.free)
            self.base, self.check = (np.append(array, np.zeros(more, np.int32)) for array in (self.base, self.check))
            self.free = np.append(self.free, np.ones(more, bool))

    def advance(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Each state's next one for the word beside it."""
        after = self.base[states] + codes
        return np.where((codes > 0) & (states > 0) & (self.check[after] == states), after, 0)

    def states(self, codes: np.ndarray) -> np.ndarray:
        """For each place at which a phrase could begin, its accepting state or 0; all places move a level at a time."""
        places = len(codes) - self.depth + 1
        states = np.full(max(places, 0), self.ROOT)
        for level in range(self.depth):
            states = self.advance(states, codes[level:level + len(states)])
        return states


    def phrases(self, grams: np.ndarray) -> tuple[list[str], list[str]]:
        """Languages and texts of phrases named ``state * width + code``."""
        states, codes = np.divmod(grams, self.width)
        path = [codes]
        for _ in range(self.depth):
            before = self.check[states]
            path.append(states - self.base[before])
            states = before
        langs, words = list(self.codes), [b"", *(word for known in self.codes.values() for word in known)]
        ends = np.cumsum([len(known) for known in self.codes.values()])
        return ([langs[at] for at in np.searchsorted(ends, codes)],
                [b" ".join([words[code] for code in row]).decode() for row in np.array(path[::-1]).T.tolist()])


def numbered_windows(numbers: np.ndarray, length: int) -> np.ndarray:
    """Equal numbers for equal windows of ``length`` words; 0 for windows across the end of a piece."""
    states = numbers
    for level in range(1, length):
        after = numbers[level:]
        joined = states[:len(after)] * (numbers.max(initial=0) + 1) + after
        joined[(states[:len(after)] == 0) | (after == 0)] = 0
        states = np.unique(np.append(joined, 0), return_inverse=True)[1][:-1]
    return states


def chunks(batches: Iterator[pa.RecordBatch], number: Callable, size: int) -> Iterator[tuple[str, np.ndarray]]:
    """Word numbers of many texts of one language at a time, with 0 after each piece of text."""
    held, sizes = defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            if found := words_and_stops(text or ""):
                held[lang].append(number(lang, [*found, b"."]))
                sizes[lang] += len(found)
                if sizes[lang] >= size:
                    yield lang, np.concatenate(held.pop(lang))
                    sizes[lang] = 0
    for lang, parts in held.items():
        yield lang, np.concatenate(parts)


def count_phrases(texts: DataFrame, length: int) -> DataFrame:
    """How often each phrase of ``length`` words occurs within pieces of ``texts(lang, text)``: ``lang, phrase, many``.

    A row per language whose phrase is null has the number of all such places.
    """
    def count_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(lang: str, found: list[bytes]) -> np.ndarray:
            known = vocabularies.setdefault(lang, defaultdict(count(1).__next__, {b".": 0}))
            return np.fromiter(map(known.__getitem__, found), np.int64, len(found))

        vocabularies: dict[str, defaultdict] = {}
        for lang, numbers in chunks(batches, number, CHUNK_WORDS):
            words, windows = list(vocabularies.pop(lang)), numbered_windows(numbers, length)
            places = np.flatnonzero(windows)
            _, first, many = np.unique(windows[places], return_index=True, return_counts=True)
            rows = numbers[places[first][:, None] + np.arange(length)].tolist()
            phrases = [b" ".join([words[number] for number in row]).decode() for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(phrases) + 1)), pa.array([*phrases, None], pa.string()),
                                              pa.array(np.append(many, many.sum()))], names=["lang", "phrase", "many"])

    return texts.mapInArrow(count_, COUNT).groupBy("lang", "phrase").agg(F.sum("many").alias("many"))


def count_extended(texts: DataFrame, trie: Broadcast, least: int) -> DataFrame:
    """Phrases one word longer than those of a ``PhraseTrie`` that occur ``least`` times: ``lang, phrase, many, gram``.

    Only places count where a phrase of the trie begins and the next one begins a word later, as both
    are part of the longer phrase. A longer phrase travels as one number, ``gram``: its state and last word.
    """
    def count_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = trie.value

        def number(lang: str, found: list[bytes]) -> np.ndarray:
            return np.fromiter(map(known.codes.get(lang, {}).get, found, repeat(0)), np.int32, len(found))

        for _, codes in chunks(batches, number, 2 * CHUNK_WORDS):
            states = known.states(codes)
            places = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
            grams, many = np.unique(states[places].astype(np.int64) * known.width + codes[places + known.depth], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(many)], names=["gram", "many"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, phrases = trie.value.phrases(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()), batch.column(1),
                                              batch.column(0)], names=["lang", "phrase", "many", "gram"])

    sums = texts.mapInArrow(count_, "gram long, many long").groupBy("gram").agg(F.sum("many").alias("many"))
    return sums.filter(F.col("many") >= least).mapInArrow(name, f"{COUNT}, gram long")


def next_trie(phrases: DataFrame, trie: Broadcast | None, length: int, most: int, characters: int = 32_000_000) -> Broadcast | None:
    """Send a trie of the frequent ``phrases`` of ``length`` words to every worker, made from the last one.

    None if they exceed either bound, if there are none, or if there was no last one to extend.
    """
    size = phrases.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("phrase")), F.lit(0))).first()
    if not 0 < size[0] <= most or length == 1 and size[1] > characters or length > 1 and trie is None:
        return None
    if length == 1:
        table = phrases.select("lang", "phrase").orderBy("lang", F.desc("many"), "phrase").toArrow()
        known = PhraseTrie(table["lang"].to_pylist(), table["phrase"].to_pylist())
    else:
        known = trie.value
        known.extend(phrases.select("gram").toArrow()["gram"].to_numpy())
    return phrases.sparkSession.sparkContext.broadcast(known)


def frequent_phrases(df: DataFrame, words: int = 3, least: int = 10, most: int = 1_000_000, text: str = "text",
                     lang: str = "lang") -> DataFrame:
    """All phrases of up to ``words`` words that occur ``least`` times: ``lang, phrase, length, many``; a null
    phrase of length 0 gives a language's number of words.

    A phrase is that frequent only if the phrases within it are. So after single words, each length is
    counted with a trie of the frequent phrases one word shorter. A trie of more than ``most`` phrases is
    not sent out; then every phrase of the next length is counted, which gives the same result.
    """
    texts = df.select(F.coalesce(lang, F.lit("und")).alias("lang"), text)
    levels, trie = [], None
    for length in range(1, words + 1):
        counts = count_extended(texts, trie, least) if trie else count_phrases(texts, length).filter(
            (F.col("many") >= least) & F.col("phrase").isNotNull() | F.col("phrase").isNull() & F.lit(length == 1))
        size = F.when(F.col("phrase").isNull(), 0).otherwise(length)
        gram = F.col("gram") if trie else F.lit(None).cast("long").alias("gram")
        levels.append(materialize(counts.select("lang", "phrase", size.alias("length"), "many", gram)))
        if length < words:
            trie = next_trie(levels[-1].filter("phrase is not null"), trie, length, most)
    whole = levels[0]
    for level in levels[1:]:
        whole = whole.union(level)
    return whole.drop("gram")


def cut_phrase(at: Column, size: Column) -> Column:
    """Some of the words of a split phrase, joined again."""
    return F.array_join(F.slice("_words", at, size), " ")


def collocations(df: DataFrame, top: int = 2000, words: int = 3, least: int = 10, share: int = 50, most: int = 1_000_000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much their parts belong together.

    Phrases have 2 to ``words`` words within a piece of text (pieces end at ``.,;:!?`` and line breaks) and
    occur ``a >= least`` times. Cut in two parts that occur ``l`` and ``r`` times, a phrase scores a million times
    ``a * a / (l * r)``, rounded down; its weakest cut counts. A phrase is left out if a longer one that
    holds it occurs at least ``share`` percent as often. Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being
    the language's number of words. Case of A-Z does not count. Null texts are empty, and a null language is
    ``und``. Repeated rows count each.
    """
    known = frequent_phrases(df, words, least, most, text, lang)
    parts = known.filter("length > 0").select("lang", "phrase", "many")
    found = (known.filter("length > 1").select("lang", "phrase", "length", F.col("many").alias("a"))
             .withColumn("_words", F.split("phrase", " ")))
    cuts = found.select("lang", "phrase", "a", "length", "_words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", cut_phrase(F.lit(1), F.col("k")).alias("_left"),
                       cut_phrase(F.col("k") + 1, F.col("length") - F.col("k")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("many").alias(name)), ["lang", side])
    exact = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    cuts = cuts.withColumns({f"_{name}": value for name, value in exact.items()})
    score = F.expr("(cast(1000000 as decimal(7,0)) * _a * _a) div (_l * _r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = (found.filter("length > 2")
             .select("lang", "a", "length", "_words", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
             .select("lang", "a", "_words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("at"))
             .select("lang", "a", cut_phrase(F.col("at"), F.col("size")).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    alone = (scored.join(inner, ["lang", "phrase"], "left")
             .filter(F.coalesce(F.col("_longer"), F.lit(0)) * 100 < F.col("a") * share)
             .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("_part")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", "_part"], ["lang"]):
        alone = alone.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= top)
    totals = known.filter("length = 0").select("lang", F.col("many").alias("n"))
    return alone.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
