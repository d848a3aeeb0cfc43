"""Finding benchmark passages in training text, edited ones included."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "array<struct<item_id: long, distance: int>>"


def plain(text: str) -> str:
    """Lower case, with white space runs as one space."""
    return " ".join(text.lower().split())


class Pattern:
    """A text to look for with edits, by Myers' bit vectors."""

    def __init__(self, text: str):
        self.length = len(text)
        self.places: dict[str, int] = {}
        for at, char in enumerate(text):
            self.places[char] = self.places.get(char, 0) | 1 << at

    def closest(self, text: str) -> int:
        """Least edit distance between the pattern and any substring of ``text``."""
        full, last, places = (1 << self.length) - 1, 1 << self.length - 1, self.places
        up, down, score = full, 0, self.length
        best = score
        for char in text:
            match = places.get(char, 0)
            vertical = match | down
            horizontal = (((match & up) + up) ^ up) | match
            plus, minus = down | full & ~(horizontal | up), up & horizontal
            if plus & last:
                score += 1
            elif minus & last:
                score -= 1
                if score < best:
                    best = score
            plus, minus = plus << 1, minus << 1
            up, down = (minus | ~(vertical | plus)) & full, plus & vertical & full
        return best


class PassageFinder:
    """Finds items whose whole text occurs with at most ``error_rate`` edits per character.

    Pigeonhole: an item with a budget of ``k`` edits is cut into ``k + 1`` pieces, of which one at
    least must occur unchanged. An automaton finds all piece hits in one pass over a text. The same
    argument holds for groups of pieces: of the two halves of a group with fewer edits than pieces,
    one has fewer edits than pieces itself. So a hit is verified in growing groups around it, and
    chance hits end at the first, before the whole item is compared.
    """

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(item, text, Pattern(text), int(len(text) * error_rate)) for item, text in items]
        hits: dict[str, list[tuple]] = {}
        for number, (_, text, _, budget) in enumerate(self.items):
            cuts = [len(text) * cut // (budget + 1) for cut in range(budget + 2)]
            self._halve(hits, number, text, cuts, 0, budget + 1, ())
        self.pieces = ahocorasick.Automaton()
        for piece, where in hits.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def _halve(self, hits: dict, number: int, text: str, cuts: list[int], low: int, high: int, groups: tuple) -> None:
        start, end = cuts[low], cuts[high]
        if high - low == 1:
            hits.setdefault(text[start:end], []).append((number, end, groups))
            return
        if high - low < len(cuts) - 1:
            groups = ((start, end, high - low - 1, Pattern(text[start:end])), *groups)
        middle = (low + high) // 2
        self._halve(hits, number, text, cuts, low, middle, groups)
        self._halve(hits, number, text, cuts, middle, high, groups)

    def find(self, text: str) -> list[tuple[int, int]]:
        """``(item_id, least distance)`` of every item in the text."""
        text = plain(text)
        exact: set[int] = set()
        starts: dict[int, set[int]] = {}
        for end, where in self.pieces.iter(text):
            for number, piece_end, groups in where:
                start = end + 1 - piece_end
                if number in exact:
                    continue
                if start >= 0 and text.startswith(self.items[number][1], start):
                    exact.add(number)
                elif all(group.closest(text[max(0, start + low - most):max(0, start + high + most)]) <= most
                         for low, high, most, group in groups):
                    starts.setdefault(number, set()).add(start)
        found = [(self.items[number][0], 0) for number in exact]
        for number in starts.keys() - exact:
            item, _, pattern, budget = self.items[number]
            distance = min(pattern.closest(text[max(0, first - budget):max(0, last + pattern.length + budget)])
                           for first, last in runs(sorted(starts[number]), budget))
            if distance <= budget:
                found.append((item, distance))
        return found


def runs(starts: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """Join expected starts at most ``gap`` apart, so that a stretch is verified once."""
    first = last = starts[0]
    for start in starts[1:]:
        if start - last > gap:
            yield first, last
            first = start
        last = start
    yield first, last


def blocks(benchmark: DataFrame, item: str, text: str, characters: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's distinct plain texts in blocks of bounded size, for one pass each."""
    block, size = [], 0
    for number, passage in benchmark.select(item, text).dropna().distinct().toLocalIterator():
        if passage := plain(passage):
            block.append((number, passage))
            size += len(passage)
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def passages(text: Column, items: list[tuple[int, str]], error_rate: float = 0.1) -> Column:
    """The items found in a whole text, with their edit distances; none for a null text."""
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        find = PassageFinder(items, error_rate).find
        return pd.Series([[{"item_id": i, "distance": d} for i, d in find(t or "")] for t in texts], dtype=object)

    return search(text)


def find_passages(df: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, key: str = "doc_id",
                  text: str = "text", item: str = "item_id", characters: int = 500_000) -> DataFrame:
    """One row per document and benchmark item found in it: key, ``item_id``, ``distance``.

    Case and white space are ignored; up to ``error_rate`` edits per character are forgiven. The
    benchmark is read in blocks of about ``characters`` characters, each matched against all
    documents, so any size works. Null and blank items match nothing; items shorter than
    ``1 / error_rate`` characters must occur exactly. Documents may have null or repeated keys.
    """
    found = [df.select(key, F.explode(passages(F.col(text), block, error_rate)).alias("hit"))
             for block in blocks(benchmark, item, text, characters)]
    if not found:
        return df.select(key, F.explode(F.lit(None).cast(FOUND)).alias("hit")).select(key, "hit.*")
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole.select(key, "hit.*")


def drop_contaminated(df: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, text: str = "text",
                      item: str = "item_id", characters: int = 500_000) -> DataFrame:
    """Keep the documents in which no benchmark item is found; see ``find_passages``."""
    for block in blocks(benchmark, item, text, characters):
        df = df.filter(F.size(passages(F.col(text), block, error_rate)) == 0)
    return df
