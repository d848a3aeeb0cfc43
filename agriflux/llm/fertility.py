"""Quality rules from what a public tokenizer makes of a text."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "chars_per_token double, byte_share double, token_entropy double, base_failed boolean, kept boolean")

_SPACE = re.compile(r"[\x20\x09-\x0D]")
_SYMBOL = re.compile(r"[#*$%&|<>]")
# Characters encoded at once, up to the next space; words longer than that are cut.
STRETCH = 1_000_000


@dataclass(frozen=True)
class Band:
    """What ordinary prose keeps to: characters per token from ``least_chars`` to ``most_chars``, at
    most ``most_bytes`` of the tokens as single bytes, and ``least_entropy`` bits per token."""

    least_chars: float
    most_chars: float = 8.0
    most_bytes: float = 0.15
    least_entropy: float = 4.85


# Bands by language for a 32,000-piece vocabulary.
BANDS = {"en": Band(2.4), "de": Band(2.38), "fr": Band(2.14), "es": Band(2.08)}

# Bands by script for all other texts. Latin text gets the loosest band of the languages above, unless
# it has letters that they lack: the vocabulary holds few pieces of Turkish, Vietnamese or Yoruba.
LATIN = min(BANDS.values(), key=lambda band: band.least_chars)
LATIN_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzàáâäæçèéêëíîïñóôöœùúûüÿßªº")
OTHER_LATIN = Band(1.0, most_bytes=0.2, least_entropy=4.5)
_LETTERWISE = Band(0.7, most_bytes=0.3, least_entropy=3.8)
_EAST_ASIAN = Band(0.5, most_bytes=0.5, least_entropy=4.5)
_PARTLY_BYTES = Band(0.5, most_bytes=0.5, least_entropy=3.8)
SCRIPTS = {
    "LATIN": LATIN, "CYRILLIC": Band(1.3),
    "GREEK": _LETTERWISE, "HEBREW": _LETTERWISE, "ARABIC": _LETTERWISE,
    "CJK": _EAST_ASIAN, "HIRAGANA": _EAST_ASIAN, "KATAKANA": _EAST_ASIAN, "HANGUL": _EAST_ASIAN,
    "DEVANAGARI": _PARTLY_BYTES, "THAI": _PARTLY_BYTES, "TAMIL": _PARTLY_BYTES, "GEORGIAN": _PARTLY_BYTES,
}
# The vocabulary may spell any other script in bytes alone, three to a letter.
BYTES_ONLY = Band(0.2, most_bytes=1.0, least_entropy=3.0)

# Token entropy grows with length; below this many tokens it says nothing.
ENTROPY_TOKENS = 150

# A few odd words (a phone number, a name) move a short text's average: the least characters per
# token are lowered by this share over the square root of its tokens.
SHORT_SLACK = 0.8


@lru_cache(maxsize=2)
def vocabulary_model(path: str) -> tuple[SentencePieceProcessor, np.ndarray]:
    model = SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def token_counts(text: str, path: str) -> np.ndarray:
    """How often each id of the vocabulary occurs in the whole text."""
    model, _ = vocabulary_model(path)
    counts = np.zeros(model.vocab_size(), np.int64)
    start = 0
    while start < len(text):
        space = text.find(" ", start + STRETCH, start + 2 * STRETCH)
        end = space if space >= 0 else start + STRETCH if len(text) > start + 2 * STRETCH else len(text)
        counts += np.bincount(model.encode(text[start:end], num_threads=1), minlength=len(counts))
        start = end + (space >= 0)  # the vocabulary puts a space before each stretch itself
    return counts


def script_band(text: str) -> Band:
    """The band of the script that most letters of a text belong to; without letters, the Latin one."""
    found, foreign = Counter({LATIN: 0}), 0
    for char, times in Counter(text).items():
        if char.isalpha():
            band = SCRIPTS.get(unicodedata.name(char, "").split(" ")[0], BYTES_ONLY)
            found[band] += times
            foreign += times if band is LATIN and char.lower() not in LATIN_LETTERS else 0
    band = max(found, key=found.get)
    return OTHER_LATIN if band is LATIN and 100 * foreign > found[LATIN] else band


def repeated_window_words(words: list[str], width: int = 8) -> int:
    """Words inside ``width``-word windows that occur twice or more; ``width`` is a power of two.

    Equal windows get equal numbers by pairing the numbers of their halves.
    """
    if len(words) <= width:
        return 0
    numbers: dict[str, int] = {}
    windows = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    half = 1
    while half < width:
        pairs = windows[:-half] * len(words) + windows[half:]
        _, windows, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        half *= 2
    starts = np.flatnonzero(counts[windows] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges) > 0).sum())


def judge(text: str, band: Band, path: str) -> tuple:
    """The fields of ``VERDICT`` for one text."""
    words = [word for word in _SPACE.split(text) if word]
    lines = [line for line in text.split("\n") if _SPACE.sub("", line)]
    repeated = repeated_window_words(words)
    counts = token_counts(text, path)
    tokens = int(counts.sum())
    shares = counts[counts > 0] / max(tokens, 1)
    per_token = len(text) / max(tokens, 1)
    in_bytes = float(counts[vocabulary_model(path)[1]].sum()) / max(tokens, 1)
    entropy = float(-(shares * np.log2(shares)).sum()) if tokens else 0.0
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    short = 1 - SHORT_SLACK / max(tokens, 1) ** 0.5
    normal = (band.least_chars * short <= per_token <= band.most_chars and in_bytes <= band.most_bytes
              and (tokens < ENTROPY_TOKENS or entropy >= band.least_entropy))
    return (len(words), sum(map(len, words)), len(_SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated,
            per_token, in_bytes, entropy, failed, not failed and normal)


def quality_verdict(text: Column, language: Column, path: str) -> Column:
    """Struct of base counts, tokenizer measures and the verdict ``kept`` for a whole text.

    A text fails with under 20 words, or with over 30 % of them in repeated 8-word windows; else it
    is kept if its characters per token, byte-fallback share and token entropy lie in the band of
    its language. A null text counts as empty; for a null or unlisted language the script decides.
    """
    names = [field.split()[0] for field in VERDICT.split(", ")]

    @F.pandas_udf(VERDICT)
    def rules(texts: pd.Series, languages: pd.Series) -> pd.DataFrame:
        rows = [judge(t or "", BANDS.get(lang) or script_band(t or ""), path) for t, lang in zip(texts, languages)]
        return pd.DataFrame(rows, columns=names)

    return rules(text, language)
