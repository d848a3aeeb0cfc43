"""Fast token ids from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import re
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Encoding, Tokenizer

ID = np.dtype("<u4")

# Characters whose pieces are held in memory at once.
STRETCH = 2_000_000

# Characters of the longest piece that stays in memory.
LONGEST_KEPT = 64

# A piece may begin at a space or line break after a visible character, and after a lone line break.
_PIECES = re.compile(r"(?<=\S)(?=[ \n])|(?<=\S\n)(?=\S)")
_SPACE_RUN = re.compile(r"\s\s")

# A Latin word with its space, and the punctuation after it; apostrophes may belong to endings.
_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def stretches(text: str) -> Iterator[str]:
    """Cut a very long text into stretches of bounded memory, at places where ``pieces`` may cut."""
    start = 0
    while len(text) - start > STRETCH and (cut := _PIECES.search(text, start + STRETCH)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def pieces(text: str) -> list[str]:
    """Cut a text before spaces and around line breaks that part two words; joined again, the pieces are the text."""
    if "\0" in text or _SPACE_RUN.search(text):
        return _PIECES.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def _byte_letters() -> str:
    """The visible characters that byte-level vocabularies write for the 256 bytes."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return "".join(chr(byte if byte in shown else 256 + hidden.index(byte)) for byte in range(256))


class IdEncoder:
    """Encodes texts to little-endian 32-bit ids, looking repeated words up instead of merging again.

    Right for vocabularies whose pre-tokenizer always breaks before a space between two words, around a
    line break, and between letters and punctuation, as byte-level and word-end BPE do: there a text's
    ids are those of its pieces, joined. Words used lately stay in memory, up to twice ``keep`` of them
    and no long ones, some 50 MB in all. New Latin words go straight to the vocabulary's merges, since
    there is nothing to break in them.
    """

    def __init__(self, vocabulary: str, keep: int = 100_000):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.merges = Tokenizer(self.tokenizer.model)
        self.letters = _byte_letters()
        self.fold = self._fold()
        self.keep = keep
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _fold(self) -> Callable[[str], str] | None:
        """How spaced words reach the merges: as they are, or in lower case without spaces; None if otherwise."""
        probe = " Aé\n É"
        text = self.tokenizer.normalizer.normalize_str(probe) if self.tokenizer.normalizer else probe
        breaks = self.tokenizer.pre_tokenizer
        seen = [word for word, _ in breaks.pre_tokenize_str(text)] if breaks else []
        return {("ĠAÃ©", "Ċ", "ĠÃī"): str, ("aÃ©", "Ã©"): lambda words: words.lower().replace(" ", "")}.get(tuple(seen))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens; an empty text has none."""
        ids: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for at, text in enumerate(texts):
            for stretch in stretches(text):
                waiting.append((at, pieces(stretch)))
                size += len(stretch)
                if size >= STRETCH:
                    self._encode_pieces(waiting, ids)
                    waiting, size = [], 0
        self._encode_pieces(waiting, ids)
        return [b"".join(parts) for parts in ids]

    def _encode_pieces(self, waiting: list[tuple[int, list[str]]], ids: list[list[bytes]]) -> None:
        known, split, words, others = self.known, {}, set(), set()
        for piece in set().union(*(parts for _, parts in waiting)):
            if piece in known:
                continue
            if word := _WORD.fullmatch(piece):
                word, ending = word.groups()
                words.add(word)
                if ending:
                    others.add(ending)
                    split[piece] = word, ending
            else:
                others.add(piece)
        self._learn(words, self._encode_words)
        self._learn(others, self._encode_whole)
        for piece, (word, ending) in split.items():
            known[piece] = known[word] + known[ending]
        for at, parts in waiting:
            ids[at].append(b"".join([known[piece] for piece in parts]))
        for passing in (split, [piece for piece in words | others if len(piece) > LONGEST_KEPT]):
            for piece in passing:
                del known[piece]
        if len(known) > self.keep:
            self.older, self.known = dict(islice(known.items(), self.keep)), {}

    def _learn(self, wanted: set[str], encode: Callable[[list[str]], list[Encoding]]) -> None:
        known, older = self.known, self.older
        new = []
        for piece in wanted:
            if piece in older:
                known[piece] = older[piece]
            elif piece not in known:
                new.append(piece)
        known.update(zip(new, [np.array(one.ids, ID).tobytes() for one in encode(new)]))

    def _encode_whole(self, new: list[str]) -> list[Encoding]:
        return self.tokenizer.encode_batch_fast(new, add_special_tokens=False)

    def _encode_words(self, new: list[str]) -> list[Encoding]:
        if not new or not self.fold:
            return self._encode_whole(new)
        shown, _ = charmap_decode(self.fold("\n".join(new)).encode(), "strict", self.letters)
        return self.merges.encode_batch_fast(shown.split("Ċ"), add_special_tokens=False)


@lru_cache(maxsize=4)
def encoder(vocabulary: str) -> IdEncoder:
    """One encoder per vocabulary and Python worker, so that its words stay known between tasks."""
    return IdEncoder(vocabulary)
