"""Very long, damaged and empty inputs. All texts are made up."""

import random
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agriflux.llm import fertility, jobs, main_text, pu_learning, quality_classifier, simhash, toxicity
from agriflux.llm.tokens import IdEncoder


@pytest.mark.parametrize("text", ["one two three " * 100_000 + "\n", "x" * 1_500_000 + " y", "a b " + "z" * 1_200_000, "long " * 250_000])
def test_fingerprints_of_long_texts_follow_the_definition(text):
    words = text.lower().split()
    grams = [" ".join(words[at:at + 3]) for at in range(len(words) - 2)] or [" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(gram, 42) for gram in grams], np.uint64)
    want = sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))
    assert simhash.fingerprint(text, 3) == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_plain_call(name):
    dice = random.Random(6)
    parts = ["<|endoftext|>", " ", "  ", "Été", "\n", "a", "don't", "<|startoftext|>", "東京", "\0", "."]
    texts = ["".join(dice.choices(parts, k=dice.randrange(40))) for _ in range(400)]
    plain, quick = Tokenizer.from_file(jobs.vocabulary(name)), IdEncoder(jobs.vocabulary(name), keep=20)
    for at in range(0, 400, 50):
        got = quick.encode(texts[at:at + 50])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
            plain.encode(text, add_special_tokens=False).ids for text in texts[at:at + 50]]
    assert len(quick.known) + len(quick.older) <= 40 + 100


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_mark_or_line_break_follows(name, monkeypatch):
    quick, seen = IdEncoder(jobs.vocabulary(name)), []
    words, whole = quick._encode_words, quick._encode_whole
    monkeypatch.setattr(quick, "_encode_words", lambda new: seen.extend(new) or words(new))
    monkeypatch.setattr(quick, "_encode_whole", lambda new: seen.extend(new) or whole(new))
    text = "a Löwe, a Löwe. a Löwe\nA Löwe?! a Löwe\t\n\nL'Été d'un an "
    plain = Tokenizer.from_file(jobs.vocabulary(name)).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(quick.encode([text])[0], "<u4").tolist() == plain
    assert seen.count(" Löwe") == 1 and not {" Löwe,", " Löwe.", " Löwe?!"} & set(seen)


def test_samples_of_huge_tables_are_not_empty():
    assert pu_learning.sample_threshold(20_000, 10 ** 12) + 2 ** 63 == 20_000 * 2 ** 64 // 10 ** 12
    assert pu_learning.sample_threshold(5, 3) == 2 ** 63 - 1


def test_classifiers_of_an_empty_table_score_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    quality, toxic = quality_classifier.train(docs, labels, F.lit(True)), toxicity.train(docs, labels, F.lit(True))
    scored = docs.select(quality_classifier.quality_score(F.col("text"), quality), toxicity.toxicity_score(F.col("text"), toxic))
    assert scored.count() == 0


def test_long_texts_are_tokenized_whole_words_at_a_time():
    path = jobs.vocabulary("piece_bpe_32k.model")
    text = "ordinary words in a row " * 90_000
    model, _ = fertility.vocabulary_model(path)
    assert fertility.token_counts(text, path).tolist() == np.bincount(model.encode(text), minlength=model.vocab_size()).tolist()


def test_damaged_pages_take_no_longer():
    for piece in ("<a ", "<script ", "<! ", "<a b=\"", "<p title='x", "<"):
        start = time.process_time()
        main_text.main_text(piece * 200_000)
        assert time.process_time() - start < 5


def test_quotes_within_words_and_names_of_paragraphs_cost_no_text():
    assert main_text.main_text("<p title=it's>First part.</p><p>Don't lose this.</p>") == "First part.\nDon't lose this."
    long = "A sentence of the story that is long enough to count as running text on any page."
    page = "".join(f'<p class="{name}">{long}</p>' for name in ("share-price", "search-and-rescue", "ad-hoc"))
    notices = "".join(f'<div class="{name}"><p>{long} Accept all.</p></div>' for name in ("gdpr", "privacy-bar", "paywall"))
    assert main_text.main_text(notices + page) == "\n".join([long] * 3)
    assert main_text.main_text("<!-- only a comment") == ""
