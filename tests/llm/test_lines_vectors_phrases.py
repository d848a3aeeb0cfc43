"""Shared lines, whitened vectors and collocations against direct computation. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from agriflux.llm import collocations, line_dedup, whitening


def lower(text):
    return text.encode().lower().decode()


def without_shared_lines(rows, documents, characters):
    """``(n_lines, n_dropped, text)`` of every row, by direct counting; rows are distinct."""
    held = defaultdict(list)
    for number, (key, text) in enumerate(rows):
        for line in {lower(line.strip(" \t\n\v\f\r")) for line in (text or "").split("\n")}:
            held[line].append((key is not None, key, number))
    for key, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            plain = lower(line.strip(" \t\n\v\f\r"))
            if len(plain) < characters or len(held[plain]) < documents or max(held[plain])[1] == key:
                kept.append(line)
        yield key, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_shared_lines_stay_in_the_last_document_only(spark):
    dice = random.Random(1)
    lines = ["Shared line number one", "  SHARED line number one\r", "Été partagé par tous", "ÉTÉ partagé par tous", "rare", "", "x" * 30]
    rows = [(i, "\n".join(dice.choices([*lines, f"own line of document {i}"], k=dice.randrange(12)))) for i in range(60)]
    rows += [(None, "Shared line number one\nrare"), (61, None), (62, ""), (63, "Shared line number one\nother"),
             (63, "shared line number one\nsame id"), (64, "own words\n" * 20_000 + "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_lines": F.lit("mine"), "kept": F.lit(7)})
    bitmaps = line_dedup.keep_bitmaps(docs, documents=3, characters=10)
    got = line_dedup.apply_bitmaps(docs, bitmaps).select("doc_id", "n_lines", "n_dropped", "text").collect()
    assert Counter(map(tuple, got)) == Counter(without_shared_lines(rows, 3, 10))
    assert all(run.first <= run.last for row in bitmaps.collect() for run in row.kept)


def test_repeated_rows_count_as_one_document(spark):
    docs = spark.createDataFrame([(1, "the same line here")] * 3 + [(2, "the same line here")], "doc_id long, text string")
    assert line_dedup.keep_bitmaps(docs, documents=3, characters=5).count() == 0
    assert line_dedup.keep_bitmaps(docs, documents=2, characters=5).count() == 1
    none = docs.limit(0)
    assert line_dedup.apply_bitmaps(none, line_dedup.keep_bitmaps(none)).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(rows)], "id int, vector array<double>")


def test_whitening_matches_a_direct_eigendecomposition(spark):
    dice = np.random.default_rng(2)
    rows = dice.normal(size=(500, 6)) @ dice.normal(size=(6, 6)) * [1, 1, 1e-4, 1, 50, 1] + 1000
    table = vectors(spark, rows).repartition(5)
    model = whitening.fit(table, "vector", 4)
    centred = rows - rows.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    assert np.allclose(model.variances, variances[::-1][:4], rtol=1e-9)
    assert np.allclose(model.explained, variances[::-1][:4] / variances.sum(), rtol=1e-9)
    assert np.allclose(abs((directions[:, ::-1][:, :4] * model.directions).sum(0)), 1, atol=1e-10) and model.identity_error < 1e-8
    got = table.select("id", whitening.whitened(F.col("vector"), model).alias("w")).orderBy("id").collect()
    assert np.allclose(np.cov(np.array([r.w for r in got]).T, bias=True), np.eye(4), atol=1e-8)


def test_vectors_that_vary_in_few_directions_have_few_components(spark):
    line = np.outer(np.arange(50), [1, 2, 3]) + 100_000
    model = whitening.fit(vectors(spark, line), "vector", 3)
    assert len(model.variances) == 1 and np.isclose(model.explained[0], 1) and model.identity_error < 1e-9
    assert whitening.fit(vectors(spark, np.ones((4, 3))), "vector") is None
    assert whitening.fit(vectors(spark, np.ones((4, 3))).limit(0), "vector") is None


def test_vectors_with_gaps_are_unusable(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")])]
    table = spark.createDataFrame(rows, "id int, vector array<float>")
    assert [r.id for r in table.filter(whitening.usable(F.col("vector"))).collect()] == [1]


def direct_collocations(docs, words, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            found = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(found)
            counts.update((lang or "und", tuple(found[at:at + n])) for n in range(1, words + 1) for at in range(len(found) - n + 1))
    phrases = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    ranked = defaultdict(list)
    for (lang, phrase), a in phrases.items():
        inside = [b for (other, longer), b in phrases.items() if other == lang and len(longer) > len(phrase) and any(
            longer[at:at + len(phrase)] == phrase for at in range(len(longer)))]
        if max(inside, default=0) * 100 < 50 * a:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1_000_000 * a * a // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, found in ranked.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("words, most", [(3, 1_000_000), (3, 5), (4, 1_000_000)])
def test_collocations_match_direct_counting(spark, words, most):
    dice = random.Random(words)
    docs = [(dice.choice(["en", "fr", None]), "".join(dice.choice(["New", "new ", "york ", "york", " city ", ", ", ".\n", "é ", "\t\x00 "])
                                                       for _ in range(dice.randrange(60)))) for _ in range(200)]
    docs += [("en", None), ("en", ""), ("de", "once only"), ("xx", " . ")]
    table = spark.createDataFrame(docs, "lang string, text string").withColumn("phrase", F.lit(1)).repartition(4)
    got = collocations.collocations(table, top=15, words=words, least=4, most=most)
    want = direct_collocations(docs, words, 4, 15)
    assert len(want) > 30 and Counter(map(tuple, got.collect())) == Counter(want)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_trie_knows_its_phrases_and_no_others():
    dice = random.Random(5)
    words = [f"w{n}" for n in range(60)]
    trie = collocations.PhraseTrie(["a"] * 60 + ["b"] * 60, words * 2)
    pairs = {(dice.randint(1, 120), dice.randint(1, 120) // 7 + 1) for _ in range(900)}
    ends = {first: int(trie.states(np.array([first]))[0]) for first in range(1, 121)}
    grams = np.array([ends[first] * trie.width + second for first, second in pairs])
    assert trie.phrases(grams[:1])[1] == [f"{words[(one - 1) % 60]} {words[(two - 1) % 60]}" for one, two in list(pairs)[:1]]
    trie.extend(grams)
    for first in range(121):
        for second in range(121):
            assert (trie.states(np.array([first, second]))[0] > 0) == ((first, second) in pairs)
