"""Small cases with nulls, repeated rows, empty tables and clashing columns. All texts are made up."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from agriflux.llm import (
    decontamination,
    fertility,
    jobs,
    main_text,
    ngram_scoring,
    packing,
    pu_learning,
    sharding,
    simhash,
    token_files,
    toxicity,
)

TEXTS = [None, "", " \t\n", "one", "One two", "a b c d e f g h", "a b c d e f g h", "x  y \n z", "été naïve 東京 <|endoftext|>",
         "word " * 9000, "a b c d e f g i"]


def documents(spark, texts, extra=""):
    """Documents with a null id, a repeated row and columns whose names the operators also use."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, 7, "mine") for i, t in enumerate(texts)]
    rows += [(None, "no id", "s0", 7, "mine"), rows[-1]] if texts else []
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard int, length string")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TEXTS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])


def test_interleaved_shards_are_even_and_hold_every_source_in_proportion(spark, docs, none):
    many = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 700, "big").alias("source"))
    rows = sharding.interleave(many, 8).collect()
    assert Counter(r.shard for r in rows) == {k: 125 for k in range(8)}
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(125)) for k in range(8))
    assert all(86 <= n <= 89 for n in Counter(r.shard for r in rows if r.source == "big").values())
    odd = sharding.interleave(docs, 3)
    assert odd.count() == docs.count() and odd.columns.count("shard") == 1
    assert sharding.interleave(none, 3).count() == 0


def plain_best_fit(lengths, capacity):
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else capacity) - length)
    return sorted(room)


@pytest.mark.parametrize("seed", range(30))
def test_plan_leaves_the_same_room_as_best_fit_decreasing_one_by_one(seed):
    dice = random.Random(seed)
    lengths = [dice.randint(1, 50) for _ in range(dice.randint(1, 200))]
    used = Counter()
    for length, _, each, first, _ in (plan := packing.best_fit_decreasing(Counter(lengths), 50)):
        assert length * each <= 50
    counts = Counter(lengths)
    for at, (length, first, each, bin_, offset) in enumerate(plan):
        last = plan[at + 1][1] if at + 1 < len(plan) and plan[at + 1][0] == length else counts[length]
        for number in range(last - first):
            used[bin_ + number // each] += length
    assert sorted(50 - n for n in used.values()) == plain_best_fit(lengths, 50)


def test_packed_pieces_follow_each_other_without_gaps(docs, none):
    vocabulary = jobs.vocabulary("word_bpe_49k.json")
    rows = packing.pack_documents(docs, vocabulary, 64).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends[r.sequence_id] == r.offset
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert {r.doc_id for r in rows} == {*range(len(TEXTS)), None}
    assert packing.pack_documents(none, vocabulary, 64).count() == 0


def test_token_files_give_back_what_the_tokenizer_made(docs, none, scratch_dir):
    from tokenizers import Tokenizer
    path = jobs.vocabulary("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    files = token_files.write_store(docs, scratch_dir, path)
    rows = sorted(token_files.read_store(files, scratch_dir).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(len(TEXTS)), len(TEXTS) - 1]
    start = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.start == start and ids == plain.encode(text, add_special_tokens=False).ids + [0]
        start += len(ids)
    assert token_files.write_store(none, scratch_dir, path).count() == 0


def test_fingerprint_follows_its_definition():
    words = "The quick brown Fox jumps over the lazy dog".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("The quick\tbrown Fox  jumps over the lazy dog", 3) == want
    assert simhash.fingerprint(" ", 3) == 0
    assert simhash.fingerprint("One two", 3) == xxhash.xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("crowd", [1, 4, 64])
def test_linked_fingerprints_match_all_pairs(spark, crowd):
    dice, prints = random.Random(4), [0, -1]
    for _ in range(12):  # chains of one- and two-bit steps around random centres
        value = dice.getrandbits(64)
        for _ in range(15):
            value ^= (1 << dice.randrange(64)) | (1 << dice.randrange(64))
            prints.append(value - (1 << 64) if value >> 63 else value)
    prints = sorted(set(prints))
    root = {p: p for p in prints}

    def find(p):
        return p if root[p] == p else find(root[p])

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), crowd)
    got = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == {p: find(p) for p in prints}


def test_lookups_of_fingerprints_are_never_sent_whole_to_every_task(spark, monkeypatch):
    joined = []

    def written(df):
        joined.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(simhash, "materialize", written)
    simhash.link_fingerprints(spark.range(100).select(F.xxhash64("id").alias("fingerprint")))
    assert "SortMergeJoin" in joined[0] and "Broadcast" not in joined[0]


def test_one_of_each_group_of_copies_stays(docs, none):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[6] == 5 and groups[3] == 3
    kept = simhash.keep_one(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and None in ids
    assert {0, 3, 4, 5} <= set(ids) and not {1, 2, 6} & set(ids)
    assert simhash.keep_one(none).count() == 0


def test_texts_under_a_shared_or_missing_id_are_told_apart(spark):
    rows = [(1, "one text about fish"), (1, "quite another story of ships"), (None, "a text without id"),
            (None, "a text without id"), (None, "one text about fish"), (None, "some other words again")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[1], rows[2], rows[5]])


def edit_distance_inside(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@pytest.mark.parametrize("seed", range(150))
def test_edited_passages_are_found_exactly_within_the_budget(seed):
    dice = random.Random(seed)
    item = "".join(dice.choices("abc", k=dice.randint(5, 60)))
    rate, edited = dice.choice([0.05, 0.1, 0.2]), list(item)
    for _ in range(dice.randint(0, int(len(item) * rate) + 1)):
        edited[dice.randrange(len(edited))] = dice.choice(["", "a", "bc"])
    text = "".join([*dice.choices("abc", k=20), *edited, *dice.choices("abc", k=20)])
    distance = edit_distance_inside(item, text)
    want = [(3, distance)] if distance <= int(len(item) * rate) else []
    assert decontamination.PassageFinder([(3, item)], rate).find(text) == want


def test_contaminated_documents_go(spark, none):
    item = "Which of these planets is known to have the largest number of moons?"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, " ")], "item_id long, text string")
    docs = documents(spark, [None, "clean text", "Before. " + item.upper() + " After.", item.replace("planets", "worlds")])
    found = decontamination.find_passages(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (3, 1)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {0, 1, None}
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_passages(none, benchmark).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_repeated_windows_match_direct_counting(seed):
    dice = random.Random(seed)
    words = dice.choices("ab" if seed % 2 else "abcdefgh", k=dice.randint(0, 60))
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    assert fertility.repeated_window_words(words) == len(inside)


def test_rule_verdicts_on_odd_texts(docs):
    judged = fertility.quality_verdict(F.col("text"), F.lit("en"), jobs.vocabulary("piece_bpe_32k.model"))
    rows = {r.doc_id: r.v for r in docs.select("doc_id", judged.alias("v")).collect()}
    assert (rows[0].n_words, rows[0].base_failed, rows[0].kept) == (0, True, False)
    assert (rows[7].n_words, rows[7].word_chars, rows[7].n_dup_lines) == (3, 3, 0)
    assert rows[8].n_symbols == 4 and rows[9].n_repeat_words == 9000 and rows[9].base_failed


def test_texts_without_a_known_language_are_judged_by_their_script(spark):
    # made-up prose, and made-up junk of random letters
    dice = random.Random(3)
    junk = " ".join("".join(dice.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(300))
    prose = ["We met at the station early in the morning while the city was still asleep, and we talked for a long time.",
             "Мы встретились на вокзале рано утром, когда город ещё спал, и долго говорили о том, что случилось зимой, "
             "а потом пошёл дождь.",
             "Şehir hâlâ uyurken sabah erkenden istasyonda buluştuk ve kışın olanlar hakkında uzun uzun konuştuk. Sonra "
             "yağmur yağmaya başladı ve herkes evine gitti.",
             "Chúng tôi gặp nhau ở nhà ga từ sáng sớm khi thành phố còn đang ngủ và nói chuyện rất lâu."]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate([junk, *prose])], "doc_id int, text string")
    for language in (None, "xx"):
        judged = fertility.quality_verdict(F.col("text"), F.lit(language).cast("string"), jobs.vocabulary("piece_bpe_32k.model"))
        assert {r.doc_id for r in texts.filter(judged["kept"]).collect()} == {1, 2, 3, 4}


def test_positive_unlabelled_learning_finds_the_hidden_negatives():
    dice = np.random.default_rng(1)
    good, bad = dice.normal(2, 1, (3000, 2)), dice.normal(-2, 1, (900, 2))
    model = pu_learning.fit_nonnegative(good[:1000], np.vstack([good[1000:], bad]), 2000 / 2900)
    assert (model.score(good) > 0.5).mean() > 0.97 and (model.score(bad) < 0.5).mean() > 0.97


@pytest.mark.parametrize("job, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_classifiers_agree_with_labels_they_never_saw(spark, job, label):
    from tests.conftest import tables_dir
    folder = tables_dir("sf0.01")
    scored = job(spark, folder)
    held = scored.filter("held_out").join(jobs.read_table(spark, folder, "labels"), "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.9
    assert scored.count() == jobs.read_table(spark, folder, "documents").count()


def test_toxicity_without_any_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.lit(True))
    assert docs.filter(toxicity.toxicity_score(F.col("text"), model).between(0, 1)).count() == docs.count()


def test_toxic_words_of_a_small_language_count(spark):
    # made-up texts: nearly all toxic examples are in one language, five in another
    texts = ["you grump"] * 300 + ["tu gruñón"] * 5 + ["you friend", "tu amigo"] * 1500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 305).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels, F.lit(True))
    assert (model.score(["grump", "gruñón", "amigo"]) > 0.5).tolist() == [True, True, False]


def test_forms_of_a_word_count_together():
    assert toxicity.marks("Grumpy, grumps! A gr") == {"grumpy", "grumps", "a", "gr", "gru-", "grum-", "grump-"}


def test_scores_follow_direct_counts(docs, none):
    training = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    rows = ngram_scoring.score_documents(docs, training).collect()
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(TEXTS)} | {None: [b"no", b"id", None]}
    counts = Counter(w for i in [*range(0, len(TEXTS), 2), len(TEXTS) - 1] for w in words[i])
    total, known = sum(counts.values()), len(counts)
    assert len(rows) == docs.count()
    for r in rows:
        tokens = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + known + 1)) for t in tokens))
        assert r.score < 0
    assert ngram_scoring.score_documents(none, training).count() == 0


def test_scores_do_not_depend_on_how_documents_are_dealt_to_tasks(spark):
    dice = random.Random(2)
    rows = [(i, " ".join(dice.choices("abcdefgh" if i % 2 else "xy", k=30))) for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    whole, parted = ({r.doc_id: r.score for r in ngram_scoring.score_documents(dealt, F.lit(True)).collect()}
                     for dealt in (texts.coalesce(1), texts.repartitionByRange(16, "text")))
    assert whole == parted


def test_article_text_is_kept_whole_and_the_rest_goes():
    long = "A sentence of the article that is long enough to count as running text on any page. " * 2
    page = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
      <nav><a href=x>Home</a></nav><div class="ad-box"><div>Buy</div> now</div><script>var a="<p>no</p>";</script>
      <h1>Fish &amp;\n chips</h1><p>{long}</p><p>Short.<br>End</p><ul><li>1 &lt; 2</ul>
      <section id="comments"><p>{long}</p></section><footer>&copy; me</footer></body></html>"""
    assert main_text.main_text(page) == f"Fish & chips\n{long.strip()}\nShort. End\n1 < 2"
    assert main_text.main_text("") == "" and main_text.main_text("<p>Hi") == "Hi"
    links = "<p><a href=x>" + "many linked words here </a></p><p><a>".join(["Other news"] * 5) + "</a></p>"
    assert main_text.main_text(f"{links}<h2>Title</h2><p>{long}</p>{links}").endswith(long.strip())


def test_a_story_outside_the_marked_article_is_kept():
    long = "A sentence of the story that is long enough to count as running text on any page."
    page = f"<div><p>{long}</p><p>{long}</p></div><article><p>Read more tomorrow.</p></article>"
    assert main_text.main_text(page) == f"{long}\n{long}\nRead more tomorrow."


def test_links_within_a_story_and_short_lines_before_it_cost_no_text():
    long = "A sentence of the story that is long enough to count as running text on any page."
    links = "<p><a href=x>A source</a></p>" * 4
    page = f"{links}<h1>Title</h1><p>By Ann</p><p>Monday</p><p>Rome</p><p>{long}</p>{links}<h2>Later</h2><p>{long}</p><p>End</p>"
    assert main_text.main_text(page) == f"Title\nBy Ann\nMonday\nRome\n{long}\nLater\n{long}\nEnd"


def test_pieces_of_a_text_join_to_the_text():
    from agriflux.llm.tokens import pieces, stretches
    for text in ["a b", "a  b", " a\n b ", "a \n b", "\0 x y", "", "a" * 5]:
        assert "".join(pieces(text)) == text
    long = "ab cd " * 400_000
    assert "".join(stretches(long)) == long and zlib.crc32(long.encode()) == zlib.crc32("".join(stretches(long)).encode())
