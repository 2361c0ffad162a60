"""The text operators on small tables with odd rows, against plain readings of their rules."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import (
    benchmark_leaks,
    graded_quality,
    language,
    near_copies,
    personal_data,
    pieces,
    quality_rules,
    sharding,
    token_files,
    url_filter,
)

WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
PASSAGE = " ".join(WORDS[:40])
# Made-up texts: nulls, blanks, repeated rows, copies, personal data and one long text.
ROWS = [
    (1, PASSAGE), (1, PASSAGE), (2, PASSAGE.upper()), (3, PASSAGE.replace("wba", "other")), (4, None), (5, ""),
    (6, " \t\n"), (7, "one two"), (8, "one two"), (9, " ".join(WORDS * 60)), (None, "no id here, but words"),
    (10, "write to a.b@mail.example.org now\nor +1 (578) 555-6437 or 4111 1111 1111 1111 at 10.20.30.40"),
    (11, "x@y 1.2.3.999 4111111111111112 +12 é\U0001F600 c@d.ef_g@h.ij"), (12, "日本語 " * 30),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i != 7 else None, "s", "clash") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n bigint".replace(
        "n bigint", "component string"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_personal_data_matches_plain_patterns(docs, empty):
    found = {(r["doc_id"], r["base"]) for r in personal_data.find_personal_data(docs).collect()}
    text = dict(ROWS)[10]
    mail, phone = re.search(r"\S+@\S+", text), re.search(r"\+1 \(578\) 555-6437", text)
    card, ip = text.index("4111"), text.index("10.20")
    # The phone number's run of digits, spaces and hyphens is no card.
    assert (10, f"email:{mail.start()}:{mail.end()},phone:{phone.start()}:{phone.end()},"
                f"card:{card}:{card + 19},ip:{ip}:{ip + 11}") in found
    odd = dict(ROWS)[11]
    assert (11, f"email:{odd.index('c@d')}:{odd.index('_g')},email:{odd.index('_g')}:{len(odd)}") in found
    assert personal_data.find_personal_data(empty).count() == 0
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[4] is None and clean[10].startswith("write to <email> now\nor <phone> or <card> at <ip>")


def test_very_long_secrets_are_candidates():
    # A made-up token of 1,000 characters, with its only capitals at the end.
    token = "ab3_cd5-ef" * 99 + "GH7_IJ9-KL"
    text = f"token: {token} end"
    assert personal_data.loose_spans(text, []) == [(7, personal_data.KINDS.index("secret"), 1007)]
    patterns = [f"4{''.join(map(str, personal_data.votes(text, 4, 7, 1007)))}{personal_data._shape(token)}", "4010" + "2000"]
    chance = personal_data.train_span_classifier(patterns, [5, 50])
    assert patterns[0].endswith("11") and chance[patterns[0]] > 0.5 > chance[patterns[1]]


def test_repeated_words_against_counting():
    words = (WORDS[:12] + WORDS[3:9] + ["end"]) * 2
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    assert quality_rules.repeated_words(words) == len(inside)


def test_cutoffs_keep_their_promise():
    assert quality_rules.choose_cutoff({0: 5000, 40: 3, 90: 1}, 0.01, 0.01) == 0.0
    assert quality_rules.choose_cutoff({0: 1000, 50: 200}, 0.01, 0.01) == 0.5
    assert quality_rules.choose_cutoff({0: 20}, 0.01, 0.01) is None
    assert abs(quality_rules.chance_of_at_most(1, 3, 0.5) - 0.5) < 1e-12


def test_quality_rules_on_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([(1, 1), (None, 1)], "doc_id bigint, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs, labels).collect()}
    assert kept[1] and not kept[4] and not kept[5] and not kept[9]
    assert quality_rules.judge(empty, labels).count() == 0


def test_grades_are_learned_and_ordered(spark, docs, empty):
    made = [(i, " ".join(WORDS[i % 50:i % 50 + 30]) + (" vile" if i % 3 == 1 else " *** $$$" if i % 3 == 0 else ""), i % 3)
            for i in range(300)]
    table = spark.createDataFrame(made, "doc_id bigint, text string, truth int")
    rated = table.where("doc_id < 200").select("doc_id", F.col("truth").alias("grade"))
    graded = graded_quality.grade_documents(table, rated, ["doc_id", "truth"]).where("doc_id >= 200")
    assert graded.where("selected <> (truth = 2)").count() == 0
    none = graded_quality.grade_documents(docs, rated.limit(0), ["doc_id"])
    assert {r["doc_id"] for r in none.where("not selected").collect()} == {4, 5}
    assert graded_quality.grade_documents(empty, rated, ["doc_id"]).count() == 0


def test_token_files_round_trip_and_answer_questions(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer, named = Tokenizer.from_file(path), docs.where("doc_id is not null")
    read = token_files.read_tokens(token_files.write_tokens(named, path)).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(read, sorted((r for r in ROWS if r[0]), key=lambda r: r[0]), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_tokens(token_files.write_tokens(empty, path)).count() == 0
    ids = np.random.default_rng(1).integers(0, 300, 5000).astype(np.uint32)
    shard = token_files.Shard(token_files.write_shard(ids, [1], [5000]))
    places = np.flatnonzero(ids == 7)
    assert shard.count(7) == len(places) and [shard.find(7, k) for k in range(len(places))] == places.tolist()
    assert [shard.token(i) for i in range(0, 5000, 97)] == ids[::97].tolist() and shard.count(999_999) == 0


def test_pieces_equal_the_library(docs, empty):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for row in pieces.encode_documents(docs, pieces.default_model(), ["text"]).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == model.encode(row["text"] or "") and row["decoded_same"]
    assert pieces.encode_documents(empty, pieces.default_model(), ["doc_id"]).count() == 0


def test_benchmark_items_are_found(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (2, " ".join(WORDS[200:260])), (3, "too short"), (4, None)],
                                  "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (9, 1), (9, 2)} | ({(3, 1)} if (3, 1) in found else set())
    left = benchmark_leaks.without_leaks(docs, items)
    assert left.columns == docs.columns and left.where("doc_id in (1, 2, 9)").count() == 0
    assert left.where("doc_id is null or doc_id in (4, 5)").count() == 3
    assert benchmark_leaks.find_leaks(empty, items).count() == 0


def test_benchmark_items_in_another_order_are_found(spark):
    item = WORDS[200:260]
    # A made-up leak: the item's halves stand in swapped order amid other words.
    text = " ".join(WORDS[:100] + item[30:] + item[:30] + WORDS[300:])
    docs = spark.createDataFrame([(1, text), (2, " ".join(WORDS[:100] + item[30:] + WORDS[300:] + item[:30]))],
                                 "doc_id int, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    # 52 of the 56 shingles of item and window are shared.
    assert [tuple(r) for r in benchmark_leaks.find_leaks(docs, items).select("doc_id", "item_id", "word", "similarity").collect()] == [
        (1, 7, 100, 52 / 60)]


def test_benchmark_leaks_against_all_windows(spark):
    random = np.random.default_rng(8)
    # Made-up items, two of them with a common half, and texts that hold them whole, edited or in part.
    items = {i: list(random.choice(WORDS, 20 + 6 * i)) for i in range(6)}
    items[6] = items[5][:25] + items[4][:25]
    rows = []
    for i in range(60):
        part = list(items[i % 7])
        for _ in range(i // 7 % 3):
            part[random.integers(len(part))] = "new"
        rows.append((i, " ".join([*random.choice(WORDS, i), *part[i % 3:], *random.choice(WORDS, 30)])))

    def shingles(words):
        return [tuple(words[k:k + 5]) for k in range(len(words) - 4)]

    best = {}
    for i, text in rows:
        every = shingles(text.split())
        for item, words in items.items():
            wanted = Counter(shingles(words))
            size = wanted.total()
            windows = [Counter(every[k:k + size]) for k in range(max(1, len(every) - size + 1))]
            best[i, item] = max((w & wanted).total() / (w | wanted).total() for w in windows)
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in benchmark_leaks.find_leaks(
        spark.createDataFrame(rows, "doc_id int, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] * 2, "item_id int, text string")).collect()}
    assert found == pytest.approx({pair: value for pair, value in best.items() if value >= 0.8})
    assert len(found) > 20


def test_url_rules_and_odd_urls(spark):
    urls = [None, "", "nothing", "http://A.Example.ORG/es/x?y", "https://example.org/en/1#t", "http://x.com/de/",
            "http://org", "http://x.com/fr/a?b=c", "http://notexample.org/es/"] * 5
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r["url"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judge_urls(pages).collect()}
    assert got[None] == got["nothing"] == ("", "", None)
    assert got["http://A.Example.ORG/es/x?y"] == ("a.example.org", "/es/x", "example.org/es/")
    assert got["http://org"] == ("org", "", None) and got["http://notexample.org/es/"][2] == "org/"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_entropy_reads_the_whole_url(spark):
    url = "a" * 3000 + "b" * 3000
    pages = spark.createDataFrame([(url, "x.com")], "url string, suffix string")
    suffixes = spark.createDataFrame([], "suffix string, blocked bigint, seen bigint")
    row = url_filter.with_features(url_filter.with_parts(pages), suffixes).select("entropy").first()
    assert row["entropy"] == pytest.approx(1.0)


@pytest.mark.parametrize("percent", [60, 85])
def test_near_copies_against_all_pairs(spark, docs, empty, percent):
    random = np.random.default_rng(3)
    rows = [r for r in ROWS if r[0]]
    for i in range(20, 100):  # chains of edited texts
        words = (rows[-1][1] if i % 8 else " ".join(random.choice(WORDS, 30 + 9 * (i % 7)))).split()
        words[random.integers(len(words))] = f"new{i}"
        rows.append((i, " ".join(words)))
    got = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(
        spark.createDataFrame(rows, "doc_id bigint, text string"), 3, percent).collect()}
    sets = {}
    for i, t in rows:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
        if all(name[name[i]] == name[i] for i in name):
            break
    assert got == name
    assert near_copies.near_copies(empty).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_similar_sets_share_a_block_and_others_seldom_do(percent):
    random, limits = np.random.default_rng(5), near_copies.bands(percent, 1 << 20)
    for n in [*range(1, 60), 500, 3000] * 3:
        pool = np.unique(random.integers(0, 1 << 63, 3 * n + 9, dtype=np.uint64))
        left = pool[:n]
        # As many replaced and added shingles as the similarity allows.
        gone = random.integers(0, n * (100 - percent) // (100 + percent) + 1)
        added = gone + max(0, ((n - gone) * 100 // percent - n - gone))
        right = np.sort(np.concatenate([left[gone:], pool[n:n + added]]))
        assert 100 * (n - gone) >= percent * (n + added)
        assert set(near_copies.block_keys(left, percent, limits)) & set(near_copies.block_keys(right, percent, limits))
        if n >= 500 and percent >= 80:  # below, some blocks of every set stay empty
            other = np.sort(pool[-n:])
            assert not set(near_copies.block_keys(left, percent, limits)) & set(
                near_copies.block_keys(other, percent, limits))


def test_frequent_and_equal_block_groups(spark):
    # Made-up index: all sets share keys 1 and 2, every two sets a key of their own, and each has one for itself.
    rows = spark.range(12_800).selectExpr("xxhash64(id) AS set_id", "array(1, 2, 10 + id div 2, -id - 1) AS keys")
    sizes = {r["key"]: (r["count"], r["n"]) for r in near_copies.block_groups(rows).groupBy("key").agg(
        F.count("*").alias("count"), F.max("n").alias("n")).collect()}
    assert sizes.pop(1) == (12_800, 25_600)
    assert sizes == {10 + i: (2, 2) for i in range(6_400)}


def test_shards_are_even_and_gapless(docs, empty):
    rows = sharding.balanced_shards(docs, 4).collect()
    by = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert sum(map(len, by.values())) == len(ROWS) and max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(v == list(range(len(v))) for v in by.values())
    assert sharding.balanced_shards(empty).count() == 0


def test_only_groups_at_a_cut_are_divided(spark):
    # Made-up texts: a third of all rows are copies of one text, the others come in threes.
    texts = ["hot"] * 300 + [f"text {i // 3}" for i in range(600)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    held = {}
    for row in sharding.balanced_shards(table, 16).collect():
        held.setdefault(texts[row["doc_id"]], set()).add(row["shard"])
    assert len(held["hot"]) <= 7
    # Each of the 15 cuts divides one group at most.
    assert sum(len(shards) - 1 for shards in held.values()) <= 15


def test_language_on_held_out_texts(spark, docs, empty):
    made = [(i, " ".join(f"{'ka' if i % 2 else 'zo'}{WORDS[(i * 7 + k) % 400]}" for k in range(20)), "xx" if i % 2 else "yy")
            for i in range(200)]
    table = spark.createDataFrame(made, "doc_id int, text string, lang string")
    model = language.learn(table.where("doc_id < 120"))
    assert language.identify(table.where("doc_id >= 120"), model, ["lang"]).where("lang <> lang_pred").count() == 0
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model, ["doc_id"]).collect()}
    assert odd[4] == odd[5] == odd[6] == "und" and odd[12] in ("xx", "yy")
    assert language.learn(empty) is None
