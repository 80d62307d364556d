"""Language, benchmark leaks, secrets and the source mixture."""

import hashlib
import math
import os
import random
import string
import tracemalloc
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from incidentlab.llm import decontamination, language_id, mixing, secrets

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    assert found.where("score < 0 or score > 1").isEmpty()


def test_languages_of_odd_texts(spark):
    rows = [(i, text, lang, None, 0) for i, (text, lang) in enumerate(
        [("the thing with the hat", "en"), ("der die das und nicht", "de"), ("le la les des une", "fr")] * 4
        + [(None, "en"), ("", None), ("123 !? 4", "de"), ("the " * 300_000, "en")])]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = {r.doc_id: r.lang for r in language_id.keep_identified(spark, docs, "").collect()}
    assert sorted(kept) == [*range(12), 15]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.fit(unlabelled).predict(["the"])[0].tolist() == ["und"]


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "the thing", None, None, 0), (2, "12 !?", None, None, 0), (3, None, None, None, 0),
            (4, "the hat", "und", None, 0), (None, "le la", "fr", None, 0)]
    kept = language_id.keep_identified(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, None), (4, "und"), (None, "fr")}


def test_leaks_with_replaced_words(spark):
    draw = random.Random(2)
    item = [f"q{i}" for i in range(30)]
    around = lambda n: [f"d{draw.randrange(9999)}" for _ in range(n)]
    edited = [w if i % 8 else "other" for i, w in enumerate(item)]
    texts = [around(50) + item + around(5), around(9) + edited, item[:12], item[3:17], around(80),
             around(5) + item[:6] + around(3) + item[9:15], ["short", "item", *"abcdefg"], [" ".join(item).upper() + "!"]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + [(20, None), (21, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, None), (None, "short item a b c d e f g"),
                                   (4, "too short")], "item_id bigint, text string")
    found = decontamination.benchmark_overlaps(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in found) == sorted(
        [(doc, item) for doc in (0, 1, 3, 5, 7) for item in (1, 2)] + [(6, 0)])
    whole = next(r for r in found if r.doc_id == 0)
    assert (whole.first_word, whole.n_words, whole.n_equal) == (50, 30, 30)
    assert all(r.n_words >= 13 and r.n_equal >= 0.8 * r.n_words for r in found if r.item_id)
    assert decontamination.benchmark_overlaps(docs, bench.limit(0)).count() == 0


def plain_overlaps(docs, items, min_words=13, min_equal=0.8):
    """Every document and item with a good stretch at any shift, found by trying all of them."""
    found = set()
    for doc, text in docs:
        words = decontamination.words_of(text)
        for item_id, item_text in items:
            item = decontamination.words_of(item_text)
            least = min(min_words, len(item))
            for shift in range(-len(item) + 1, len(words)):
                same = [words[i] == item[i - shift] for i in range(max(0, shift), min(len(words), shift + len(item)))]
                if least and any(sum(same[i:i + n]) >= min_equal * n for n in range(least, len(same) + 1)
                                 for i in range(len(same) - n + 1)):
                    found.add((doc, item_id))
    return found


def test_overlaps_match_brute_force(spark):
    draw = random.Random(9)
    word = lambda: f"v{draw.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(draw.choice([1, 3, 5, 9, 12, 13, 17, 30])))) for i in range(25)]
    items += [(100, items[3][1]), (3, items[3][1]), (101, "")]
    docs = []
    for doc in range(80):
        words = []
        for _ in range(draw.randrange(4)):
            copied = draw.choice(items)[1].split()
            for _ in range(draw.randrange(1 + len(copied) // 3)):
                copied[draw.randrange(len(copied))] = word()
            words += [word() for _ in range(draw.randrange(20))] + copied[draw.randrange(1 + len(copied) // 4):]
        docs.append((doc, " ".join(words)))
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    rows = [(r.doc_id, r.item_id) for r in found.collect()]
    expected = plain_overlaps(docs, items)
    assert len(rows) == len(set(rows)) and set(rows) == expected and len(expected) > 40


def test_leaky_documents_go(spark, tmp_dir):
    item = " ".join(f"q{i}" for i in range(16))
    spark.createDataFrame([(1, item), (2, "the")], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    rows = [(1, f"x {item} y", "a"), (2, "the plain text", "b"), (None, item, "c"), (3, None, "d"), (3, None, "d"), (4, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item string")
    kept = decontamination.drop_leaks(spark, docs, tmp_dir)
    assert kept.columns == docs.columns and sorted(r.item for r in kept.collect()) == ["b", "d", "d", "e"]
    assert decontamination.drop_leaks(spark, docs.limit(0), tmp_dir).count() == 0


def test_seeds_survive_every_choice_of_replaced_words():
    # A stretch of 26 words or more has a half of 13 or more with no larger share replaced.
    for n in range(1, 26):
        masks = next(masks for least, masks in decontamination.MASKS.items() if n >= least)
        seeds = [int(mask, 2) << at for mask in masks for at in range(n - len(mask) + 1)]
        replaced = np.array([sum(1 << i for i in places) for places in combinations(range(n), n // 5)])
        missed = np.ones(len(replaced), bool)
        for seed in seeds:
            missed &= (replaced & seed) != 0
        assert not missed.any(), n


def test_short_benchmark_items(spark):
    items = ["alpha", "beta gamma", "one two three four", "a b c d e f g h", "k l m n o p q r s t"]
    texts = ["x alpha y", "beta gamma", "z one two three four z", "w a b c X e f g h", "k l m X o p X r s t v",
             "beta x gamma one two three", "a b X d X f g h"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.benchmark_overlaps(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(5)]


def test_random_keys_are_candidates():
    # Made-up credentials.
    draw = random.Random(3)
    for alphabet in (string.ascii_letters + string.digits, "0123456789abcdef", string.ascii_letters):
        for length in (20, 24, 30):
            keys = ["".join(draw.choices(alphabet, k=length)) for _ in range(2000)]
            assert sum(not secrets.candidates(key) for key in keys) <= 10
    for plain in ("incident_lines_export_table", "getUserAccountInformation", "12345678901234567890", "-" * 30,
                  "top-10-things-to-do-in-rome", "Donaudampfschifffahrtsgesellschaft", "ab" * 12):
        assert not secrets.candidates(plain), plain


def test_addresses_paths_and_identifiers_are_no_tokens():
    for plain in ("Read https://example.com/blog/2024/05/some-long-article-title-about-things today",
                  "www.example.com/a8f3Kq9Zx2Lm7Pw4Rt6Yb1", "id 123e4567-e89b-12d3-a456-426614174000.",
                  "/usr/local/lib/python3.12/site-packages/some_package/module_v2", "logs/2024/05/17/12/30/worker-17-part-003"):
        assert not secrets.candidates(plain), plain


def test_a_key_is_one_value_however_it_is_introduced():
    # A made-up credential.
    key = "q7RtZ2mVx9LpKw4sNb8Y"
    for text in (key, f"id={key}", f"key={key}", f"x {key}=="):
        (kind, start, end, value), = secrets.candidates(text)
        assert kind == "token" and value.rstrip("=") == key and text[start:end] == value


def test_base_matches_follow_the_patterns():
    # Made-up credentials in random surroundings, against the patterns read off one character at a time.
    draw = random.Random(7)
    bits = ["password", "Secret", "api_key", "token", "=", ":", " ", "\"", "'", "AKIA", "ABCD1234", "0a1b2c3d", "é", "\n", "-x", "ſ"]
    for _ in range(3000):
        text = "".join(draw.choices(bits, k=draw.randrange(25)))
        expected, at = [], 0
        for kind, start, allowed, least in (("access", "AKIA", string.ascii_uppercase + string.digits, 16),
                                            ("hex", "", "0123456789abcdef", 32)):
            at = 0
            while at < len(text):
                end = at + len(start)
                while text.startswith(start, at) and end < len(text) and text[end] in allowed:
                    end += 1
                if text.startswith(start, at) and end > at + len(start):
                    expected += [(kind, at, end)] * (end - at >= least)
                    at = end
                else:
                    at += 1
        found = [c[:3] for c in secrets.candidates(text) if c[0] in ("access", "hex")]
        assert sorted(found) == sorted(expected), text


def test_no_bare_token_inside_an_assignment():
    # Made-up credentials.
    keys = ["0123456789abcdef" * 2, "f0e1d2c3b4a59687" * 2, "aa11bb22cc33dd44" * 2, "9f8e7d6c5b4a3210" * 2]
    text = "secret=" + ".".join([*keys, "q7RtZ2mVx9LpKw4sNb8Y"]) + " q7RtZ2mVx9LpKw4sNb8Y"
    found = secrets.candidates(text)
    assert [kind for kind, *_ in found] == ["assign"] + ["hex"] * 4 + ["token"]
    assert found[-1][1] == text.index(" ") + 1


def test_secret_spans_and_owners(spark, tmp_dir):
    # Credentials below are made up for the test.
    bare = "Zk8Qw2Lr5Tn9Vb3Xc7Mh1Pd4"
    copied = "Hx7Yt3Rw9Kp2Ln6Qv4Zb8Mc1"
    texts = ["Password = 'abcdefgh' x", f"see {bare} é", "AKIA" + "B" * 12 + " AKIAB", "f" * 31 + " " + "0a" * 16,
             "password: token: abcdefghij", None, ""] + [f"{n} {copied}" for n in range(4)]
    rows = [(i, t, None, f"s{i}", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    found = {r.doc_id: r for r in secrets.document_secrets(spark, tmp_dir).collect()}
    spans = [found[i].spans for i in range(len(texts))]
    assert spans[:7] == ["assign:0:20", f"token:4:{4 + len(bare)}", "access:0:16", "hex:32:64", "", "", ""]
    assert not any(spans[7:])
    assert found[0].base_sha256 == hashlib.sha256(b"assign:0:20").hexdigest()
    assert found[1].base_sha256 == found[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r for r in secrets.mask_secrets(spark, docs, "").collect()}
    assert masked[0].text == "<assign>' x" and masked[0].n_chars == 11
    assert masked[1].text == "see <token> é" and masked[7].text == texts[7] and masked[5].text is None


def test_poisson_counts_follow_the_distribution():
    for rate in (0.3, 2.0, 900.0):
        counts = [mixing.poisson_count(rate, (i + 0.5) / 4000) for i in range(4000)]
        mean = sum(counts) / len(counts)
        assert abs(mean - rate) < 0.02 * rate + 0.01
        assert abs(sum((c - mean) ** 2 for c in counts) / len(counts) - rate) < 0.05 * rate
    assert mixing.poisson_count(0.0, 0.9) == 0
    assert mixing.poisson_count(1.0, 1 - 2 ** -53) < 30
    assert mixing.poisson_count(1.0, math.exp(-1) - 1e-9) == 0


def test_mixture_reaches_target_shares(spark):
    rows = [(i, "x" * 10, None, "big" if i % 10 else None, 10) for i in range(4000)] + [(9000, None, None, "none", 0)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("copies", F.lit(1))
    mixed = mixing.mix_sources(spark, docs, "")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert abs(counts["big"] / counts[None] - 3) < 0.4 and abs(sum(counts.values()) - 4001) < 250
    assert mixing.mix_sources(spark, docs.limit(0), "").count() == 0


def test_high_rates_draw_near_their_mean():
    assert mixing.poisson_count(1e6, 0.5) == 1_000_000
    assert abs(mixing.poisson_count(1e6, 0.8413) - 1_001_000) < 5
    assert 990_000 < mixing.poisson_count(1e6, 0.0) < 992_000


def test_given_weights_set_the_shares(spark):
    rows = [(i, "x" * (10 + i % 7), ["web", "web", "web", "books", None][i % 5]) for i in range(20_000)]
    docs = spark.createDataFrame(rows + [(-1, "left out", "other"), (-2, None, "empty")],
                                 "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("books", 2.0), ("web", 1.0), (None, 1.0), ("absent", 5.0), ("empty", 3.0),
                                     ("other", 0.0)], "source string, weight double")
    mixed = mixing.mix(docs, mixing.weighted_rates(docs, weights))
    sizes = {r.source: r.size for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("size")).collect()}
    whole = sum(len(text) for _, text, _ in rows)
    assert set(sizes) == {"books", "web", None}
    for source, share in {"books": 0.5, "web": 0.25, None: 0.25}.items():
        assert abs(sizes[source] / whole - share) < 0.02
    assert mixing.mix(docs.limit(0), mixing.weighted_rates(docs.limit(0), weights)).count() == 0


def test_fifty_languages_fit_in_little_memory():
    pairs = [(f"l{i}", f"l{j}") for i, j in combinations(range(50), 2)]
    draw = np.random.default_rng(0)
    model = language_id.LanguageModel({f"only l{i}": [f"l{i}"] for i in range(50)}, pairs,
                                      draw.normal(size=(language_id.SLOTS, len(pairs))), np.zeros(len(pairs)))
    texts = ["".join(draw.choice(list("abcdefgh "), 3000)) for _ in range(300)] + [None, "", "12"]
    tracemalloc.start()
    languages, _ = model.predict(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6 and list(languages[-3:]) == ["und"] * 3
    assert [model.predict([text])[0][0] for text in texts[:5]] == list(languages[:5])
