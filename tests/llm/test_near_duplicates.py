import random

import numpy as np
import xxhash

from incidentlab.llm import simhash
from incidentlab.llm.components import connected


def brute_force(rows):
    """Fingerprints bit by bit and components by comparing all pairs."""
    prints = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], f"{prints[i]:016x}", first[group[i]]) for i in range(len(rows)))


def made_up_texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(50)]
    base = [[draw.choice(words) for _ in range(120)] for _ in range(6)]
    rows = []
    for i in range(90):
        text = list(draw.choice(base))
        for _ in range(draw.randrange(3)):
            text[draw.randrange(120)] = draw.choice(words)
        rows.append((i * 3, " ".join(text)))
    return rows + [(500, None), (501, ""), (502, " \t\n"), (503, "One"), (504, "one"), (505, "Zwei Wörter")]


def test_components_match_all_pairs(spark, tmp_dir):
    rows = made_up_texts()
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = simhash.document_near_duplicates(spark, tmp_dir).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_index_finds_exactly_the_close_pairs():
    draw = np.random.default_rng(1)
    codes = np.unique(draw.integers(0, 1 << 20, 400).astype(np.uint64) | np.uint64(7 << 60))
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    order = np.argsort(ranks)
    codes, ranks = codes[order], ranks[order]
    found = {(int(i), int(j)) for a, b in simhash.close_pairs(ranks, codes, 24, 3) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(len(codes)) for j in range(i)
                     if int(codes[i] ^ codes[j]).bit_count() <= 3}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(2, text, "x"), (2, text, "x"), (1, text, "y"), (None, text, "z"), (None, "alone", "z"), (9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp string")
    kept = simhash.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text, "y"), (None, "alone", "z"), (9, None, None)], key=str)
    assert simhash.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_long_chains_and_stars_connect(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    roots = {r.node: r.root for r in found}
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[i] for i in range(100, 140)}) == 1
    assert roots[0] != roots[100]
