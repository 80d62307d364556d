import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from incidentlab.llm import token_alignment
from incidentlab.llm.token_alignment import document_alignment, merge

MARKED = "▁"


def spellings():
    """Per side: a text's ids, and the bytes of an id, straight from the public libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(n): n for n in shown} | {
        chr(256 + i): n for i, n in enumerate(n for n in range(256) if n not in shown)}
    piece = lambda i: b.id_to_piece(i)
    return (lambda text: a.encode(" " + text, add_special_tokens=False).ids,
            lambda i: bytes(table[c] for c in a.id_to_token(i)), b.encode,
            lambda i: bytes([int(piece(i)[3:5], 16)]) if b.is_byte(i) else piece(i).replace(MARKED, " ").encode())


def brute_force(rows):
    encode_a, bytes_a, encode_b, bytes_b = spellings()
    docs = []
    for doc, text in rows:
        sides = []
        for encode, spell in ((encode_a, bytes_a), (encode_b, bytes_b)):
            at, tokens = 0, []
            for i in encode(text or "") if text else []:
                tokens.append((i, at, at + len(spell(i))))
                at = tokens[-1][2]
            if text and b"".join(spell(i) for i, _, _ in tokens) != (" " + text).encode():
                tokens = None
            sides.append(tokens)
        a, b = ([], []) if None in sides else sides
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, last = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, _ in side if last <= s < end) for side in (a, b)))
            last = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        docs.append((doc, len(a), len(b), len(groups), digest, links))
    count = Counter(pair for *_, links in docs for pair in set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return sorted((*values, len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links))
                  for *values, links in docs)


# Made up for the test: odd characters, special tokens and marks inside ordinary text.
TEXTS = ["", None, "Hello world", "Hello world", " two  spaces", "naïve café 中文字 🙂 ok", "<|endoftext|> and </s> <0x0A>",
         "line\n\n\tnext\r\n", f"a{MARKED}b is not given back", "x", " odd　space", "12345678901234567890",
         "é" * 40, "unbelievable tokenization of internationalization", "\x00zero", "a" * 500]


@pytest.mark.parametrize("piece, frequent", [(1 << 18, 200_000), (7, 40), (2, 1)])
def test_matches_brute_force(spark, tmp_dir, monkeypatch, piece, frequent):
    draw = random.Random(5)
    words = "the of tokenization un believ able straße ñandú 42 3.14 don't ### (a)".split()
    texts = TEXTS + [" ".join(draw.choices(words, k=draw.randrange(60))) for _ in range(30)]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    spark.createDataFrame([(*row, 1, "n") for row in rows], "doc_id bigint, text string, row int, links string"
                          ).write.parquet(f"{tmp_dir}/documents.parquet")
    monkeypatch.setattr(token_alignment.align_tokens, "__defaults__", (piece,))
    monkeypatch.setattr(token_alignment.weigh_links, "__defaults__", (frequent,))
    found = document_alignment(spark, tmp_dir)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_pieces_of_any_size_merge_alike():
    draw = np.random.default_rng(2)
    a, b = (np.unique(np.append(draw.integers(1, 400, 150), 400)) for _ in range(2))
    whole = merge(a, b, 10_000)
    assert (a[whole[1]] >= b).all() and (b[whole[0]] >= a).all()
    for piece in (1, 2, 3, 10, 299):
        assert all((x == y).all() for x, y in zip(whole, merge(a, b, piece)))


def test_long_gap_and_long_word(spark, tmp_dir):
    texts = [(1, "a" + " " * 1_000_000 + "b"), (2, "x" * 1_000_000)]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = document_alignment(spark, tmp_dir).where("n_a > 0 and n_b > 0 and n_groups > 0")
    assert found.count() == 2


def test_empty_table(spark, tmp_dir):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    assert document_alignment(spark, tmp_dir).count() == 0
