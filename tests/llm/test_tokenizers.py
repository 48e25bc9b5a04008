"""Token alignment and byte-level tokens against plain versions, on texts made up for these tests."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewise.llm import byte_tokens, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id bigint, text string, ids string, key int, n_a string"
ODD_TEXTS = [None, "", " ", "  ", "a ", " a", "a  b", "a\n b \n", "\n\n", "one two three, four", "one two three, four",
             "don't <|endoftext|> </s> <unk>", "a▁b", "naïve café à la carte", "東京 は 日本の首都です。　全角 空白",
             "🙂 🙂🙂 x", "tab\tand\x00null \x1c\x85   x", "é ﬁ Ⅷ", "x" * 5000, "word " * 20000,
             " " * 300 + "end", "12345 67.89 a1b2 !!!", "é à  b ’ c", "привет мир", "﻿ bom", "\r\n a\r\nb"]


def texts(seed, n):
    rng = random.Random(seed)
    parts = ["the", "house", "Straße", " ", "  ", "\n", ", ", "'s", "2026", "é", " ", "▁" if seed == 3 else "_", "日本", "."]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(n)]


def table(spark, values):
    return spark.createDataFrame([(i // 2 if i % 7 else None, t, "x", 1, "y") for i, t in enumerate(values)], DOCS)


def byte_alphabet():
    """Bytes of the characters in byte-level vocabularies, in the order in which they are handed out."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{chr(b): b for b in shown}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


def plain_alignment(text, a, b, alphabet):
    """Ids of A and B in each group, from the encoded whole text."""
    if not text:
        return []
    tokens = ([(i, bytes(alphabet[c] for c in a.id_to_token(i)))
               for i in a.encode(" " + text, add_special_tokens=False).ids],
              [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)])
    if any(b"".join(part for _, part in side) != (" " + text).encode() for side in tokens):
        return []
    ends = [[*accumulate(len(part) for _, part in side)] for side in tokens]
    common = set(ends[0]) & set(ends[1])
    sides = []
    for side, places in zip(tokens, ends):
        groups = [[]]
        for (i, _), end in zip(side, places):
            groups[-1].append(i)
            if end in common:
                groups.append([])
        sides.append(groups[:-1])
    return list(zip(*sides))


def test_common_ends_are_the_intersection():
    rng = random.Random(1)
    for _ in range(300):
        sides, at = ([], []), 0
        for _ in range(rng.randrange(1, 5)):
            size = rng.randrange(1, 100)
            for side in sides:
                side.append([at + e for e in sorted(rng.sample(range(1, size), rng.randrange(size)))] + [at + size])
            at += size
        (left, left_starts), (right, right_starts) = (
            (np.array(sum(side, [])), np.array([0, *accumulate(map(len, side))])) for side in sides)
        here, there = token_alignment.common_ends(left, left_starts, right, right_starts)
        assert left[here].tolist() == right[there].tolist() == sorted({*left.tolist()} & {*right.tolist()})


def test_alignment_equals_whole_texts(spark, tokenizers):
    values = ODD_TEXTS + texts(2, 150) + texts(3, 50)
    groups = [plain_alignment(t, *tokenizers, byte_alphabet()) for t in values]
    links = [[(a[-1], b[-1]) for a, b in g] for g in groups]
    counts = Counter(pair for found in links for pair in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = Counter()
    for i, (found, pairs) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        want[(i // 2 if i % 7 else None, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found),
              len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), text)] += 1
    got = token_alignment.align(table(spark, values), f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(map(tuple, got.collect())) == want
    assert sum(map(bool, groups)) > 150


def test_alignment_of_no_rows(spark):
    files = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
    assert token_alignment.align(table(spark, ["a"]).limit(0), *files).isEmpty()
    only_null = token_alignment.align(table(spark, [None]), *files).first()
    assert only_null["groups"] == "" and only_null["count_sum"] == 0


@pytest.fixture(scope="module")
def ranks():
    return open(f"{FOLDER}/byte_bpe_multi_50k.tiktoken", "rb").read()


def test_long_texts_are_encoded_as_short_ones(ranks, monkeypatch):
    tokenizer = byte_tokens.ByteTokenizer(ranks)
    values = [t for t in ODD_TEXTS if t] + texts(5, 300)
    want = [tokenizer.by_pattern.encode_ordinary(t) for t in values]
    monkeypatch.setattr(byte_tokens, "PART_CHARS", 4)
    monkeypatch.setattr(byte_tokens, "LONG_SPACE", byte_tokens.regex.compile(
        byte_tokens.LONG_SPACE.pattern.replace("65536", "4")))
    assert [tokenizer.encode(t).tolist() for t in values] == want


def test_a_run_of_white_space_that_the_library_fails_on(ranks):
    tokenizer = byte_tokens.ByteTokenizer(ranks)
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_500_000):
        assert tokenizer.decode(tokenizer.encode(text)).decode() == text


def test_ids_and_bytes_of_odd_rows(spark, ranks):
    tokenizer = byte_tokens.ByteTokenizer(ranks)
    file = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    tokens = byte_tokens.encode(table(spark, ODD_TEXTS), file)
    got = byte_tokens.decode(tokens, file).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["decoded"])) for r in got) == Counter(
        (i // 2 if i % 7 else None, tuple(tokenizer.by_pattern.encode_ordinary(t or "")), (t or "").encode())
        for i, t in enumerate(ODD_TEXTS))
    assert byte_tokens.decode(tokens.limit(0), file).isEmpty()
    cut = spark.createDataFrame([(tokenizer.encode("é" * 3 + "🙂")[-1:].tolist(),), (None,)], "ids array<int>")
    assert [r["decoded"] is not None for r in byte_tokens.decode(cut, file).collect()] == [True, True]
