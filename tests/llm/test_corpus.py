"""Language, near-duplicate, benchmark, mixing and token-store operators on rows made up for these tests."""

import os
import random
import subprocess
import sys
import textwrap
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewise.llm import decontaminate, language_id, mixing, simhash, token_store
from tidewise.llm.bit_trie import connected
from tidewise.llm.elias_fano import EliasFano, encode
from tidewise.llm.fm_index import FMIndex, suffix_order

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, key int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, None, None, None) for i, t, lang, s in rows], DOCS)


ODD = [(None, "a row without an id", None, None), (7, None, None, None), (8, "", "en", "s"), (9, " \n\t ", None, "s"),
       (10, "one two three four five", "en", "s"), (10, "one two three four five", "en", "s"),
       (11, "one two three four five", "en", None), (12, "äß 東京 🙂 <|endoftext|>  x", "de", "t"),
       (13, "word " * 30000, "en", "t")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return table(spark, ODD)


# languages

SENTENCES = {"en": "the cat sat on the mat and looked at the dog with some interest".split(),
             "de": "der hund liegt auf der matte und schaut nicht zu der katze hinüber".split(),
             "fr": "le chat est sur le tapis et regarde dans la rue avec une souris".split()}


def sentences(seed, n):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(SENTENCES[lang], k=12)), lang, "s")
            for i, lang in enumerate(rng.choices(sorted(SENTENCES), k=n))]


def test_language_of_unseen_texts(spark):
    model = language_id.fit(table(spark, sentences(1, 200)))
    held_out = sentences(2, 100)
    found = {r["doc_id"]: r for r in language_id.predict(table(spark, held_out), model).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 < found[i]["score"] <= 1 for i, _, lang, _ in held_out)


def test_unknown_words_fall_back_to_shorter_ngrams(spark):
    model = language_id.fit(table(spark, sentences(1, 200)))
    assert "hundes" not in model.word_rows
    known = [g for g in language_id.grams("hundes", 4) if g in model.gram_rows[4]]
    want = np.mean([model.gram_logs[4][model.gram_rows[4][g]] for g in known], axis=0)
    assert np.allclose(model.word_scores(["hundes"])[0], want)
    assert model.languages[int(want.argmax())] == "de"
    assert not model.word_scores(["東京"]).any()


def test_language_of_odd_rows(spark, odd_docs):
    model = language_id.fit(odd_docs)
    found = language_id.predict(odd_docs, model).collect()
    assert len(found) == len(ODD)
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["lang_pred"] for i in (7, 8, 9)] == ["und"] * 3 and by_id[7]["score"] == 0
    nothing = language_id.fit(odd_docs.limit(0))
    assert {r["lang_pred"] for r in language_id.predict(odd_docs, nothing).collect()} == {"und"}
    assert language_id.predict(odd_docs.limit(0), model).isEmpty()
    kept = language_id.drop_undetermined(odd_docs, model)
    assert kept.columns == odd_docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {None: 1, 10: 2, 11: 1, 12: 1, 13: 1}


# near duplicates

def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(values, linked):
    """Smallest reachable position of each value, by comparing all pairs."""
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_trie_join_links_what_all_pairs_link():
    rng = random.Random(3)
    for _ in range(30):
        centres = [rng.getrandbits(64) for _ in range(3)]
        values = set()
        for _ in range(60):
            value = rng.choice(centres)
            for _ in range(rng.randrange(7)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
        values = np.array(sorted(values), np.uint64)
        near = lambda a, b: (int(a) ^ int(b)).bit_count() <= 4
        assert connected(values, np.array([0]), np.array([len(values)]), 4).tolist() == classes(values, near)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = ["w%d" % i for i in range(500)]
    rows = []
    for i in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 60, 300]))
        for copy in range(8):
            words = list(base)
            for _ in range(copy // 2):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " \n"[copy % 2].join(words).upper(), None, None))
    rng.shuffle(rows)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, rows)).collect()}
    rows.sort()
    prints = [plain_fingerprint(t) for _, t, _, _ in rows]
    assert [found[i]["fingerprint"] % (1 << 64) for i in range(len(rows))] == prints
    assert [found[i]["component"] for i in range(len(rows))] == classes(
        prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == len(ODD)
    component = {r["doc_id"]: r["component"] for r in found}
    assert component[8] == component[9] == component[7] == 7 and component[11] == component[10] == 10
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {None: 1, 7: 1, 10: 1, 12: 1, 13: 1}
    assert simhash.near_duplicates(odd_docs.limit(0)).isEmpty()


def test_a_repeated_key_with_another_text_is_its_own_document(spark):
    texts = [" ".join(random.Random(i).choices(SENTENCES["en"] + SENTENCES["de"], k=80)) for i in range(3)]
    docs = table(spark, [(1, texts[0], "en", "s"), (2, texts[0], "en", "s"), (2, texts[1], "en", "s"),
                         (None, texts[1], "en", "s"), (3, texts[2], "en", "s"), (2, texts[2], "en", "s")])
    assert sorted((r["doc_id"] or 0, texts.index(r["text"]))
                  for r in simhash.drop_near_duplicates(docs).collect()) == [(0, 1), (1, 0), (2, 2)]
    benchmark = spark.createDataFrame([("q", texts[0])], "item_id string, text string")
    assert sorted((r["doc_id"] or 0, texts.index(r["text"]))
                  for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [
        (0, 1), (2, 1), (2, 2), (3, 2)]


# benchmark passages

def test_fm_index_finds_and_locates_phrases():
    rng = np.random.default_rng(5)
    for _ in range(60):
        text = rng.integers(0, rng.integers(2, 6), rng.integers(1, 150))
        text[-1] = 0
        assert sorted(suffix_order(text).tolist()) == list(range(len(text)))
        index, phrases = FMIndex(text), rng.integers(1, 6, (15, 4))
        phrases[:4, :2] = 0
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            phrase = phrase[phrase > 0].tolist()
            want = [i for i in range(len(text)) if text[i:i + len(phrase)].tolist() == phrase]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def plain_hits(text, items):
    words = "".join(c.lower() if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in text or "")
    words = "".join(c for c in words).split(" ")
    words = [w for w in words if w]
    hit, found = set(), set()
    for item, passage in items:
        passage = [w for w in passage.lower().split(" ") if w]
        for i in range(max(1, len(passage) - 12)) if passage else ():
            window = passage[i:i + 13]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_passages_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = ["w%d" % i for i in range(6)] + ["größe"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 4, 13, 20, 30])))) for i in range(12)]
    items.append((3, items[4][1]))
    rows = []
    for i in range(60):
        words = rng.choices([*vocabulary, "other", "more"], k=rng.randrange(80))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(items)[1].split()
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(3):]
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(words).title(), None, None))
    benchmark = spark.createDataFrame([*items, (None, None)], "item_id bigint, text string")
    docs = table(spark, rows)
    want = {i: plain_hits(t.replace("Größe", "größe"), items) for i, t, _, _ in rows}
    docs = docs.withColumn("text", F.replace("text", F.lit("Größe"), F.lit("größe")))
    for block in (decontaminate.BLOCK_WORDS, 40):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        found = decontaminate.find_passages(docs, benchmark).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == want
        for r in found:
            assert sum(s["end"] - s["start"] for s in r["spans"]) == r["n_hit"]
            assert r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"])


@pytest.mark.parametrize("block", [decontaminate.BLOCK_WORDS, 1])
def test_passages_in_odd_rows(spark, odd_docs, monkeypatch, block):
    """Also where the benchmark is searched in several blocks."""
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
    benchmark = spark.createDataFrame([(1, "two three four"), (2, None), (3, "")], "item_id bigint, text string")
    docs = odd_docs.unionByName(table(spark, [(None, "another row of one two three four without an id", None, None)]))
    found = decontaminate.find_passages(docs, benchmark).collect()
    assert len(found) == len(ODD) + 1
    assert Counter(r["doc_id"] for r in found if r["contaminated"]) == {10: 2, 11: 1, None: 1}
    assert {r["n_words"] for r in found if r["doc_id"] in (7, 8, 9)} == {0}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == len(ODD) - 3
    assert decontaminate.drop_contaminated(odd_docs, benchmark.limit(0)).count() == len(ODD)
    assert decontaminate.find_passages(odd_docs.limit(0), benchmark).isEmpty()


# mixing

def plain_targets(sizes, share, weights, repeats):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        rest = share * sum(sizes.values()) - sum(target.values())
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > repeats * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: repeats * sizes[s] for s in full}
        free -= full
    return target


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mix_meets_the_targets(spark, seed):
    rng = random.Random(seed)
    sources = [None, *"abcde"]
    rows = [(i, "w " * rng.randrange(60), None, rng.choices(sources, [1, 30, 5, 5, 2, 1])[0]) for i in range(900)]
    plan = mixing.schedule(table(spark, rows)).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    target = plain_targets(sizes, 1.5, (5, 2, 1), 2)
    taken = defaultdict(int)
    assert len(plan) == len(rows)
    for r in plan:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert len(r["finish"]) <= 2
        taken[r["source"]] += r["size"] * len(r["finish"])
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    assert 0 <= 1.5 * sum(sizes.values()) - sum(taken.values()) < 60
    again = mixing.schedule(table(spark, rows[::-1]).repartition(5)).collect()
    assert {r["doc_id"]: r["finish"] for r in again} == {r["doc_id"]: r["finish"] for r in plan}


def test_mixed_documents_are_repeated_in_order(spark):
    docs = table(spark, [(i, "w w w", None, "ab"[i % 2]) for i in range(40)])
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == 60
    half = [r["source"] for r in mixed.collect()][:30]
    assert abs(half.count("a") - 20) <= 1


def test_mixing_odd_rows(spark, odd_docs):
    assert mixing.schedule(odd_docs).count() == len(ODD)
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.schedule(odd_docs.limit(0)).isEmpty() and mixing.mix(odd_docs.limit(0)).isEmpty()


# token blocks

def test_elias_fano_round_trip():
    rng = np.random.default_rng(7)
    for n in (0, 1, 2, 300, 3000):
        for most in (1, 50, 1 << 30):
            values = np.sort(rng.integers(0, most, n))
            code = EliasFano(encode(values))
            assert code.all().tolist() == values.tolist() and len(code) == n
            assert [code[i] for i in range(0, n, 7)] == values[::7].tolist()
    assert len(encode(np.arange(0, 1_000_000, 100))) < 10_000 * 9 / 8 * 1.1 + 1000


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_encode_like_whole_texts(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = token_store.Encoder(f.read())
    whole = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(8)
    parts = ["a", "don't", "été", " ", "  ", "\n", "\t", "\r\n", "\xa0", " ", "\x85", "\x1c", "​", "12", "!?", "🙂", "'s",
             "　", "'", "東京", "'ll", "ไทย", "\x0b", "\r", "<|", "Ж", "\ufeff", "A.", "ſ"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    ids, sizes = encoder.encode(pa.array(texts))
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want
    marked = ["x  <|endoftext|> y", "z"]
    assert encoder.encode(pa.array(marked))[0].tolist() == [i for t in marked for i in whole.encode(t).ids]


def test_token_store_round_trip(spark, scratch, tokenizer_file, monkeypatch):
    rng = random.Random(9)
    rows = [(i * 3, " ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.randrange(40))), None, None)
            for i in range(200)] + ODD[1:5] + ODD[7:]
    rows = [r for i, r in enumerate(rows) if r[0] not in {x[0] for x in rows[:i]}]
    monkeypatch.setattr(token_store, "BLOCK_IDS", 500)
    token_store.write_tokens(table(spark, rows), f"{scratch}/tokens", tokenizer_file, 2)
    found = {r["doc_id"]: r for r in token_store.read_tokens(spark, f"{scratch}/tokens").collect()}
    whole, start = Tokenizer.from_file(tokenizer_file), 0
    assert len(found) == len(rows)
    for i, text, _, _ in sorted(rows):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        data = np.array(ids, "<u4").tobytes()
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(found[i]["ids"]) == zlib.crc32(data)
        start += len(ids)


def test_token_store_of_odd_rows(spark, scratch, odd_docs, tokenizer_file):
    token_store.write_tokens(odd_docs, f"{scratch}/odd", tokenizer_file, 2)
    assert token_store.read_tokens(spark, f"{scratch}/odd").count() == len(ODD)
    token_store.write_tokens(odd_docs.limit(0), f"{scratch}/none", tokenizer_file, 2)
    assert token_store.read_tokens(spark, f"{scratch}/none").isEmpty()


def test_memory_is_given_back_after_each_slice():
    """A process that has split 24 MB of text holds little more than before. The text is made up for the test."""
    script = textwrap.dedent("""
        import re
        import numpy as np
        import pyarrow as pa
        from tidewise.llm.words import slices, split_words

        def held():
            with open("/proc/self/smaps_rollup") as lines:
                return int(re.search(r"Pss_Anon: +([0-9]+)", lines.read())[1]) / 1024

        text = pa.array([" ".join(map(str, range(i, i + 400))) for i in range(12_000)])
        batch, before = pa.RecordBatch.from_arrays([text], ["text"]), held()
        for part in slices([batch], "text"):
            words = split_words(part["text"])[0].dictionary_encode()
            del words
        print(held() - before)
    """)
    found = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True, cwd=Path(__file__).parents[2])
    assert float(found.stdout) < 8
