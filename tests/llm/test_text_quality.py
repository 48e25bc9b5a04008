"""Line and passage deduplication, quality rules, quality scores and page text on rows made up for these tests."""

import math
import random
import time
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewise.llm import cotraining, html_text, line_dedup, passages, quality_rules

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, key int"
ODD = [(None, "a row without an id", None, None), (7, None, None, None), (8, "", "en", "s"), (9, " \n\t ", None, "s"),
       (10, "one two three four five six seven", "en", "s"), (10, "one two three four five six seven", "en", "s"),
       (11, "one two three four five six seven", "en", None), (13, "word " * 30000, "en", "t")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, None, None, None) for i, t, lang, s in rows], DOCS)


def sentence(rng, n, words=2000):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_patience_matches_are_a_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        found = line_dedup.patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:]))
    assert line_dedup.patience_matches([1, 2, 3, 9, 4], [7, 1, 2, 3, 4]) == [(0, 1), (1, 2), (2, 3), (4, 4)]


def test_lines_shared_with_earlier_documents_go(spark):
    rng = random.Random(2)
    lines = [sentence(rng, 8) for _ in range(12)]
    notice = "This made-up notice stands below every document."
    rows = [(1, "\n".join([*lines[:4], notice]), None, None), (2, "\n".join([lines[5], lines[1], "Of.", lines[2], notice]), None, None),
            (3, "\n".join([*lines[:4], notice]), None, None), (4, "Of.\n" + lines[7], None, None)]
    rows += [(i, f"{sentence(rng, 9)}\n{notice}", None, None) for i in range(5, 25)]
    found = {r["doc_id"]: r for r in line_dedup.dedup_lines(table(spark, rows)).collect()}
    assert found[1]["text"] == rows[0][1] and found[3]["text"] == "" and found[3]["removed"] == [0, 1, 2, 3, 4]
    assert found[2]["text"] == lines[5] + "\nOf." and found[4]["text"] == rows[3][1]
    assert all(found[i]["removed"] == [1] and found[i]["n_lines"] == 2 for i in range(5, 25))


def test_no_long_line_of_an_earlier_document_stays(spark):
    """Against all pairs: repeated and frequent lines, other orders, and keys that repeat with another text."""
    rng = random.Random(12)
    known = [f"{sentence(rng, 6)} number {i}" for i in range(60)] + ["short"] * 20
    rows = [(i // 2, "\n".join([*rng.choices(known[:5] if i % 3 else known, k=rng.randrange(1, 9)),
                                *[f"only row {i} has this line {j}" for j in range(i % 3)]]), None, None)
            for i in range(120)]
    rows += [(500, "\n".join([known[0]] * 3000), None, None), (None, known[0], None, None)]
    docs = table(spark, rows)
    got = Counter((r["doc_id"], r["text"]) for r in line_dedup.dedup_lines(docs).collect())
    before = {}
    for i, text, *_ in rows:
        for line in text.split("\n"):
            before[line] = min(before.get(line, 10 ** 9), 10 ** 9 if i is None else i)
    without_short = lambda lines: [line for line in lines if len(line) >= line_dedup.LINE_CHARS]
    want = Counter((i, tuple(without_short(line for line in text.split("\n") if i is None or before[line] >= i)))
                   for i, text, *_ in rows)
    assert Counter((i, tuple(without_short(text.split("\n")))) for i, text in got.elements()) == want


def test_shared_passages_are_found_with_changed_words(spark):
    rng = random.Random(3)
    shared = sentence(rng, 80).split()
    changed = [w if i % 27 else "other" for i, w in enumerate(shared, 1)]
    rows = [(i, sentence(rng, 200), None, None) for i in range(30)]
    around = lambda words: " ".join([sentence(rng, 40), *words, sentence(rng, 30)])
    rows += [(100, around(shared), None, None), (101, around(shared), None, None), (102, around(changed), None, None),
             (103, around(shared[:30]), None, None)]
    found = {r["doc_id"]: r for r in passages.shared_passages(table(spark, rows)).collect()}
    assert set(found) == {101, 102}
    exact = found[101]
    assert (exact["start"], exact["end"], exact["other"], exact["other_start"], exact["similarity"]) == (40, 120, 100, 40, 1.0)
    assert found[102]["end"] - found[102]["start"] >= 75 and 0.9 < found[102]["similarity"] < 1


def test_passages_with_a_fifth_of_the_words_changed(spark):
    rng = random.Random(31)
    shared, short = sentence(rng, 200).split(), sentence(rng, 55).split()
    often = [w if i % 5 or i % 50 == 0 else f"other{i}" for i, w in enumerate(shared, 1)]
    ends = [f"other{i}" if i in (3, 51) else w for i, w in enumerate(short)]
    around = lambda words: " ".join([sentence(rng, 40), *words, sentence(rng, 30)])
    rows = [(i, around(words), None, None) for i, words in enumerate([shared, often, short, ends])]
    found = {r["doc_id"]: r for r in passages.shared_passages(table(spark, rows)).collect()}
    assert set(found) == {1, 3}
    assert (found[1]["start"], found[1]["end"], found[1]["other"]) == (40, 240, 0)
    assert 0.8 < found[1]["similarity"] < 0.83
    assert (found[3]["start"], found[3]["end"], found[3]["other"]) == (40, 95, 2)


def test_every_copy_in_a_document_is_found(spark):
    rng = random.Random(32)
    shared = sentence(rng, 60)
    rows = [(1, f"{sentence(rng, 40)} {shared}", None, None),
            (2, f"{shared} {sentence(rng, 70)} {shared} {shared}", None, None)]
    found = passages.shared_passages(table(spark, rows)).collect()
    assert sorted((r["doc_id"], r["start"], r["end"], r["other_start"]) for r in found) == [
        (2, 0, 60, 40), (2, 130, 190, 40), (2, 190, 250, 40)]


def test_a_passage_of_common_phrases_is_found(spark):
    rng = random.Random(33)
    phrases = [sentence(rng, 40) for _ in range(3)]
    around = lambda text: f"{sentence(rng, 40)} {text} {sentence(rng, 30)}"
    rows = [(i, around(text), None, None) for i, text in enumerate([*phrases, " ".join(phrases), " ".join(phrases)], 1)]
    found = passages.shared_passages(table(spark, rows)).collect()
    assert [(r["doc_id"], r["start"], r["end"], r["other"]) for r in found] == [(5, 40, 160, 4)]


def test_links_equal_a_plain_search():
    rng = np.random.default_rng(5)
    for _ in range(50):
        key, seed, after = (rng.integers(0, n, 60) for n in (9, 6, 3))
        place = rng.permutation(60)
        want, rows = set(), list(zip(key.tolist(), place.tolist(), seed.tolist(), after.tolist()))
        for b, y, s, t in rows:
            first = min(r[:2] for r in rows if r[2] == s)
            previous = max((r[:2] for r in rows if r[2:] == (s, t) and r[0] < b), default=first)
            want |= {(b, a, y, x) for a, x in (first, previous) if a < b}
        found = list(zip(*(c.tolist() for c in passages.links(key, place, seed, after))))
        assert len(found) == len(set(found)) and set(found) == want


def test_seeds_travel_in_few_bytes(spark):
    """A seed of its own, which almost every word has, takes less than 12 bytes with its place and document."""
    rng = random.Random(34)
    docs = table(spark, [(i, sentence(rng, 500, 10 ** 6), None, None) for i in range(40)]).select(
        F.col("doc_id").alias("key"), "text").toArrow()
    schema = pa.schema([("part", pa.int32()), ("keys", pa.list_(pa.int64())), *((c, pa.binary()) for c in "kpsa")])
    packed = list(passages._find_seeds(4, schema)(iter(docs.to_batches())))
    sent = b"".join(value for batch in packed for column in batch.columns[2:] for value in column.to_pylist())
    assert len(pa.compress(sent, "lz4", asbytes=True)) < 12 * 40 * 497


def test_words_around_chains_are_sent_in_rounds(spark, monkeypatch):
    """Each round sends in proportion to the texts, however many chains there are; together they find the same."""
    rng = random.Random(35)
    rows = spark.createDataFrame([(i, sentence(rng, 20)) for i in range(500)], "key bigint, text string")
    pairs = [(b, a) for b in range(100, 500) for a in range(4)]
    chained = spark.createDataFrame([(b, a, [(0, 4, 0, 4)]) for b, a in pairs],
                                    f"b bigint, a bigint, spans {passages.SPANS_KIND}")
    rounds = [[(r["b"], r["a"]) for r in share.collect()] for share in passages._rounds(chained, rows)]
    size = sum(len(r["text"]) for r in rows.collect())
    assert max(map(len, rounds)) * passages.CHAIN_BYTES < 2 * passages.ROUND_SIZE * size
    assert sorted(pair for share in rounds for pair in share) == pairs
    assert sum(len({b for b, _ in share}) for share in rounds) == 400

    shared = sentence(rng, 60)
    docs = table(spark, [(i, f"{sentence(rng, 30)} {shared}", None, None) for i in range(8)])
    once = sorted(passages.shared_passages(docs).collect())
    monkeypatch.setattr(passages, "CHAIN_BYTES", 2000)
    assert {r["doc_id"] for r in once} == set(range(1, 8))
    assert sorted(passages.shared_passages(docs).collect()) == once


def test_aligning_equal_long_texts_ends_with_them():
    words = [f"w{i % 977}" for i in range(60_000)]
    start = time.process_time()
    assert passages.reach(words, list(words)) == [(0, 0, 0), (60_000, 60_000, 60_000)]
    assert time.process_time() - start < 5


def test_best_chain_equals_a_plain_search():
    rng = random.Random(4)
    start = 1 + 2 * passages.GAP_COST * passages.WINDOW
    for _ in range(50):
        matches = sorted({(rng.randrange(30), rng.randrange(30)) for _ in range(12)})
        best = []
        for x, y in matches:
            before = [s - passages.GAP_COST * (x - a + y - b) for s, (a, b) in zip(best, matches) if a < x and b < y]
            best.append(start + max([0, *before]))
        chain = passages.chains(matches)[0]
        gaps = sum(c - a + d - b for (a, b), (c, d) in zip(chain, chain[1:]))
        assert start * len(chain) - passages.GAP_COST * gaps == pytest.approx(max(best))


def plain_measures(text):
    words = [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_measures_and_cutoffs(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 60), "en", None) for i in range(2500)]
    rows += [(3000 + i, " ".join(f"w{rng.randrange(999)}###" for _ in range(60)), "en", None) for i in range(60)]
    rows += [(4000 + i, "\n".join(sentence(rng, rng.randrange(9), 3) for _ in range(12)), "de", None) for i in range(40)]
    rows += [(5000, "é🙂 \xa0 a\x0bb " * 20, None, None), *((i + 6000, *rest) for i, *rest in ODD[1:5])]
    labels = spark.createDataFrame([(i, int(i < 3000)) for i, *_ in rows if i % 10 or i < 3000] + [(None, 1), (1, None)],
                                   "doc_id bigint, quality int")
    found = {r["doc_id"]: r for r in quality_rules.apply_rules(table(spark, rows), labels).collect()}
    assert len(found) == len(rows)
    for i, text, _, _ in rows:
        r = found[i]
        want = plain_measures(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert all(found[i]["kept"] for i in range(2500)) and not any(found[3000 + i]["kept"] for i in range(60))


def test_small_strata_get_cutoffs(spark):
    rows = [(lang, i < 300, 0.0 if i < 300 else 0.15, 0.0, 0.0, 5.0) for lang in ("de", "en", "es", "fr") for i in range(330)]
    rows += [("it", i < 200, 0.0 if i < 200 else 0.15, 0.0, 0.0, 5.0) for i in range(230)]
    holdout = spark.createDataFrame(rows, ["stratum", "clean", *quality_rules.CUTOFFS])
    found = {r["stratum"]: r["symbol_share"] for r in quality_rules.certified_cutoffs(holdout).collect()}
    assert found == dict.fromkeys(("de", "en", "es", "fr"), 0.1)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 400), (0, 3000), (9, 3000), (14, 3000), (400, 100_000), (3, 10)]
    rows = spark.createDataFrame(cases, "k bigint, n bigint").select(
        "k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.005).alias("p")).collect()
    for k, n, p in rows:
        q = Fraction(5, 1000)
        if n <= 3000:
            want = float(sum(math.comb(n, j) * q ** j * (1 - q) ** (n - j) for j in range(k + 1))) if k < n * q else 1
            assert p == pytest.approx(want, rel=1e-9)
        else:
            assert 0 < p < 1e-3


def test_quality_of_held_out_documents(spark):
    rng = random.Random(6)
    good = [(i, sentence(rng, 60, 300), "en", f"s{i % 3}") for i in range(400)]
    bad = [(1000 + i, " ".join(rng.choices([*(f"w{j}" for j in range(300)), "grumble", "snarl"], [1] * 300 + [12, 12], k=60)), "en",
            f"s{i % 3}") for i in range(400)]
    docs = table(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, float(i < 1000)) for i, *_ in good + bad if i % 2], "doc_id bigint, label double")
    found = cotraining.score_quality(docs, labels).collect()
    assert len(found) == 800 + len(ODD) and all(0 <= r["score"] <= 1 for r in found)
    unseen = [r for r in found if r["doc_id"] is not None and r["doc_id"] % 2 == 0 and not 7 <= r["doc_id"] <= 13]
    assert sum(r["kept"] == (r["doc_id"] < 1000) for r in unseen) > 0.95 * len(unseen)
    alone = cotraining.score_quality(docs, labels.where("label = 1")).collect()
    assert all(r["kept"] and r["score"] is None for r in alone) and len(alone) == len(found)


def test_views_learn_from_every_unlabelled_document(spark):
    rng = random.Random(8)
    good, bad = [f"good{i}" for i in range(40)], [f"bad{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=30)), "en", "made" if i % 2 else "up") for i in range(300)]
    # made up: wording that no labelled document has, beside words that tell its class
    rows += [(1000 + i, " ".join(rng.choices(bad, k=30)) + " jackpot", "en", "up") for i in range(500)]
    docs = table(spark, rows).select(F.col("doc_id").alias("key"), "text", "source", "lang").repartition(7)
    labels = spark.createDataFrame([(i, float(i % 2)) for i in range(300)], "key bigint, label double")
    model = cotraining.fit(docs, labels)
    assert model.text[cotraining._hashed(["jackpot"])[0]] < 0

    pool = docs.where("key >= 1000")
    counts = cotraining.confident_counts(pool, [model.text, model.page])
    plain = np.zeros_like(counts)
    for r in pool.toArrow().to_batches():
        views = cotraining.text_view(r["text"]), cotraining.page_view(r)
        odds = [v.odds(m) for v, m in zip(views, (model.text, model.page))]
        for i, other in enumerate(odds[::-1]):
            for n, o in enumerate(other):
                p = 1 / (1 + math.exp(-o))
                if p >= cotraining.CONFIDENT or p <= 1 - cotraining.CONFIDENT:
                    own = plain[i, int(p > 0.5)]
                    np.add.at(own, views[i].places[views[i].starts[n]:views[i].starts[n + 1]], 1)
                    own[-1] += 1
    assert counts.sum() > 0 and (counts == plain).all()
    assert not cotraining.confident_counts(pool.limit(0), [model.text, model.page]).any()


@pytest.fixture(scope="module")
def trees(spark):
    return html_text.fit(spark, 1500)


def test_text_of_unseen_pages(spark, trees):
    pages = [html_text.training_page(seed) for seed in range(10_000, 10_300)]
    want = []
    for page in pages:
        nodes, pieces = html_text.parse(page)
        want.append(html_text.join_blocks(pieces, html_text.kept_nodes(nodes)))
    rows = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(pages)], "page_id int, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.main_text(rows, trees).collect()}
    shared = lambda a, b: 2 * sum((Counter(a.split()) & Counter(b.split())).values()) / max(1, len(a.split()) + len(b.split()))
    assert sum(shared(found[i], w) > 0.9 for i, w in enumerate(want)) > 0.85 * len(pages)


def test_markup_of_pages(spark, trees):
    article = ("<h1>Fish &amp; chips</h1><p>One <b>bo</b>ld\n word,<br>a line.<p>Second paragraph &#233;.<!-- <p>no</p> --></p>"
               "<script>var x = '<p>no</p>';</script>")
    page = (f"<html><head><title>no</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article>{article}</article>"
            "<footer>&copy; nobody</footer></body></html>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "<" * 3000 + "</b></div>")], "page_id int, html string")
    found = {r["page_id"]: r["text"] for r in html_text.main_text(rows, trees).collect()}
    assert found[1] == "Fish & chips One bold word, a line. Second paragraph é."
    assert found[2] == found[3] == "" and len(found) == 5
    assert html_text.main_text(rows.limit(0), trees).isEmpty()


@pytest.mark.parametrize("page", [
    "<a " * 330_000, "<a" * 500_000 + ">", "<a '\"" * 200_000 + ">", "<!x" * 330_000, "<svg/>" * 160_000, "x<b>" * 250_000,
    "<div>" * 100_000 + "</span>" * 70_000, "<a>" + "<div>" * 100_000 + "</a>" * 120_000, "<b>" * 160_000 + "<div></div>" * 45_000,
], ids=lambda page: page[:8])
def test_broken_pages_of_a_megabyte_take_seconds(page):
    start = time.process_time()
    nodes, pieces = html_text.parse(page)
    html_text.join_blocks(pieces, html_text.decode(nodes, np.array([f[0] for f in html_text.features(nodes)])))
    assert time.process_time() - start < 15


def test_odd_rows(spark):
    docs = table(spark, ODD)
    lines = {r["doc_id"]: r for r in line_dedup.dedup_lines(docs).collect()}
    assert lines[7]["text"] is None and lines[11]["text"] == "" and lines[10]["text"] == ODD[4][1]
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality_rules.apply_rules(docs, labels).count() == len(ODD)
    assert passages.shared_passages(docs).isEmpty()
    for frame in (line_dedup.dedup_lines(docs.limit(0)), passages.shared_passages(docs.limit(0)),
                  quality_rules.apply_rules(docs.limit(0), labels)):
        assert frame.isEmpty()
