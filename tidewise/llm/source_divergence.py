"""How the word use of a language's sources differs.

A term's share in a group is smoothed and given in billionths. All arithmetic
is on whole numbers, so results are the same whatever the partitioning.

Terms are ranked by count cells: within one source, all terms with the same
count there and in the whole language have the same excess share. So the
excess is worked out once for a cell, and only the terms of the leading cells
are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.llm.words import LOWER_ASCII, slices, split_words, translated
from tidewise.session import checkpoint_root

#: A-Z in lower case; ASCII bytes that are no letter become spaces.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in LOWER_ASCII)

BILLION = 1_000_000_000
SMOOTHING = 5
PARTS = 64


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group; an empty term with zeros for the group itself."""
    for batch in slices(batches, "text"):
        terms, rows = split_words(translated(batch["text"], LETTERS))
        langs, sources, terms = (a.dictionary_encode() for a in (batch["lang"], batch["source"], terms))
        lang, source, term = (a.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                              for a in (langs, sources, terms))
        group, size = lang * len(sources.dictionary) + source, len(terms.dictionary) + 1
        found, n = np.unique(group[rows] * size + term, return_counts=True)
        in_row = np.unique(rows * size + term)
        docs = np.unique(group[in_row // size] * size + in_row % size, return_counts=True)[1]
        groups = np.unique(group)
        found, zeros = np.concatenate([found, groups * size + size - 1]), np.zeros(len(groups), np.int64)
        group, term = np.divmod(found, size)
        lang, source = np.divmod(group, len(sources.dictionary))
        names = pa.concat_arrays([terms.dictionary.cast(pa.string()), pa.array([""])])
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
             names.take(pa.array(term)), pa.array(np.concatenate([n, zeros])), pa.array(np.concatenate([docs, zeros]))],
            ["lang", "source", "term", "n", "docs"])


def _add_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum over all terms of the difference between each two shares, a row of sums for each first one."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch["lang"].to_numpy(zero_copy_only=False)
        for lang in set(langs):
            shares = batch["shares"].filter(pa.array(langs == lang))
            shares = shares.flatten().to_numpy().reshape(len(shares), -1)
            sums = np.stack([np.abs(shares - own[:, None]).sum(axis=0) for own in shares.T])
            total[lang] = total.get(lang, 0) + sums
    for lang, sums in total.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(sums), "first": np.arange(len(sums), dtype=np.int32),
                                          "sums": list(sums)})


def _share(n: Column, size: Column, terms: Column) -> Column:
    """Billionths of a group's ``size`` that ``n`` occurrences make up, each of its ``terms`` smoothed."""
    part = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(BILLION)
    return 1 + F.call_function("div", part, (size + SMOOTHING * terms).cast("decimal(20,0)"))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _differences(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Every ordered pair of a language's sources with the sum of their differences over all terms."""
    # a language's terms are dealt over several tasks, each with a copy of its short list of sources
    spread = sources.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    terms = terms.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(PARTS)).cast("int"))
    shares = terms.join(spread, ["lang", "part"]).select("lang", F.transform("sources", lambda s: _share(
        F.coalesce(F.try_element_at("held", s["source"]), F.lit(0)), s["size"], F.col("terms"))).alias("shares"))
    sums = (shares.mapInArrow(_add_differences, "lang string, first int, sums array<bigint>")
            .select("lang", "first", F.posexplode("sums").alias("second", "value"))
            .groupBy("lang", "first", "second").agg(F.sum("value").alias("value")))
    pairs = (sources.select("lang", "sources", F.posexplode("sources.source").alias("first", "source"))
             .select("lang", "first", "source", F.posexplode("sources.source").alias("second", "item"))
             .where("first != second"))
    return _ranked(pairs.join(sums, ["lang", "first", "second"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))


def _leading_terms(terms: DataFrame, sources: DataFrame, listed: int) -> DataFrame:
    """The terms with the highest excess share in each source."""
    held = terms.select("lang", "term", "total", F.explode("held").alias("source", "n")).where("n > 0")
    sizes = sources.select("lang", "terms", "lang_size", F.inline("sources"))
    cells = (held.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("cell_terms"))
             .join(sizes, ["lang", "source"])
             .withColumn("value", _share(F.col("n"), F.col("size"), F.col("terms"))
                         - _share(F.col("total"), F.col("lang_size"), F.col("terms"))).where("value > 0"))
    # each value has a term at least, so no more values than listed terms are needed
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    leading = (cells.groupBy("lang", "source", "value").agg(F.sum("cell_terms").alias("value_terms"))
               .withColumn("place", F.row_number().over(order)).where(F.col("place") <= listed)
               .withColumn("up_to", F.sum("value_terms").over(order))
               .where(F.col("up_to") - F.col("value_terms") < listed).select("lang", "source", "value"))
    leading = cells.join(leading, ["lang", "source", "value"]).select("lang", "source", "n", "total", "value")
    return _ranked(held.join(leading, ["lang", "source", "n", "total"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    ).where(F.col("rank") <= listed)


def divergence(docs: DataFrame, min_documents: int = 30, listed: int = 50, text: str = "text", lang: str = "lang",
               source: str = "source") -> DataFrame:
    """What sets each source of a language apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has a row for each other source of the language, with the
    summed difference of all terms' shares. Part ``term`` lists up to
    ``listed`` terms whose share exceeds that in the whole language, with the
    excess. Equal values rank by ``item``.

    Terms are runs of ASCII letters, in lower case, and of characters beyond
    ASCII. A language's terms are those in at least ``min_documents`` of its
    rows; a language without any has differences of zero. Nulls count as
    empty strings; rows that repeat count each time; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    terms = (rows.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
             .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
             .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                                          F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("held"))
             .where((F.col("docs") >= min_documents) | (F.col("term") == "")).checkpoint())
    sources = (terms.select("lang", "term", F.explode("held").alias("source", "n"))
               .groupBy("lang", "source").agg(F.sum("n").alias("size"))
               .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "size"))).alias("sources"),
                                    F.sum("size").alias("lang_size"))
               .join(terms.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms")), "lang"))
    terms = terms.where("term != ''")
    return _differences(terms, sources).unionByName(_leading_terms(terms, sources, listed))


#: The same for documents, in DuckDB's SQL.
DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
sizes AS (
  SELECT lang, source, coalesce(sum(n), 0)::HUGEINT AS size FROM groups LEFT JOIN counts USING (lang, source) GROUP BY ALL),
langs AS (SELECT lang, sum(total)::HUGEINT AS lang_size, count(*) AS terms FROM kept GROUP BY ALL),
shares AS (
  SELECT lang, source, term, coalesce(n, 0) AS n,
         1 + 1000000000 * (coalesce(n, 0) + 5)::HUGEINT // (size + 5 * terms) AS p,
         1 + 1000000000 * (total + 5)::HUGEINT // (lang_size + 5 * terms) AS q
  FROM sizes JOIN langs USING (lang) JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
differences AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN differences d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source),
rows AS (
  FROM pairs UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM rows QUALIFY part = 'pair' OR rank <= 50
"""
