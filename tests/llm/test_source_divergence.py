"""Divergence of sources against the same question in SQL."""

from collections import Counter

import duckdb
import pytest

from tidewise.llm.queries import source_differences
from tidewise.llm.source_divergence import DIVERGENCE_SQL, divergence

DOCS = "doc_id bigint, text string, lang string, source string, term string, value int"


def in_sql(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return Counter(con.execute(DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_divergence_equals_sql(spark, data_root, folder):
    got = source_differences(spark, f"{data_root}/{folder}")
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, got.collect())) == in_sql(f"{data_root}/{folder}/documents.parquet")


def test_odd_rows_equal_sql(spark, scratch):
    rows = [(1, "The cat's CAT, Élan élan 東京" + " x" * (i % 3) + " only" * (i == 5), "en", "ab"[i % 2])
            for i in range(40)]
    rows += [(2, f"ties {chr(0x4E00 + c)}", "en", "c") for c in range(70) for _ in range(30)]  # equal values beyond the listed ranks
    rows += [(3, "rare word", "de", s) for s in "xyz"]  # no term is in enough documents
    rows += [(None, None, None, None), (None, "", None, "s"), (4, "123 \x00 ...", "en", None), (5, "long " * 30000, "en", "a")]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], DOCS)
    docs.write.parquet(f"{scratch}/docs")
    got = Counter(map(tuple, divergence(docs).collect()))
    assert got == in_sql(f"{scratch}/docs/*.parquet")
    assert got["de", "x", "pair", "y", 0, 1] == 1
    assert sum(r[:3] == ("en", "c", "term") for r in got) == 50


def test_no_rows(spark):
    assert divergence(spark.createDataFrame([], DOCS)).isEmpty()
