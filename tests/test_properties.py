import hashlib
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tidewise.functions.text import number_text
from tidewise.operators.split import keyed_split

TEXT = st.one_of(st.none(), st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc")) | st.sampled_from(['"', ",", " ", "\t", "\n", "\r"]),
    max_size=12))
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=-10 ** 12, max_value=10 ** 12), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=6))
def test_keyed_split_is_disjoint_complete_and_stable(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(parts)
    train, test = keyed_split(df, "k")
    a = sorted(r.k for r in train.collect())
    b = sorted(r.k for r in test.collect())
    assert sorted(a + b) == sorted(keys)
    held = {k for k in keys if int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32 >= 0.8}
    assert set(b) == held and not set(a) & held


@settings(max_examples=400, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_number_text_reads_back_exactly(value):
    text = number_text(value)
    assert float(text.replace("E", "e")) == value
    mantissa = text.lstrip("-").split("E")[0]
    assert "." in mantissa and not mantissa.endswith(".")
