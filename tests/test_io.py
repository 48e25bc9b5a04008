import math
import random
import struct

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewise.functions.text import number_text, stringify_complex, vector_to_text


def test_number_text_is_shortest_round_trip():
    assert number_text(0.30698578335054347) == "0.3069857833505435"
    assert number_text(1.0) == "1.0"
    assert number_text(100.0) == "100.0"
    assert number_text(0.001) == "0.001"
    assert number_text(0.00017) == "1.7E-4"
    assert number_text(1e7) == "1.0E7"
    assert number_text(12345678.9) == "1.23456789E7"
    assert number_text(-0.0) == "-0.0"
    assert number_text(float("nan")) == "NaN"
    assert number_text(0.1, single=True) == "0.1"
    rnd = random.Random(1)
    for _ in range(2000):
        v = rnd.random() * 10 ** rnd.randint(-6, 9)
        text = number_text(v)
        assert float(text.replace("E", "e")) == v
        assert len(text.replace("E", "e").lstrip("0.").replace(".", "").split("e")[0]) <= len(repr(v))
    for _ in range(500):
        f = struct.unpack("f", struct.pack("f", rnd.random()))[0]
        text = number_text(f, single=True)
        assert struct.unpack("f", struct.pack("f", float(text.replace("E", "e"))))[0] == f


def test_stringify_complex_columns(spark):
    df = spark.createDataFrame([(7, [1.5, None, 0.1], 1)], "id long, emb array<float>, label int")
    out = df.select("id", "emb", "label", F.struct("id", "label").alias("pair"),
                    F.create_map(F.lit("label"), F.col("label")).alias("m"),
                    array_to_vector(F.array(F.lit(0.0), F.lit(2.0), F.lit(0.00017))).alias("v"))
    got = stringify_complex(out).first()
    assert got["id"] == 7 and got["label"] == 1
    assert got["emb"] == "[1.5, null, 0.1]"
    assert got["pair"] == "{7, 1}"
    assert got["m"] == "{label -> 1}"
    assert got["v"] == "[0.0,2.0,1.7E-4]"


def test_sparse_vector_renders_dense(spark):
    from pyspark.ml.linalg import SparseVector, VectorUDT
    schema = T.StructType([T.StructField("v", VectorUDT())])
    df = spark.createDataFrame([(SparseVector(8, [0, 1, 2], [3.0, 1.0, 22.0]),)], schema)
    assert df.select(vector_to_text("v")).first()[0] == "[3.0,1.0,22.0,0.0,0.0,0.0,0.0,0.0]"
