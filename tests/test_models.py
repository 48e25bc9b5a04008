from pyspark.sql import functions as F
from tidewise.plans import survival
from tidewise.sources.tables import read_table


def test_fit_on_train_ignores_held_out_values(spark, sf001):
    from tidewise.functions.split import key_fraction
    manifest = read_table(spark, sf001, "manifest")
    held = key_fraction("PassengerId") >= 0.8
    changed = manifest.withColumn("Age", F.when(held, F.lit(5000.0)).otherwise(F.col("Age"))) \
        .withColumn("Sex", F.when(held, F.lit("unseen")).otherwise(F.col("Sex")))
    out = []
    for m in (manifest, changed):
        p = survival.preprocess(m, fit_rows=m.where(~held))
        out.append(sorted(tuple(r["features"]) for r in
                          p.rows.where(~held).select(survival.vector_to_array("features").alias("features"))
                          .collect()))
    assert out[0] == out[1]
