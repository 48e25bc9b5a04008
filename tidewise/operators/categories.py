"""Category dictionaries: fit by frequency, apply as indexes.

A dictionary lists a column's distinct non-null values, most frequent first,
equal counts by value in binary (code point) order; the value at position i gets
index i.  Null and values the dictionary lacks share index K, the dictionary
size.  Fitting is one grouped count (combined map-side) and a parallel ranking
of the distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, work_dir


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, n``: the row count of every distinct non-null value per column."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in cols
    ])
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, n, idx``: each column's dictionary with its indexes."""
    return ranked_values(category_counts(df, cols))


def ranked_values(counts: DataFrame, groups: Sequence[str] = ("column_name",)) -> DataFrame:
    """Add ``idx`` to counted values: their place within ``groups``, most frequent first.

    Distinct values are ranked by :func:`dense_positions`, so no task holds a whole column.
    """
    ranked = dense_positions(counts, [*map(F.asc, groups), F.col("n").desc(), F.col("value").asc()])
    first = ranked.groupBy(*groups).agg(F.min("__pos").alias("__first"))
    return (ranked.join(first, list(groups))
            .withColumn("idx", (F.col("__pos") - F.col("__first")).cast("double"))
            .drop("__pos", "__first"))


def dense_positions(df: DataFrame, order: list) -> DataFrame:
    """Add ``__pos``, the 0-based position of each row in ``order``, computed in parallel.

    Rows are range-partitioned and sorted by ``order`` and checkpointed, so the
    partitioning is fixed; each partition's row count (one small row per
    partition) gives its starting offset, and a window per partition numbers
    its rows.  Ties in ``order`` must not occur.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("__part", F.spark_partition_id()).checkpoint(eager=True))
    sizes = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    within = Window.partitionBy("__part").orderBy(*order)
    numbered = sorted_rows.withColumn("__within", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(offsets.select("__part", "__offset")), "__part")
            .withColumn("__pos", F.col("__offset") + F.col("__within"))
            .drop("__part", "__offset", "__within"))


class CategoryIndexModel(Model, MLWritable, MLReadable):
    """A fitted pipeline stage that replaces category values by their dictionary indexes.

    The dictionaries stay a table, ``dictionary`` (``column_name, value, idx``),
    and are joined to the rows, so their size is bounded by no task's memory and
    not by the driver's. Spark broadcasts the table where it is small. The
    driver knows only ``sizes``, the number of values of each column, which is
    the index of null and unseen values.

    ``columns`` maps input columns to output columns; the column of that name
    in ``dictionary`` belongs to the input.
    """

    def __init__(self, dictionary: DataFrame, sizes: Mapping[str, int], columns: Mapping[str, str]):
        super().__init__()
        self.dictionary = dictionary
        self.sizes = dict(sizes)
        self.columns = dict(columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for source, out in self.columns.items():
            known = (self.dictionary.where(F.col("column_name") == source)
                     .select(F.col("value").alias("__value"), F.col("idx").alias("__idx")))
            joined = dataset.join(known, F.col(f"`{source}`").cast("string") == F.col("__value"), "left")
            dataset = (joined.withColumn(out, F.coalesce("__idx", F.lit(float(self.sizes[source]))))
                       .drop("__value", "__idx"))
        return dataset

    def write(self) -> CategoryIndexWriter:
        return CategoryIndexWriter(self)

    @classmethod
    def read(cls) -> CategoryIndexReader:
        return CategoryIndexReader()


class CategoryIndexWriter(MLWriter):
    """Saves the stage's settings as metadata and its dictionaries as Parquet beside them."""

    def __init__(self, model: CategoryIndexModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={
            "sizes": self.model.sizes, "columns": self.model.columns})
        self.model.dictionary.write.parquet(f"{path}/dictionary")


class CategoryIndexReader(MLReader):
    def load(self, path: str) -> CategoryIndexModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        dictionary = self.sparkSession.read.parquet(f"{path}/dictionary")
        return CategoryIndexModel(dictionary, metadata["sizes"], metadata["columns"])._resetUid(metadata["uid"])


def fit_category_index(df: DataFrame, columns: Mapping[str, str]) -> CategoryIndexModel:
    """Fit one dictionary per input column; ``columns`` maps inputs to output columns.

    The dictionaries are written once to the work folder and read from there,
    so later joins neither fit again nor guess their size.
    """
    spark = df.sparkSession
    path = work_dir(spark, "dictionary")
    category_dictionary(df, list(columns)).select("column_name", "value", "idx").write.parquet(path)
    dictionary = spark.read.parquet(path)
    counted = dictionary.groupBy("column_name").agg(F.count("*").alias("n"))
    sizes = dict.fromkeys(columns, 0) | {r["column_name"]: r["n"] for r in counted.collect()}
    return CategoryIndexModel(dictionary, sizes, columns)


def index_categories(df: DataFrame, fit_rows: DataFrame, cols: Sequence[str], suffix: str = "_Index") -> DataFrame:
    """Add ``<col>_Index`` doubles from dictionaries fitted on ``fit_rows``."""
    return fit_category_index(fit_rows, {c: f"{c}{suffix}" for c in cols}).transform(df)
