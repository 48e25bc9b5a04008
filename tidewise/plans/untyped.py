"""CSV uploads without a declared schema: types are found from the values."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, work_dir
from ..sources.tables import read_table
from ..sources.uploads import BOM, split_fields

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"


def fields(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``file_name, names``), (``file_name, line_no, fields``) of uploads; empty lines are skipped."""
    text = F.regexp_replace("line", "\r$", "")
    header = lines.where("line_no = 1").select(
        "file_name", split_fields(F.regexp_replace(text, f"^{BOM}", "")).alias("names"))
    data = lines.where("line_no > 1").withColumn("text", text).where("text <> ''")
    return header, data.select("file_name", "line_no", split_fields(F.col("text")).alias("fields"))


def inferred_columns(header: DataFrame, data: DataFrame) -> DataFrame:
    """``file_name, position, column_name, inferred_type, filled, empty`` of every header field.

    The type is the first of int, bigint, double and string that fits all
    values; a column without values is a string. A missing last field is empty.
    """
    named = header.select("file_name", F.posexplode("names").alias("at", "column_name")).select(
        "file_name", (F.col("at") + 1).alias("position"), "column_name")
    value = F.col("value")
    whole = value.rlike(WHOLE_NUMBER)
    found = (data.select("file_name", F.posexplode("fields").alias("at", "value")).where("value <> ''")
             .groupBy("file_name", (F.col("at") + 1).alias("position"))
             .agg(F.count(F.lit(1)).alias("filled"),
                  F.every(whole & value.try_cast("int").isNotNull()).alias("int"),
                  F.every(whole & value.try_cast("bigint").isNotNull()).alias("bigint"),
                  F.every(value.rlike(NUMBER)).alias("double")))
    lines = data.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    kind = F.when(F.col("int"), "int").when(F.col("bigint"), "bigint").when(F.col("double"), "double")
    filled = F.coalesce("filled", F.lit(0))
    return (named.join(found, ["file_name", "position"], "left").join(lines, "file_name", "left")
            .select("file_name", "position", "column_name", F.coalesce(kind, F.lit("string")).alias("inferred_type"),
                    filled.alias("filled"), (F.coalesce("lines", F.lit(0)) - filled).alias("empty")))


def write_typed(columns: DataFrame, data: DataFrame, out: str) -> None:
    """Write each upload as a Parquet table with its inferred types to ``out/<layout>/file_name=<name>``.

    Files of one layout (the same names and types) are written together, so
    there is one Spark job for each layout, not for each file. A name that a
    header has twice gets its position added.
    """
    layouts = columns.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "inferred_type"))).alias("layout"))
    rows = data.join(layouts, "file_name").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for i, row in enumerate(layouts.select("layout").distinct().collect()):
            layout = row["layout"]
            same = F.array(*[F.struct(*[F.lit(v).alias(name) for name, v in c.asDict().items()]) for c in layout])
            names = [c["column_name"].lower() for c in layout]
            typed = []
            for c, name in zip(layout, names):
                value = F.nullif(F.try_element_at("fields", F.lit(c["position"])), F.lit(""))
                plain = name and names.count(name) == 1 and name != "file_name"
                typed.append(value.try_cast(c["inferred_type"]).alias(
                    c["column_name"] if plain else f"{c['column_name']}_{c['position']}"))
            rows.where(F.col("layout") == same).select("file_name", *typed).write.partitionBy("file_name").parquet(
                f"{out}/{i}")
    finally:
        rows.unpersist()


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of every upload with their inferred types; each upload is written as a typed table."""
    checkpoint_root(spark)
    header, data = fields(read_table(spark, data_dir, "manifest_lines"))
    columns = inferred_columns(header, data).checkpoint()
    write_typed(columns, data, work_dir(spark, "csv_inferred_schema"))
    return columns


# Equivalent SQL (DuckDB).
CSV_INFERRED_SCHEMA_SQL = r"""
WITH t AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM manifest_lines),
h AS (SELECT file_name, string_split(ltrim(text, chr(65279)), ',') AS names FROM t WHERE line_no = 1),
n AS (SELECT file_name, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM h),
d AS (SELECT file_name, list_transform(regexp_extract_all(',' || text, ',("([^"]|"")*"|[^,]*)', 1),
             lambda x: CASE WHEN x LIKE '"%"' AND len(x) > 1 THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
      FROM t WHERE line_no > 1 AND text <> ''),
v AS (SELECT n.file_name, n.position, n.column_name, nullif(d.f[n.position], '') AS x, d.f IS NOT NULL AS line
      FROM n LEFT JOIN d ON d.file_name = n.file_name)
SELECT file_name, CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN count(x) = 0 THEN 'string'
            WHEN bool_and(regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS INTEGER) IS NOT NULL) FILTER (x IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS BIGINT) IS NOT NULL) FILTER (x IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_matches(x, '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(x) AS filled, count(*) FILTER (line) - count(x) AS empty
FROM v GROUP BY file_name, position, column_name
"""
