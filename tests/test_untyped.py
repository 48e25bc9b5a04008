from tidewise.plans import untyped


def test_types_follow_the_values(spark, scratch):
    # A made-up upload: quoted commas, a missing last field, an empty line and a column that one value turns to text.
    text = ['﻿id,size,big,note,id', '1,2.5,1,"a, ""b""",', '', '+2,1e3,3000000000,""', '3,NaN,7, 5,x,surplus']
    lines = [("a.csv", i, line) for i, line in enumerate(text, 1)] + [("b.csv", 1, "id,size")]
    header, data = untyped.fields(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    columns = untyped.inferred_columns(header, data)
    assert sorted(tuple(r) for r in columns.collect()) == [
        ("a.csv", 1, "id", "int", 3, 0), ("a.csv", 2, "size", "double", 3, 0), ("a.csv", 3, "big", "bigint", 3, 0),
        ("a.csv", 4, "note", "string", 2, 1), ("a.csv", 5, "id", "string", 1, 2),
        ("b.csv", 1, "id", "string", 0, 0), ("b.csv", 2, "size", "string", 0, 0)]
    untyped.write_typed(columns, data, f"{scratch}/typed")
    table = spark.read.parquet(f"{scratch}/typed/*/")
    assert table.drop("file_name").dtypes == [("id_1", "int"), ("size", "double"), ("big", "bigint"),
                                              ("note", "string"), ("id_5", "string")]
    assert sorted((r["id_1"], r["big"], r["note"], r["id_5"]) for r in table.collect()) == [
        (1, 1, 'a, "b"', None), (2, 3000000000, None, None), (3, 7, " 5", "x")]
