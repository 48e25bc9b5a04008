from tidewise.streaming.uploads import numbered_lines

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
SWAPPED = "passengerid,pclass,survived,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked"


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def sample(spark):
    # Made-up uploads with the usual dirt: BOM, CRLF, swapped columns, NA, bad lines.
    return lines_df(spark, {
        "u/a.csv": ["﻿" + HEADER,
                    '1,0,3,"Doe, Mr. John ""Jack""",male,22,1,0,A/5 21171,7.25,,S',
                    '2,x,1,"Roe, Mrs. Ann",female,38,1,0,PC 1,71.28,C85,C',
                    '3,1,3,"Poe, Miss. Eve",female,unknown,0,0,T 1,7.9,,',
                    '4,1,3,"Moe, Mr. Al",male,NA,0,0,T 2,24,5,,S',
                    "",
                    HEADER.lower(),
                    '5,1,2,"Lee, Dr. Kim",female,NaN,0,0,T 3,NaN,,Q'],
        "u/b.csv": [SWAPPED + "\r",
                    '6,2,1,"Ng, Mr. Bo",male,40,0,0,T 4,13,,S\r',
                    '7,3,0,"Ng, Mrs. Cy",female,,0,1,T 4,13,,\r'],
    })


def test_upload_names_keep_plus_signs_and_spaces(spark):
    paths = [("file:/x/landing/a+b.csv", "one\ntwo\n"), ("file:/x/landing/a%20b%25.csv", "three")]
    rows = numbered_lines(spark.createDataFrame(paths, "path string, text string"), "landing").collect()
    assert [tuple(r) for r in rows] == [("a+b.csv", 1, "one"), ("a+b.csv", 2, "two"), ("a b%.csv", 1, "three")]
