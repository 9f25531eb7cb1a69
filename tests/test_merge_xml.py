from pyspark.sql import functions as F

from gazetteer.functions import xml as X

KEYS, VALUES = ["k"], ["v", "w"]


def frames(spark):
    target = spark.createDataFrame([("a", "1", None), ("b", "2", "x"), ("c", "3", "y")], "k string, v string, w string")
    recs = spark.createDataFrame(
        [(1, "a", "1", None), (2, "b", "9", "x"), (3, "b", "2", "x"), (4, "d", "4", None), (5, "d", "5", "z"),
         (6, None, "n", None)],
        "seq int, k string, v string, w string",
    )
    return target, recs


def test_xml_path_rule_and_malformed(spark):
    assert X.text_path("//a/") == "//a/text()"
    assert X.text_path("//a/@id") == "//a/@id"
    assert X.text_path("//a") == "//a/text()"
    docs = spark.createDataFrame(
        [(1, "<r><a>x &amp; y</a><a/><a> s </a><a>x &amp; y</a></r>"), (2, "<r><a>trunc"), (3, "<r/>")],
        "id long, d string",
    )
    got = {r["id"]: (r["f"], r["all"], r["dist"]) for r in docs.select(
        "id",
        X.extract_first(F.col("d"), "//a").alias("f"),
        X.extract_all(F.col("d"), "//a/").alias("all"),
        X.extract_distinct(F.col("d"), "//a").alias("dist"),
    ).collect()}
    assert got[1] == ("x & y", "x & y,  s , x & y", " s , x & y")
    assert got[2] == (None, None, None)
    assert got[3] == (None, "", "")


def test_only_single_root_documents_are_well_formed(spark):
    # Small documents made up for this test, some broken on purpose.
    cases = {
        "<r/>": True, "<r/>junk": False, "<r/><r/>": False, "<r/><!-- note -->": True, "<r>": False, "": False,
        '<?xml version="1.0"?>\n<r a="1">x</r>\n': True,
    }
    docs = spark.createDataFrame(list(cases.items()), "doc string, expected boolean")
    assert docs.where(~X.well_formed(F.col("doc")).eqNullSafe(F.col("expected"))).collect() == []
    assert docs.select(X.extract_all(F.col("doc"), "//r").alias("v")).where("v is null").count() == 4
