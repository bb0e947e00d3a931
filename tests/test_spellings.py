"""Which texts are one JSON value, and when two spellings mean the same. All samples are made up for the test."""

from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.plans.quality import canonical_json, case_fold


def column_of(spark, texts, make):
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [r["out"] for r in table.select("n", make(F.col("text")).alias("out")).orderBy("n").collect()]


def test_only_one_complete_value_is_a_body(spark):
    kinds = {
        '{"a":1}': "object", '{"a":1}}': "malformed", '{} {}': "malformed", "{},{}": "malformed", '{},0],{}': "malformed",
        "[1]": "array", "[1]]": "malformed", "[1],[2]": "malformed", '"a"': "string", '"a" "b"': "malformed", '"a","b"': "malformed",
        "1 2": "malformed", "1,2": "malformed", "-1.5e3": "number", "true": "boolean", "null": "null", "": "malformed",
    }
    assert column_of(spark, list(kinds), lambda text: J.text_kind(text, J.parse(text))) == list(kinds.values())


def test_equal_numbers_have_one_spelling(spark):
    same = ['{"n":10,"s":"1e1"}', '{"s":"1e1","n":1e1}', '{"n":10.0,"s":"1e1"}', '{"n":100E-1,"s":"1e1"}']
    assert len(set(column_of(spark, same, canonical_json))) == 1
    different = ['{"n":10}', '{"n":1.5}', '{"n":"10"}', '{"n":"1e1"}', '{"n":-10}', "not json 1e1", None]
    assert len(set(column_of(spark, different, canonical_json))) == len(different)


def test_case_folding_is_that_of_unicode(spark):
    found = column_of(spark, ["straße", "STRASSE", "ΟΔΟΣ", "οδος", None], case_fold)
    assert found[0] == found[1] == "strasse" and found[2] == found[3] and found[4] is None
