import pytest

from bootlace.operators import resample as rs

SMALL_GRID = [("numTrees", [1, 3]), ("maxDepth", [3])]


def test_folds_do_not_depend_on_the_sub_groups(spark):
    df = spark.range(3000).selectExpr("id", "cast(id % 7 AS int) AS label")
    few, many = (rs.assign_stratified_fold(df, "id", "label", 3, buckets=b).select("id", "fold") for b in (2, 700))
    assert few.exceptAll(many).count() == 0
