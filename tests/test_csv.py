from pyspark.sql import types as T

from bootlace.sources import csv
from bootlace.sources.tables import POLICY_CLAIMS, SKEWDATA


def _write(path, text):
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))


def test_inferred_skew_csv(spark, scratch):
    p = f"{scratch}/skew.csv"
    _write(p, "row_id,values\r\n1,2.5\r\n2,\r\n3,NaN\r\n3,NaN\r\n4,1.0E7")
    df = csv.read_csv_inferred(spark, p, SKEWDATA)
    assert df.dtypes == [("row_id", "bigint"), ("values", "double")]
    rows = sorted(df.collect(), key=lambda r: r.row_id)
    assert [r.row_id for r in rows] == [1, 2, 3, 3, 4]
    assert rows[1]["values"] is None and rows[2]["values"] != rows[2]["values"] and rows[4]["values"] == 1e7


def test_header_only_file(spark, scratch):
    p = f"{scratch}/empty.csv"
    _write(p, "row_id,values")
    df = csv.read_csv_inferred(spark, p, SKEWDATA)
    assert df.count() == 0 and df.columns == ["row_id", "values"]


def test_quoted_text_kept_exactly(spark, scratch):
    p = f"{scratch}/claims.csv"
    # Made-up claim rows exercising padding, case, quotes and Unicode forms.
    _write(
        p,
        'row_id,policyid,age,values,recorded_at,channel\r\n'
        '1,10,40,1.5,2015-01-01T00:52:12.399444," web "\r\n'
        '2,,41,,2016-12-31T23:59:59.000001,""\r\n'
        '3,11,,2.0,2015-06-01T00:00:00.000000,\r\n'
        '4,12,42,3.0,2015-06-01T00:00:00.000000,"émail ""x"""',
    )
    schema = T.StructType(POLICY_CLAIMS.fields[:6])
    rows = {r.row_id: r for r in csv.read_csv(spark, p, schema).collect()}
    assert rows[1].channel == " web " and rows[1].recorded_at.microsecond == 399444
    assert rows[2].channel == "" and rows[2].policyid is None and rows[2]["values"] is None
    assert rows[2].recorded_at.microsecond == 1
    assert rows[3].channel is None and rows[3].age is None
    assert rows[4].channel == 'émail "x"'
    assert all("\r" not in (r.channel or "") for r in rows.values())
