import datetime as dt

import numpy as np
import pytest
from bootlace.plans import claims


def test_names_differ_only_by_letters(spark):
    written = ["web", " WEB\t", "Émail", "émail ", "email", "", "  ", None, "STRASSE", "straße"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(written)], "i int, c string")
    got = [r.c for r in claims.plain_names(df, "c").orderBy("i").collect()]
    assert got == ["web", "web", "émail", "émail", "email", "", "", "", "strasse", "strasse"]
