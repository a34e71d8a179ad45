import datetime
import os
import tempfile

from pyspark.sql import functions as F

from ridgeline.functions import misc


def test_column_functions(spark):
    df = spark.createDataFrame([(2**40 + 5, "Émile", "2026-03-02T10:00:00Z", None, [3.0, 4.0])],
                               "id long, name string, start string, end string, v array<double>")
    r = df.select(
        misc.fold_id("id").alias("f"), misc.initial_bucket("name").alias("b"),
        misc.clean_interval("start", "end")[1].alias("e"), misc.l2_normalize("v").alias("n"),
        misc.record_json("id", "name").alias("j"), misc.report_line("%s : %d", "name", "id").alias("line"),
        misc.split_random("id").alias("part"),
    ).first()
    x = 2**40 + 5
    folded = ((x >> 32) ^ x) & 0xFFFFFFFF
    assert r.f == (folded - 2**32 if folded >= 2**31 else folded)
    assert r.b == 13  # 'É' is not in a-z, so 'm' comes first
    assert r.e == datetime.datetime(2026, 3, 3, 10, 0)
    assert r.n == [0.6, 0.8]
    assert r.j == '{"id":1099511627781,"name":"Émile"}'
    assert r.part in (0, 1)
    millis = spark.range(1).select(misc.parse_instant(F.lit("1772445600000")).alias("t")).first().t
    assert millis == datetime.datetime(2026, 3, 2, 10, 0)
