"""Shard keys, key parsing, integer and run-name parsing."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardpack.functions.keys import parse_shard_key, shard_key
from shardpack.functions.runs import parse_int32, parse_run_stamp, run_stamp, run_stamp_col


def test_parse_shard_key_reads_only_the_last_suffix(spark):
    texts = ["a_r_1.jpg_r_2", "x_r_r_3", "nosuffix", "y_r_", "z_r_99999999999", "w_r_007", "_r_5", "a_r_1\n"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: (r.p.uri, r.p.shard) for r in df.select("text", parse_shard_key(F.col("text")).alias("p")).collect()}
    assert got["a_r_1.jpg_r_2"] == ("a_r_1.jpg", 2)
    assert got["x_r_r_3"] == ("x_r", 3)
    assert got["nosuffix"] == ("nosuffix", None)
    assert got["y_r_"] == ("y_r_", None)
    assert got["z_r_99999999999"] == ("z_r_99999999999", None)
    assert got["w_r_007"] == ("w", 7)
    assert got["_r_5"] == ("", 5)
    assert got["a_r_1\n"] == ("a_r_1\n", None)


@settings(max_examples=25, deadline=None)
@given(uris=st.lists(st.text(min_size=0, max_size=30), min_size=1, max_size=20),
       shard=st.integers(min_value=0, max_value=2**31 - 1))
def test_parsing_a_built_key_gives_back_uri_and_shard(spark, uris, shard):
    df = spark.createDataFrame([(u,) for u in uris], "uri string").withColumn("shard", F.lit(shard))
    back = df.select("uri", "shard", parse_shard_key(shard_key(F.col("uri"), F.col("shard"))).alias("p")).collect()
    for r in back:
        assert (r.p.uri, r.p.shard) == (r.uri, r.shard)


def test_parse_int32_accepts_only_plain_integers(spark):
    cases = {"7": 7, "+5": 5, "-3": -3, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648,
             "2147483648": None, "1e3": None, " 8": None, "8 ": None, "4.0": None, "": None, "1,000": None,
             "0000000000000000012": 12, "8\n": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_int32(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_run_stamps_are_utc_and_parse_back(spark):
    assert run_stamp("2020-03-04T05:06:07") == "04032020050607"
    df = spark.createDataFrame([("04032020050607",), ("31022026000000",), ("99999999999999",)], "d string")
    got = [r.t for r in df.select(parse_run_stamp(F.col("d")).alias("t")).collect()]
    assert got[1] is None and got[2] is None
    back = spark.createDataFrame([(got[0],)], "t timestamp").select(run_stamp_col(F.col("t")).alias("s")).first().s
    assert back == "04032020050607"
