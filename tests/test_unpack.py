"""Unpacking a run back into files, including names too long for one path component."""

from __future__ import annotations

import os

from shardpack.plans.pack import pack_with_quarantine
from shardpack.plans.run_ops import unpack_run
from tests.conftest_data import FILES, GOOD, lines_df, store_df


def test_unpack_writes_each_uri_once_with_its_bytes(spark, tmp_path):
    long_name = "/img/" + "n" * 300 + ".jpg"  # made up for the test
    store = store_df(spark).unionByName(
        spark.createDataFrame([(long_name, False, b"long", None)], "uri string, is_dir boolean, content binary, "
                                                                   "modified_at timestamp"))
    lines = GOOD + [(20, "m/long", 0, long_name, 9)]
    run = pack_with_quarantine(lines_df(spark, lines), store, 2, str(tmp_path / "root"), "2027-01-01T00:00:00")
    target = str(tmp_path / "tree")
    rows = unpack_run(spark, run.run_path, target).collect()
    assert len(rows) == 6
    for uri in ["/img/a.jpg", "/img/b.png", "/img/c.gif", "/img/empty.bin"]:
        with open(target + uri, "rb") as f:
            assert f.read() == FILES[uri]
    index = {r.uri: r.written_path for r in spark.read.parquet(target + ".index").collect()}
    assert os.path.basename(index[long_name]).startswith("~")
    with open(index[long_name], "rb") as f:
        assert f.read() == b"long"
