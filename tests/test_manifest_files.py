"""Reading manifest text files: line ends, byte order mark, gzip, blank lines, split sizes."""

from __future__ import annotations

import gzip

from shardpack.sources.manifests import read_manifest_files


def _rows(df):
    return [(r.manifest_idx, r.position, r.ordinal, r.uri) for r in df.orderBy("ordinal").collect()]


def test_line_ends_bom_gzip_and_blanks(spark, tmp_path):
    # File names below are made up for the test.
    (tmp_path / "lf.txt").write_bytes("\ufeff/d/a\n\n/d/b c\n /d/lead\n".encode())
    (tmp_path / "crlf.txt").write_bytes(b"/d/x\r\n/d/y\r\n\r\n")
    (tmp_path / "cr.txt").write_bytes(b"/d/p\r/d/q")
    with gzip.open(tmp_path / "g.txt.gz", "wb") as f:
        f.write("\ufeff/d/gz1\n/d/gz2\n\n\n".encode())
    paths = [str(tmp_path / n) for n in ["lf.txt", "crlf.txt", "cr.txt", "g.txt.gz", "lf.txt"]]
    got = _rows(read_manifest_files(spark, paths))
    assert got == [
        (0, 0, 0, "/d/a"), (0, 1, 1, "/d/b c"), (0, 2, 2, " /d/lead"),
        (1, 0, 3, "/d/x"), (1, 1, 4, "/d/y"),
        (2, 0, 5, "/d/p"), (2, 1, 6, "/d/q"),
        (3, 0, 7, "/d/gz1"), (3, 1, 8, "/d/gz2"),
    ]


def test_any_split_size_gives_file_order(spark, tmp_path):
    lines = [f"/img/{i:05d}_{'x' * (i % 50)}.jpg" for i in range(1000)]
    lines.insert(500, "y" * 100_000)
    (tmp_path / "big.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "small.txt").write_text("/s/1\n/s/2\n")
    paths = [str(tmp_path / "big.txt"), str(tmp_path / "small.txt")]
    whole = _rows(read_manifest_files(spark, paths))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = _rows(read_manifest_files(spark, paths))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split == whole
    assert [u for _, _, _, u in whole] == lines + ["/s/1", "/s/2"]
