"""Small tables built by the tests: a few manifests, a file store and requests.

All names, paths and bytes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)
FILES = {
    "/img/a.jpg": b"\xff\xd8\xff\xe0jpeg-a",
    "/img/b.png": b"\x89PNG\r\n\x1a\nrest",
    "/img/c.gif": b"GIF89a....",
    "/img/empty.bin": b"",
    "/img/copy-of-a.jpg": b"\xff\xd8\xff\xe0jpeg-a",
}
DIRS = ["/img"]


def store_rows():
    rows = [(u, False, c, T0) for u, c in FILES.items()]
    rows += [(d, True, None, T0) for d in DIRS]
    return rows


def store_df(spark):
    return spark.createDataFrame(store_rows(), "uri string, is_dir boolean, content binary, modified_at timestamp")


def lines_df(spark, lines):
    """lines: (line_id, manifest_path, line_no, line, minutes after T0)."""
    return spark.createDataFrame(
        [(i, m, n, text, T0, T0 + dt.timedelta(minutes=k)) for i, m, n, text, k in lines],
        "line_id long, manifest_path string, line_no long, line string, written_at timestamp, ingested_at timestamp",
    )


GOOD = [
    (1, "m/good", 0, "\ufeff/img/a.jpg\r", 1),
    (2, "m/good", 1, "/img/b.png\r", 2),
    (3, "m/good", 2, "\r", 3),
    (4, "m/good", 3, "/img/a.jpg\r", 4),
    (5, "m/other", 5, "/img/empty.bin", 5),
    (6, "m/other", 7, "/img/c.gif", 6),
]
BAD = [
    (7, "m/bad", 0, "/img/missing.jpg", 7),
    (8, "m/bad", 1, "/img", 8),
    (9, "m/bad", 2, " /img/a.jpg", 9),
]
