"""Manifests: lists of file URIs, one per line.

Two forms are supported.  *Manifest files* are plain text files as the packer's users write
them (LF, CRLF or CR line ends, an optional byte order mark, optionally gzip-compressed); they
are read with Spark's text source in any split size.  The *manifest_lines* table holds the same
lines as delivered by an ingest system: one row per delivery, with the manifest path, the line
number, and copies of a row when a line was delivered twice.

Either way a line becomes a URI by removing only one trailing carriage return and a first-line
byte order mark; empty URIs are dropped; repeated URIs are kept, because the packer stores a
file once per listing.  Lines are numbered by manifest (given order, or UTF-8 byte order of the
path) and then by their place in the manifest: ``ordinal`` counts across all manifests and
``position`` within one, both from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpack.functions.lines import BOM, ends_with_cr, line_to_uri
from shardpack.operators.joins import lookup_join
from shardpack.operators.ordinal import rank_within_groups, with_dense_rank
from shardpack.session import checkpoint_dir

LINE_COLUMNS = ["line_id", "manifest_path", "line_no", "line", "written_at", "ingested_at"]


def unique_paths(paths: list[str]) -> list[str]:
    """Paths in first-occurrence order with repeats removed (a manifest named twice is read once)."""
    seen: dict[str, None] = {}
    for p in paths:
        seen.setdefault(p, None)
    return list(seen)


# ---------------------------------------------------------------------------------------------
# The manifest_lines table
# ---------------------------------------------------------------------------------------------

def distinct_lines(manifest_lines: DataFrame) -> DataFrame:
    """One row per line_id.

    Re-deliveries are whole-row copies, so a plain ``distinct`` is exact; it runs as a hash
    aggregation with map-side combining, where deduplicating on line_id alone would need a
    sort-based aggregation over every delivered row.
    """
    return manifest_lines.select(*LINE_COLUMNS).distinct()


def with_uri(lines: DataFrame) -> DataFrame:
    """Add ``uri``, ``had_cr`` and ``had_bom`` to distinct manifest lines.

    Only a line at its manifest's lowest line_no loses a leading byte order mark.  Lines that
    start with one are few, so only they are joined with the per-manifest first line number
    (a partial aggregation); every other line passes through without any join.
    """
    starts_bom = F.col("line").startswith(BOM)
    first = lines.groupBy(F.col("manifest_path").alias("_first_path")).agg(F.min("line_no").alias("_first_no"))
    plain = lines.filter(~starts_bom).withColumn("had_bom", F.lit(False))
    marked = (
        lines.filter(starts_bom)
        .join(first, F.col("manifest_path") == F.col("_first_path"), "left")
        .withColumn("had_bom", F.coalesce(F.col("line_no") == F.col("_first_no"), F.lit(False)))
        .drop("_first_path", "_first_no")
    )
    return (
        plain.unionByName(marked)
        .withColumn("had_cr", ends_with_cr(F.col("line")))
        .withColumn("uri", line_to_uri(F.col("line"), F.col("had_bom")))
        .select(*lines.columns, "had_cr", "had_bom", "uri")
    )


def line_uris(manifest_lines: DataFrame) -> DataFrame:
    """Every distinct line with its URI (blank ones included)."""
    return with_uri(distinct_lines(manifest_lines))


def select_manifests(manifest_lines: DataFrame, manifests) -> DataFrame:
    """Rows of the chosen manifests: a list of paths, or a DataFrame with a manifest_path column.

    A list is applied as a filter; a DataFrame (which may hold any number of manifests) is
    applied as a skew-safe semi-join, so the choice never passes through the driver.
    """
    if manifests is None:
        return manifest_lines
    if isinstance(manifests, DataFrame):
        checkpoint_dir(manifest_lines.sparkSession)
        chosen = manifests.select("manifest_path").distinct().checkpoint(eager=True)
        return lookup_join(manifest_lines, chosen, ["manifest_path"], "left_semi")
    return manifest_lines.filter(F.col("manifest_path").isin(unique_paths(manifests)))


def kept_lines(manifest_lines: DataFrame, manifests=None) -> DataFrame:
    """Distinct lines with a non-empty URI, optionally only those of the given manifests."""
    return line_uris(select_manifests(manifest_lines, manifests)).filter(F.length("uri") > 0)


def check_manifests_exist(manifest_lines: DataFrame, manifests: list[str]) -> None:
    """Fail, naming them, if any of the given manifest paths has no lines at all."""
    wanted = unique_paths(manifests)
    found = {
        r[0]
        for r in manifest_lines.filter(F.col("manifest_path").isin(wanted))
        .select("manifest_path").distinct().collect()
    }
    missing = [p for p in wanted if p not in found]
    if missing:
        raise FileNotFoundError(f"manifest(s) not found: {missing[:20]}")


def number_lines(kept: DataFrame, manifests: list[str] | None = None) -> DataFrame:
    """Add ``manifest_idx``, ``position`` and ``ordinal`` to kept lines.

    With ``manifests`` the manifest order is the given one (repeats removed); otherwise it is
    the UTF-8 byte order of manifest_path.  Within a manifest lines follow line_no.
    """
    if manifests is not None:
        order = unique_paths(manifests)
        index = F.create_map(*[x for i, p in enumerate(order) for x in (F.lit(p), F.lit(i))])
        ranked = with_dense_rank(
            kept.withColumn("manifest_idx", index[F.col("manifest_path")].cast("int")),
            ["manifest_idx", "line_no"],
        )
    else:
        ranked = with_dense_rank(kept, ["manifest_path", "line_no"])
        paths = with_dense_rank(kept.select("manifest_path").distinct(), ["manifest_path"], "manifest_idx")
        ranked = lookup_join(ranked, paths.withColumn("manifest_idx", F.col("manifest_idx").cast("int")),
                             ["manifest_path"], "inner")
    return rank_within_groups(ranked, "ordinal", "manifest_idx", "position")


def read_manifest_table(manifest_lines: DataFrame, manifests: list[str] | None = None) -> DataFrame:
    """line_id, manifest_idx, position, ordinal, uri for the chosen manifests of the table."""
    if manifests is not None:
        check_manifests_exist(manifest_lines, manifests)
    numbered = number_lines(kept_lines(manifest_lines, manifests), manifests)
    return numbered.select(
        "line_id", "manifest_idx", "position", "ordinal", "uri", "manifest_path", "line_no"
    )


def ordered_kept_lines(manifest_lines: DataFrame, manifests=None) -> DataFrame:
    """Kept lines with their global ``ordinal`` only (no per-manifest position).

    With a list of paths the manifests keep the list's order; with no choice, or a DataFrame of
    manifests, they are ordered by path in UTF-8 byte order.
    """
    if manifests is not None and not isinstance(manifests, DataFrame):
        check_manifests_exist(manifest_lines, manifests)
    kept = kept_lines(manifest_lines, manifests)
    if manifests is None or isinstance(manifests, DataFrame):
        return with_dense_rank(kept, ["manifest_path", "line_no"])
    order = unique_paths(manifests)
    index = F.create_map(*[x for i, p in enumerate(order) for x in (F.lit(p), F.lit(i))])
    return with_dense_rank(kept.withColumn("manifest_idx", index[F.col("manifest_path")].cast("int")),
                           ["manifest_idx", "line_no"])


# ---------------------------------------------------------------------------------------------
# Manifest text files
# ---------------------------------------------------------------------------------------------

def read_manifest_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """manifest_idx, position, ordinal, uri for text manifests, in file order.

    Spark's text source ends lines at LF, CRLF or CR, skips a UTF-8 byte order mark at the
    start of a file and decompresses by extension (a .gz manifest is one split).  The text
    source has no line number, so each line is tagged at the scan with its split (manifest,
    file, block start) and a counter that rises in file order within the split; ranking on
    (manifest, file, block start, counter) then gives true file order whatever the split size.
    A manifest given as a folder of part files is read in part-file name order.  Every line is
    returned whole; nothing is trimmed; empty lines are dropped.
    """
    order = unique_paths(paths)
    if not order:
        raise ValueError("at least one manifest path is required")
    scans = [
        spark.read.text(p).select(
            F.lit(i).alias("manifest_idx"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("uri"),
        )
        for i, p in enumerate(order)
    ]
    lines = scans[0]
    for s in scans[1:]:
        lines = lines.unionByName(s)
    numbered = with_dense_rank(lines.filter(F.length("uri") > 0), ["manifest_idx", "_file", "_block", "_seq"])
    numbered = rank_within_groups(numbered, "ordinal", "manifest_idx", "position", max_groups=len(order))
    return numbered.select("manifest_idx", "position", "ordinal", "uri")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same rules, used to test the queries built on them.
# ---------------------------------------------------------------------------------------------

#: WITH-clause defining ``lines``: one row per line_id with had_cr, had_bom and uri.
LINE_URIS_SQL = """
d AS (
  SELECT DISTINCT line_id, manifest_path, line_no, line, written_at, ingested_at FROM manifest_lines
), first_line AS (
  SELECT manifest_path, min(line_no) AS first_no FROM d GROUP BY manifest_path
), marked AS (
  SELECT d.*, ends_with(d.line, chr(13)) AS had_cr,
         (d.line_no = first_line.first_no AND starts_with(d.line, chr(65279))) AS had_bom
  FROM d JOIN first_line USING (manifest_path)
), no_cr AS (
  SELECT *, CASE WHEN had_cr THEN left(line, length(line) - 1) ELSE line END AS l1 FROM marked
), lines AS (
  SELECT * EXCLUDE (l1), CASE WHEN had_bom THEN substr(l1, 2) ELSE l1 END AS uri FROM no_cr
), kept AS (
  SELECT * FROM lines WHERE uri <> ''
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY manifest_path, line_no) - 1 AS ordinal FROM kept
)"""
