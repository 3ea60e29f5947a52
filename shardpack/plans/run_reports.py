"""Reports over what pack runs left under their output roots.

The input is a listing of paths (``output_listing``: path, is_dir, size_bytes, modified_at and
the text of pointer files).  A *root* is a directory with no directory above it; a *run* is a
directory ``<root>/IToSeq<14 digits>``; it is *finished* when ``<run>/_SUCCESS`` exists; the
root's pointer is ``<root>/IToSeq.outputlocation``.  Run names are read as ddMMyyyyHHmmss in
UTC and compared as times, never as text.

Ancestry is found by exploding each path into its prefixes (bounded by its depth) and joining
those prefixes to directory paths, so no pairwise comparison of paths is ever made.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardpack.functions.keys import shard_file_name
from shardpack.functions.runs import POINTER_NAME, RUN_NAME_PATTERN, SUCCESS_NAME, TEMPORARY_NAME, parse_run_stamp, strip_one_line_feed
from shardpack.functions.uris import file_name_of, parent_of
from shardpack.operators.joins import lookup_join
from shardpack.sources import tables


def ancestors(path: Column) -> Column:
    """Every proper prefix of the path that ends just before a '/'."""
    parts = F.split(path, "/", -1)
    n = F.size(parts)
    return F.when(
        n > 1, F.transform(F.sequence(F.lit(1), n - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    ).otherwise(F.array().cast("array<string>"))


@dataclass
class ListingModel:
    roots: DataFrame      # root, pointer_text, target
    runs: DataFrame       # run_path, root, run_ts, finished
    files: DataFrame      # path, size_bytes, root, run_path (null outside runs)


def listing_model(listing: DataFrame) -> ListingModel:
    dirs = listing.filter(F.col("is_dir")).select("path")
    dir_anc = dirs.select("path", F.explode(ancestors(F.col("path"))).alias("_anc"))
    nested = dir_anc.join(dirs.select(F.col("path").alias("_anc")), "_anc", "left_semi").select("path").distinct()
    roots = dirs.join(nested, "path", "left_anti").select(F.col("path").alias("root"))

    pointers = listing.filter(~F.col("is_dir") & F.col("path").endswith("/" + POINTER_NAME)).select(
        parent_of(F.col("path")).alias("root"), F.col("text").alias("pointer_text")
    )
    roots = roots.join(pointers, "root", "left").withColumn("target", strip_one_line_feed(F.col("pointer_text")))

    candidates = dirs.select(
        F.col("path").alias("run_path"), parent_of(F.col("path")).alias("root"), file_name_of(F.col("path")).alias("_name")
    ).filter(F.col("_name").rlike(RUN_NAME_PATTERN))
    runs = candidates.join(roots.select("root"), "root", "inner")
    success = listing.filter(~F.col("is_dir") & F.col("path").endswith("/" + SUCCESS_NAME)).select(
        parent_of(F.col("path")).alias("run_path"), F.lit(True).alias("_ok")
    ).distinct()
    runs = runs.join(success, "run_path", "left").select(
        "run_path", "root", parse_run_stamp(F.substring(F.col("_name"), 7, 14)).alias("run_ts"),
        F.coalesce(F.col("_ok"), F.lit(False)).alias("finished"), "_name",
    )

    file_rows = listing.filter(~F.col("is_dir")).select("path", "size_bytes")
    anc = file_rows.select("path", "size_bytes", F.explode(ancestors(F.col("path"))).alias("_anc"))
    in_root = lookup_join(anc, roots.select(F.col("root").alias("_anc"), F.col("root")), ["_anc"], "inner").drop("_anc")
    in_run = lookup_join(anc, runs.select(F.col("run_path").alias("_anc"), F.col("run_path")), ["_anc"], "inner").select(
        "path", "run_path"
    )
    files = in_root.join(in_run, "path", "left")
    return ListingModel(roots, runs, files)


def _pointed(run_path: Column, target: Column) -> Column:
    return F.coalesce(target == run_path, F.lit(False))


def latest_finished(model: ListingModel) -> DataFrame:
    """root, latest_finished: the finished run with the latest parsed time."""
    fin = model.runs.filter(F.col("finished") & F.col("run_ts").isNotNull())
    return fin.groupBy("root").agg(F.max_by("run_path", F.struct("run_ts", "run_path")).alias("latest_finished"))


def resolve_run_pointers(listing: DataFrame) -> DataFrame:
    model = listing_model(listing)
    runs = model.runs.select(F.col("run_path").alias("target"), "root", F.col("finished").alias("_t_finished"))
    r = model.roots.join(runs, ["root", "target"], "left").join(latest_finished(model), "root", "left")
    state = (
        F.when(F.col("pointer_text").isNull(), F.lit("no_pointer"))
        .when(F.col("_t_finished").isNull(), F.lit("missing_target"))
        .when(~F.col("_t_finished"), F.lit("unfinished_target"))
        .otherwise(F.lit("ok"))
    )
    return r.select(
        "root", "pointer_text", "target", state.alias("state"), "latest_finished",
        F.coalesce(F.col("target") == F.col("latest_finished"), F.lit(False)).alias("points_to_latest"),
    )


def resolve_run_pointers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which run each root's pointer names, and whether it exists and finished."""
    return resolve_run_pointers(tables.output_listing(spark, tables_dir))


def _run_files(model: ListingModel) -> DataFrame:
    """Per run: file counts and bytes, split into shard files, _SUCCESS and others."""
    f = model.files.filter(F.col("run_path").isNotNull())
    name = file_name_of(F.col("path"))
    direct = parent_of(F.col("path")) == F.col("run_path")
    idx = F.regexp_extract(name, r"^n([0-9]+)-r-", 1).try_cast("int")
    is_shard = direct & idx.isNotNull() & (shard_file_name(idx) == name)
    is_success = direct & (name == SUCCESS_NAME)
    tagged = f.select("run_path", "size_bytes", is_shard.alias("_shard"), is_success.alias("_succ"),
                      F.when(is_shard, idx).alias("_idx"))
    return tagged.groupBy("run_path").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if("_shard").alias("shard_files"),
        F.coalesce(F.sum(F.when(F.col("_shard"), F.col("size_bytes"))), F.lit(0)).cast("long").alias("shard_bytes"),
        F.max("_idx").alias("max_shard"),
        F.count_if(~F.col("_shard") & ~F.col("_succ")).alias("other_files"),
    )


def audit_run_directories(listing: DataFrame) -> DataFrame:
    model = listing_model(listing)
    per = _run_files(model)
    r = model.runs.join(per, "run_path", "left").join(model.roots.select("root", "target"), "root", "left")
    shard_files = F.coalesce("shard_files", F.lit(0)).cast("long")
    return r.select(
        "run_path", "root", "run_ts", "finished", shard_files.alias("shard_files"),
        F.coalesce("shard_bytes", F.lit(0)).cast("long").alias("shard_bytes"),
        F.col("max_shard").cast("int").alias("max_shard"),
        F.when(F.col("max_shard").isNull(), F.lit(0)).otherwise(F.col("max_shard") + 1 - shard_files).cast("long").alias("holes"),
        F.coalesce("other_files", F.lit(0)).cast("long").alias("other_files"),
        _pointed(F.col("run_path"), F.col("target")).alias("pointed"),
    )


def audit_run_directories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout check of every run directory."""
    return audit_run_directories(tables.output_listing(spark, tables_dir))


def find_unfinished_runs(listing: DataFrame) -> DataFrame:
    model = listing_model(listing)
    per = _run_files(model)
    temp = listing.select(parent_of(F.col("path")).alias("run_path"), file_name_of(F.col("path")).alias("_n")).filter(
        F.col("_n") == TEMPORARY_NAME).select("run_path", F.lit(True).alias("_tmp")).distinct()
    r = (model.runs.filter(~F.col("finished")).join(per, "run_path", "left").join(temp, "run_path", "left")
         .join(model.roots.select("root", "target"), "root", "left"))
    return r.select(
        "run_path", "root", F.coalesce("_tmp", F.lit(False)).alias("has_temporary"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        _pointed(F.col("run_path"), F.col("target")).alias("pointed"),
    )


def find_unfinished_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that started but never finished."""
    return find_unfinished_runs(tables.output_listing(spark, tables_dir))


def retention_cleanup_plan(listing: DataFrame, keep: int = 2) -> DataFrame:
    """keep/delete with a reason for every run; the pointed run and the newest finished stay."""
    model = listing_model(listing)
    per = _run_files(model)
    r = model.runs.join(per, "run_path", "left").join(model.roots.select("root", "target"), "root", "left")
    newest = Window.partitionBy("root", "finished").orderBy(F.desc_nulls_last("run_ts"), F.desc("run_path"))
    r = r.withColumn("_recent", F.col("finished") & (F.row_number().over(newest) <= keep))
    pointed = _pointed(F.col("run_path"), F.col("target"))
    action = F.when(pointed | F.col("_recent"), F.lit("keep")).otherwise(F.lit("delete"))
    reason = (
        F.when(pointed, F.lit("pointed")).when(F.col("_recent"), F.lit("recent"))
        .when(F.col("finished"), F.lit("old")).otherwise(F.lit("unfinished"))
    )
    return r.select(
        "run_path", "root", action.alias("action"), reason.alias("reason"),
        F.when(action == "delete", F.coalesce("bytes", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("bytes_freed"),
    )


def retention_cleanup_plan_job(spark: SparkSession, tables_dir: str, keep: int = 2) -> DataFrame:
    """Which run directories to delete under each root."""
    return retention_cleanup_plan(tables.output_listing(spark, tables_dir), keep)


def pointer_repair_plan(listing: DataFrame) -> DataFrame:
    model = listing_model(listing)
    r = model.roots.join(latest_finished(model), "root", "left")
    differs = ~F.col("target").eqNullSafe(F.col("latest_finished"))
    return r.filter(differs).select(
        "root", F.col("pointer_text").alias("current"), F.col("latest_finished").alias("proposed")
    )


def pointer_repair_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pointer each root should hold: its newest finished run."""
    return pointer_repair_plan(tables.output_listing(spark, tables_dir))


def apply_pointer_repairs(spark: SparkSession, plan: DataFrame) -> list[str]:
    """Write each proposed pointer (temporary file, then rename); return the roots updated.

    Roots whose proposal is null are reported by the plan and left for an operator: this
    never removes a pointer.
    """
    from shardpack.plans.pack import publish_pointer

    done = []
    for row in plan.filter(F.col("proposed").isNotNull()).toLocalIterator():
        publish_pointer(spark, row["root"], row["proposed"])
        done.append(row["root"])
    return done


def storage_by_root(listing: DataFrame) -> DataFrame:
    model = listing_model(listing)
    f = model.files.join(model.runs.select("run_path", "finished"), "run_path", "left")
    per = f.groupBy("root").agg(
        F.coalesce(F.sum(F.when(F.col("finished"), F.col("size_bytes"))), F.lit(0)).cast("long").alias("finished_bytes"),
        F.coalesce(F.sum(F.when(~F.col("finished"), F.col("size_bytes"))), F.lit(0)).cast("long").alias("unfinished_bytes"),
        F.coalesce(F.sum(F.when(F.col("run_path").isNull(), F.col("size_bytes"))), F.lit(0)).cast("long").alias("other_bytes"),
    )
    counts = model.runs.groupBy("root").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("finished").alias("finished_runs")
    )
    r = model.roots.select("root").join(counts, "root", "left").join(per, "root", "left")
    return r.select(
        "root", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        F.coalesce("finished_runs", F.lit(0)).cast("long").alias("finished_runs"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["finished_bytes", "unfinished_bytes", "other_bytes"]],
    )


def storage_by_root_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes under each root, split into finished runs, unfinished runs and the rest."""
    return storage_by_root(tables.output_listing(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------------------------

#: WITH-clause defining roots (with pointer text and target), runs (with time and state) and
#: files (every file row with its root and run, if any).
LISTING_MODEL_SQL = r"""
dirs AS (SELECT path FROM output_listing WHERE is_dir),
roots0 AS (
  SELECT d.path AS root FROM dirs d
  WHERE NOT EXISTS (SELECT 1 FROM dirs o WHERE o.path <> d.path AND starts_with(d.path, o.path || '/'))
),
roots AS (
  SELECT r.root, p.text AS pointer_text, regexp_replace(p.text, '\r?\n$', '') AS target
  FROM roots0 r LEFT JOIN output_listing p ON p.path = r.root || '/IToSeq.outputlocation' AND NOT p.is_dir
),
runs AS (
  SELECT d.path AS run_path, r.root,
         CASE WHEN regexp_matches(substr(d.path, length(r.root) + 8, 14), '^[0-9]{14}$')
              THEN try_strptime(substr(d.path, length(r.root) + 8, 14), '%d%m%Y%H%M%S') END AS run_ts,
         EXISTS (SELECT 1 FROM output_listing s WHERE s.path = d.path || '/_SUCCESS' AND NOT s.is_dir) AS finished
  FROM dirs d JOIN roots0 r ON starts_with(d.path, r.root || '/')
  WHERE regexp_matches(substr(d.path, length(r.root) + 2), '^IToSeq[0-9]{14}$')
),
files AS (
  SELECT f.path, f.size_bytes, r.root, u.run_path, u.finished
  FROM output_listing f JOIN roots0 r ON starts_with(f.path, r.root || '/')
  LEFT JOIN runs u ON starts_with(f.path, u.run_path || '/')
  WHERE NOT f.is_dir
),
latest AS (
  SELECT root, arg_max(run_path, (run_ts, run_path)) AS latest_finished
  FROM runs WHERE finished AND run_ts IS NOT NULL GROUP BY root
)"""

RESOLVE_RUN_POINTERS_SQL = f"""
WITH {LISTING_MODEL_SQL}
SELECT r.root, r.pointer_text, r.target,
       CASE WHEN r.pointer_text IS NULL THEN 'no_pointer'
            WHEN u.run_path IS NULL THEN 'missing_target'
            WHEN NOT u.finished THEN 'unfinished_target' ELSE 'ok' END AS state,
       l.latest_finished, coalesce(r.target = l.latest_finished, false) AS points_to_latest
FROM roots r LEFT JOIN runs u ON u.run_path = r.target AND u.root = r.root LEFT JOIN latest l ON l.root = r.root
"""

AUDIT_RUN_DIRECTORIES_SQL = f"""
WITH {LISTING_MODEL_SQL}, named AS (
  SELECT f.*, regexp_extract(f.path, '[^/]*$') AS name,
         regexp_extract(f.path, '^(.*)/', 1) = f.run_path AS direct
  FROM files f WHERE f.run_path IS NOT NULL
), tagged AS (
  SELECT *, TRY_CAST(regexp_extract(name, '^n([0-9]+)-r-', 1) AS INTEGER) AS i FROM named
), shard AS (
  SELECT *, direct AND i IS NOT NULL AND name = printf('n%d-r-%05d', i, i) AS is_shard,
         direct AND name = '_SUCCESS' AS is_success
  FROM tagged
), per AS (
  SELECT run_path, count(*) FILTER (WHERE is_shard) AS shard_files,
         coalesce(sum(size_bytes) FILTER (WHERE is_shard), 0) AS shard_bytes,
         max(i) FILTER (WHERE is_shard) AS max_shard,
         count(*) FILTER (WHERE NOT is_shard AND NOT is_success) AS other_files
  FROM shard GROUP BY run_path
)
SELECT u.run_path, u.root, u.run_ts, u.finished, coalesce(p.shard_files, 0) AS shard_files,
       coalesce(p.shard_bytes, 0) AS shard_bytes, p.max_shard,
       CASE WHEN p.max_shard IS NULL THEN 0 ELSE p.max_shard + 1 - p.shard_files END AS holes,
       coalesce(p.other_files, 0) AS other_files, coalesce(r.target = u.run_path, false) AS pointed
FROM runs u LEFT JOIN per p USING (run_path) LEFT JOIN roots r USING (root)
"""

FIND_UNFINISHED_RUNS_SQL = f"""
WITH {LISTING_MODEL_SQL}
SELECT u.run_path, u.root,
       EXISTS (SELECT 1 FROM output_listing t WHERE t.path = u.run_path || '/_temporary') AS has_temporary,
       (SELECT count(*) FROM files f WHERE f.run_path = u.run_path) AS files,
       (SELECT coalesce(sum(size_bytes), 0) FROM files f WHERE f.run_path = u.run_path) AS bytes,
       coalesce(r.target = u.run_path, false) AS pointed
FROM runs u LEFT JOIN roots r USING (root) WHERE NOT u.finished
"""

RETENTION_CLEANUP_PLAN_SQL = f"""
WITH {LISTING_MODEL_SQL}, ranked AS (
  SELECT u.*, coalesce(r.target = u.run_path, false) AS pointed,
         u.finished AND row_number() OVER (PARTITION BY u.root, u.finished
                                           ORDER BY u.run_ts DESC NULLS LAST, u.run_path DESC) <= 2 AS recent,
         (SELECT coalesce(sum(size_bytes), 0) FROM files f WHERE f.run_path = u.run_path) AS bytes
  FROM runs u LEFT JOIN roots r USING (root)
)
SELECT run_path, root, CASE WHEN pointed OR recent THEN 'keep' ELSE 'delete' END AS action,
       CASE WHEN pointed THEN 'pointed' WHEN recent THEN 'recent' WHEN finished THEN 'old' ELSE 'unfinished' END
         AS reason,
       CASE WHEN pointed OR recent THEN 0 ELSE bytes END AS bytes_freed
FROM ranked
"""

POINTER_REPAIR_PLAN_SQL = f"""
WITH {LISTING_MODEL_SQL}
SELECT r.root, r.pointer_text AS current, l.latest_finished AS proposed
FROM roots r LEFT JOIN latest l USING (root)
WHERE r.target IS DISTINCT FROM l.latest_finished
"""

STORAGE_BY_ROOT_SQL = f"""
WITH {LISTING_MODEL_SQL}
SELECT r.root,
       (SELECT count(*) FROM runs u WHERE u.root = r.root) AS runs,
       (SELECT count(*) FROM runs u WHERE u.root = r.root AND u.finished) AS finished_runs,
       (SELECT coalesce(sum(size_bytes), 0) FROM files f WHERE f.root = r.root AND f.finished) AS finished_bytes,
       (SELECT coalesce(sum(size_bytes), 0) FROM files f WHERE f.root = r.root AND NOT f.finished) AS unfinished_bytes,
       (SELECT coalesce(sum(size_bytes), 0) FROM files f WHERE f.root = r.root AND f.run_path IS NULL) AS other_bytes
FROM roots r
"""
