"""Many-to-one lookups that stay balanced when one key holds a large share of the rows.

Joining manifest lines to the file store by URI is a many-to-one join: the store has one row
per URI, but one URI may be listed millions of times.  A plain sort-merge join sends all of
those listings to one task.  ``lookup_join`` first counts the keys of the many side (a partial
aggregation, so the hot key is combined before the shuffle), keeps the keys above a row budget
(there cannot be more of them than rows / budget, so the table of hot keys stays small), and splits each of those into
``ceil(count / hot_rows)`` salted sub-keys.  The one side's row for a hot key is copied once per
sub-key; every other key joins exactly as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key a single join task should handle before the key is split.
DEFAULT_HOT_ROWS = 1_000_000


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Keys with more than ``hot_rows`` rows and the number of salts each needs."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_hot_n"))
        .filter(F.col("_hot_n") > hot_rows)
        .select(*keys, F.ceil(F.col("_hot_n") / F.lit(hot_rows)).cast("int").alias("_hot_salts"))
    )


def lookup_join(many: DataFrame, one: DataFrame, keys: list[str], how: str = "left",
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Join ``many`` to ``one`` (unique on ``keys``) with hot keys salted.

    ``how`` is any join type whose result is driven by ``many``: inner, left, left_semi or
    left_anti.  Null keys never match, as in an ordinary equi-join.
    """
    hot = F.broadcast(hot_keys(many, keys, hot_rows))
    many_s = many.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_hot_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.monotonically_increasing_id(), F.col("_hot_salts")).cast("int")
        ),
    ).drop("_hot_salts")
    one_s = one.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot_salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_hot_salts") - 1)
            )
        ),
    ).drop("_hot_salts")
    return many_s.join(one_s, [*keys, "_salt"], how).drop("_salt")
