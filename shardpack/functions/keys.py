"""Shard keys and shard file names.

A packed record is stored under ``uri + '_r_' + shard`` (shard in plain decimal), and shard i
is written to the file ``n<i>-r-<i as 5 digits>``.  The key keeps the suffix, so the URI and the
shard are recovered from the text after the *last* ``_r_`` only when that text is all digits;
``x_r_r_3`` is therefore ``('x_r', 3)`` and ``a_r_1.jpg_r_2`` is ``('a_r_1.jpg', 2)``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "_r_"
#: A stored key: anything, then '_r_' and the shard in decimal digits at the very end.
KEY_PATTERN = r"(?s)^(.*)_r_([0-9]+)\z"
#: Shard file names: 'n', the shard, '-r-', the shard in at least 5 digits, e.g. n3-r-00003.
SHARD_FILE_PATTERN = re.compile(r"^n([0-9]+)-r-([0-9]{5,})$")
INT_MAX = 2147483647


def clamp_shards(num_shards: int) -> int:
    """A shard count below 1 means 1."""
    return max(1, int(num_shards))


def shard_of(ordinal: Column, num_shards: int) -> Column:
    """Round-robin shard of a 0-based ordinal."""
    return F.pmod(ordinal, F.lit(clamp_shards(num_shards))).cast("int")


def shard_key(uri: Column, shard: Column) -> Column:
    """The stored key: uri, then '_r_', then the shard without padding or sign."""
    return F.concat(uri, F.lit(KEY_SEPARATOR), shard.cast("string"))


def parse_shard_key(key: Column) -> Column:
    """``struct<uri string, shard int>`` recovered from a stored key.

    The shard is null (and the uri is the whole text) unless the text ends with '_r_' and
    digits whose value fits a 32-bit int.
    """
    digits = F.regexp_extract(key, KEY_PATTERN, 2)
    value = F.when(
        (F.length(digits) > 0) & (F.length(F.regexp_replace(digits, "^0+", "")) <= 10),
        digits.try_cast("long"),
    )
    ok = value.isNotNull() & (value <= F.lit(INT_MAX))
    return F.struct(
        F.when(ok, F.regexp_extract(key, KEY_PATTERN, 1)).otherwise(key).alias("uri"),
        F.when(ok, value.cast("int")).alias("shard"),
    )


def uri_of_key(key: Column) -> Column:
    """The URI part of a stored key (the key itself when it has no shard suffix)."""
    return parse_shard_key(key)["uri"]


def shard_file_name(shard: Column) -> Column:
    """``n<i>-r-<i as 5 digits>`` for shard i."""
    return F.format_string("n%d-r-%05d", shard, shard)


def shard_file_name_py(shard: int) -> str:
    return f"n{shard}-r-{shard:05d}"


def shard_of_file_name(name: str) -> int | None:
    """The shard of a file named n<i>-r-<i 5 digits> (same i twice), else None."""
    m = SHARD_FILE_PATTERN.match(name)
    if not m or int(m.group(1)) != int(m.group(2)) or m.group(2) != f"{int(m.group(1)):05d}":
        return None
    return int(m.group(1))
