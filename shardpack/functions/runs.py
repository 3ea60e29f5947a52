"""Run directories, pointer files and command-line values.

A pack writes into ``<root>/IToSeq<ddMMyyyyHHmmss>`` (UTC) and then records that path in
``<root>/IToSeq.outputlocation``.  Run names are day first, so they never sort by time as
text; they are always compared as parsed times.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_PREFIX = "IToSeq"
POINTER_NAME = "IToSeq.outputlocation"
SUCCESS_NAME = "_SUCCESS"
TEMPORARY_NAME = "_temporary"
#: Run name suffix: day, month, year, hour, minute, second.
RUN_STAMP_FORMAT = "%d%m%Y%H%M%S"
#: A run directory name: the prefix and exactly 14 digits.
RUN_NAME_PATTERN = r"^IToSeq[0-9]{14}\z"
INT32_MIN = -2147483648
INT32_MAX = 2147483647
_MICROS_PER_DAY = 86_400_000_000


def to_utc(ts: datetime | str | None) -> datetime:
    """A timezone-aware UTC datetime; naive values are taken as UTC, None means now."""
    if ts is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def run_stamp(ts: datetime | str | None = None) -> str:
    """ddMMyyyyHHmmss of a time in UTC."""
    return to_utc(ts).strftime(RUN_STAMP_FORMAT)


def run_time(run_path: str) -> datetime:
    """The time in the name of a run directory."""
    return datetime.strptime(run_path.rsplit(RUN_PREFIX, 1)[-1], RUN_STAMP_FORMAT)


def with_trailing_slash(root: str) -> str:
    return root if root.endswith("/") else root + "/"


def run_path_for(root: str, ts: datetime | str | None) -> str:
    """``<root>/IToSeq<stamp>``; a missing slash after the root is added."""
    return with_trailing_slash(root) + RUN_PREFIX + run_stamp(ts)


def _pad(col: Column, width: int) -> Column:
    return F.lpad(col.cast("string"), width, "0")


def run_stamp_col(ts: Column) -> Column:
    """ddMMyyyyHHmmss of a timestamp column in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    day = F.date_from_unix_date(days.cast("int"))
    secs = F.floor((micros - days * F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000))
    return F.concat(
        _pad(F.dayofmonth(day), 2), _pad(F.month(day), 2), _pad(F.year(day), 4),
        _pad(F.floor(secs / 3600), 2), _pad(F.floor((secs % 3600) / 60), 2), _pad(secs % 60, 2),
    )


def parse_run_stamp(digits: Column) -> Column:
    """The UTC time named by 14 digits ddMMyyyyHHmmss, or null when they name no valid time."""
    iso = F.concat(
        F.substring(digits, 5, 4), F.lit("-"), F.substring(digits, 3, 2), F.lit("-"),
        F.substring(digits, 1, 2), F.lit(" "), F.substring(digits, 9, 2), F.lit(":"),
        F.substring(digits, 11, 2), F.lit(":"), F.substring(digits, 13, 2), F.lit(" +0000"),
    )
    return F.when(digits.rlike(r"^[0-9]{14}\z"), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss Z")))


def parse_int32(text: Column) -> Column:
    """An optional sign and ASCII digits within the 32-bit signed range, else null."""
    body = F.regexp_replace(F.regexp_replace(text, r"^[+-]", ""), "^0+", "")
    value = F.when(
        text.rlike(r"^[+-]?[0-9]+\z") & (F.length(body) <= 10),
        F.when(text.startswith("-"), -F.coalesce(body.try_cast("long"), F.lit(0)))
        .otherwise(F.coalesce(body.try_cast("long"), F.lit(0))),
    )
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def add_trailing_slash(root: Column) -> Column:
    return F.when(root.endswith("/"), root).otherwise(F.concat(root, F.lit("/")))


def strip_one_line_feed(text: Column) -> Column:
    """Pointer text without one trailing LF or CR LF."""
    return (
        F.when(text.endswith("\r\n"), text.substr(F.lit(1), F.length(text) - 2))
        .when(text.endswith("\n"), text.substr(F.lit(1), F.length(text) - 1))
        .otherwise(text)
    )
