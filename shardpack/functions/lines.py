"""Turning raw manifest lines into URIs.

A manifest line is taken as written: only one trailing carriage return (from CRLF files) and,
on the first line of a manifest, one leading byte order mark are removed.  Nothing is trimmed
or decoded, so blanks, tabs, case and percent signs are part of the URI.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The byte order mark some editors put before the first line of a UTF-8 text file.
BOM = "\ufeff"
CR = "\r"


def ends_with_cr(line: Column) -> Column:
    return line.endswith(CR)


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith(CR), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def drop_leading_bom(text: Column, strip: Column) -> Column:
    """The text without one leading byte order mark, where ``strip`` holds."""
    return F.when(strip & text.startswith(BOM), text.substr(F.lit(2), F.length(text))).otherwise(text)


def line_to_uri(line: Column, is_first_line: Column) -> Column:
    """URI named by a manifest line: one trailing CR and a first-line BOM removed."""
    return drop_leading_bom(drop_trailing_cr(line), is_first_line)


def edge_space(uri: Column) -> Column:
    """True when a non-empty URI starts or ends with a blank or a tab."""
    return (F.length(uri) > 0) & uri.rlike(r"^[ \t]|[ \t]$")
