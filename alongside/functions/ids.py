"""Stable identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alongside.functions import ColumnOrName
from alongside.functions.times import format_utc


def encounter_id(
    seg_1: ColumnOrName, seg_2: ColumnOrName, start_time: ColumnOrName, prefix: str = ""
) -> Column:
    """Return the MD5 hex digest of 'encounter|SEG1|SEG2|yyyy-MM-dd HH:mm:ss', with `prefix` prepended.

    The key is encoded as Latin-1, with unsupported characters replaced by '?'. It uses segment IDs rather than
    vessel IDs, so it stays stable when a segment is reassigned.
    """
    key = F.concat(
        F.lit(f"{prefix}encounter|"),
        seg_1,
        F.lit("|"),
        seg_2,
        F.lit("|"),
        format_utc(start_time),
    )
    return F.md5(F.encode(F.regexp_replace(key, r"[^\x00-\xFF]", "?"), "ISO-8859-1"))
