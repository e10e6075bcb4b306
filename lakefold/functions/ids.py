"""Identifier formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def versioned_id(stable_id: Column | str, version: Column | str) -> Column:
    """`stable_id.version`, or the bare stable id when the version is null.

    Version 0 gives `.0`; a null stable id gives null whatever the version. The version is printed as a plain
    integer, so it must be an integer column.
    """
    sid = F.col(stable_id) if isinstance(stable_id, str) else stable_id
    ver = F.col(version) if isinstance(version, str) else version
    return F.when(ver.isNull(), sid).otherwise(F.concat(sid, F.lit("."), ver.cast("string")))
