"""Device keys.

The statistics group by the message key.  A null key is repaired to the
literal ``default-key`` -- and so merges with a device that really uses that
name -- while every other key is kept exactly as sent: case, white space,
separators and invisible characters all distinguish devices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_KEY = "default-key"


def device_key(key: str | Column = "key", default: str = DEFAULT_KEY) -> Column:
    """The key the aggregation groups by: ``key``, or ``default`` when null."""
    k = F.col(key) if isinstance(key, str) else key
    return F.coalesce(k, F.lit(default))


# Zero-width space, zero-width non-joiner, zero-width joiner and the byte
# order mark: invisible characters that devices leave in keys.
_INVISIBLE = "[​‌‍﻿]"
# Unicode white space at either end.
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def normalized_key(key: str | Column = "key") -> Column:
    """A loose form of a key for spotting spelling variants of one device.

    Removes invisible characters, trims Unicode white space, lower-cases
    letters and turns ``_`` into ``-``.  Used only for reporting; jobs never
    group by it.
    """
    k = F.col(key) if isinstance(key, str) else key
    k = F.regexp_replace(k, _INVISIBLE, "")
    k = F.regexp_replace(k, _EDGE_SPACE, "")
    return F.translate(F.lower(k), "_", "-")
