"""Deterministic keys: seeded hash order for splits and the shared week numbering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monday 2023-07-03 00:00 UTC, the start of week 1, in microseconds since the epoch.
WEEK_ONE_START_MICROS = 1688342400 * 1_000_000
WEEK_MICROS = 7 * 86400 * 1_000_000


def split_hash(key: Column | str, seed: int = 7) -> Column:
    """First 8 hex digits of md5('<seed>|<key>') as an unsigned 32-bit integer.

    A pure function of the key, so a split made with it does not depend on row
    order, partitioning or retries, and can be reproduced in any SQL engine.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}|"), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def sale_week(ts: Column | str) -> Column:
    """Week number of a timestamp: whole weeks since 2023-07-03 00:00 UTC, plus 1."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t) - F.lit(WEEK_ONE_START_MICROS)
    return (F.floor(micros / F.lit(float(WEEK_MICROS))) + 1).cast("long")


def quarter(ts: Column | str) -> Column:
    """Number of the 13-week quarter of a timestamp, the first one starting 2023-07-03 00:00 UTC."""
    return F.ceil(sale_week(ts) / F.lit(13)).cast("int")
