"""Run time helpers: hour partition values, hour folder, raw file name and run id.

A run is identified by its time. Every value here is computed in UTC: the session
time zone is pinned to UTC by :func:`pin_utc` before any of these are evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

RUN_ID_FORMAT = "yyyyMMddHHmmssSSS"


def pin_utc(spark: SparkSession) -> None:
    """Evaluate times in UTC, the zone in which runs and hour folders are defined."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, day and hour of a time, as int columns."""
    t = _col(ts)
    return {
        "year": F.year(t).cast("int"),
        "month": F.month(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "hour": F.hour(t).cast("int"),
    }


def hour_columns(ts: Column | str) -> dict[str, Column]:
    """The four hour-partition columns of a run time."""
    p = time_parts(ts)
    return {
        "tech_year": p["year"],
        "tech_month": p["month"],
        "tech_day": p["day"],
        "tech_hour": p["hour"],
    }


def partition_path(ts: Column | str) -> Column:
    """'tech_year=Y/tech_month=M/tech_day=D/tech_hour=H', numbers not zero-padded."""
    p = time_parts(ts)
    return F.format_string(
        "tech_year=%d/tech_month=%d/tech_day=%d/tech_hour=%d",
        p["year"],
        p["month"],
        p["day"],
        p["hour"],
    )


def run_id(ts: Column | str) -> Column:
    """Run time as yyyyMMddHHmmssSSS, microseconds cut off."""
    return F.date_format(_col(ts), RUN_ID_FORMAT)


def run_file_name(ts: Column | str, data_type: str = "flights") -> Column:
    """Raw file name of a run: '<type>_<run id>.json'."""
    return F.concat(F.lit(f"{data_type}_"), run_id(ts), F.lit(".json"))


def parse_run_id(rid: Column | str) -> Column:
    """Time read back from a 17-digit run id (UTC, to the millisecond).

    The compact pattern cannot be parsed directly, so a dot is put before the
    milliseconds first.
    """
    r = _col(rid)
    return F.when(
        r.rlike(r"^[0-9]{17}$"),
        F.to_timestamp(F.concat(F.substring(r, 1, 14), F.lit("."), F.substring(r, 15, 3)),
                       "yyyyMMddHHmmss.SSS"),
    )


def run_id_from_path(path: Column | str) -> Column:
    """The 17 digits of a raw file name such as '.../flights_20240209110519852.json'."""
    rid = F.regexp_extract(_col(path), r"_([0-9]{17})\.json$", 1)
    return F.when(rid != "", rid)


def truncate_to_millis(ts: Column | str) -> Column:
    """A time cut (not rounded) to the millisecond."""
    t = _col(ts)
    return F.timestamp_millis(F.unix_millis(t))
