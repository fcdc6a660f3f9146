"""Date and time parsing for work-file names, run reports and postings.

All parsers are total: text that does not fit a known form, or names an
impossible date, yields NULL instead of failing the job (ANSI mode raises on
plain casts, so only the ``try_`` family is used for untrusted text).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Work files are named <Prefix>_Inbound_<MMddyyyy>_<batch>.xls: the date is the
# first run of eight digits that is followed by a non-digit.
FILE_NAME_DATE = r"([0-9]{8})[^0-9]"
# Artifact date folders look like /12_01_22/ (month_day_two-digit-year).
FOLDER_DATE = r"/([0-9]{2}_[0-9]{2}_[0-9]{2})/"
# Run report time formats: US 12-hour clock, and ISO 24-hour clock.
RUN_TIME_US = "M/d/yyyy h:mm:ss a"
RUN_TIME_ISO = "yyyy-MM-dd HH:mm:ss"
# The parser alone would also take three-digit days and signed years.
RUN_TIME_US_SHAPE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]\z"
RUN_TIME_ISO_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date_from_name(name: Column | str) -> Column:
    """Work date read from a work-file name as ``MMddyyyy``; NULL when absent or impossible."""
    digits = F.regexp_extract(_col(name), FILE_NAME_DATE, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "MMddyyyy")


def folder_date_from_path(path: Column | str) -> Column:
    """Date of the first ``/MM_dd_yy/`` folder in a path, either separator accepted."""
    seg = F.regexp_extract(F.replace(_col(path), F.lit("\\"), F.lit("/")), FOLDER_DATE, 1)
    return F.try_to_date(F.nullif(seg, F.lit("")), "MM_dd_yy")


def _ntz(text: Column, fmt: str) -> Column:
    # try_to_timestamp tolerates bad text but yields a zoned timestamp; the
    # zone-free parse runs only on text already known to be valid.
    return F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_run_time(text: Column | str) -> Column:
    """Run-report time: ``M/d/yyyy h:mm:ss AM|PM`` or ``yyyy-MM-dd HH:mm:ss``, as TIMESTAMP_NTZ."""
    t = _col(text)
    us = t.rlike(RUN_TIME_US_SHAPE)
    iso = t.rlike(RUN_TIME_ISO_SHAPE)
    return F.when(us, _ntz(t, RUN_TIME_US)).when(iso, _ntz(t, RUN_TIME_ISO))


def parse_post_date(text: Column | str) -> Column:
    """Posting date from ``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``yyyy-MM-dd HH:mm:ss[.ffffff]`` (time dropped)."""
    t = _col(text)
    iso_day = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    us_day = t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    iso_time = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z")
    return (
        F.when(iso_day, F.try_to_date(t, "yyyy-MM-dd"))
        .when(us_day, F.try_to_date(t, "MM/dd/yyyy"))
        .when(iso_time, F.to_date(F.try_to_timestamp(F.substring(t, 1, 19), F.lit(RUN_TIME_ISO))))
    )


def period_bounds(period: str) -> tuple[_dt.date, _dt.date]:
    """First day of ``yyyy-MM`` and first day of the following month."""
    year, month = (int(x) for x in period.split("-"))
    start = _dt.date(year, month, 1)
    end = _dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def period_of(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date; NULL for NULL."""
    return F.date_format(_col(d), "yyyy-MM")


def in_period_or_null(d: Column | str, period: str) -> Column:
    """True when the date lies in the period or is NULL (undated rows stay visible)."""
    start, end = period_bounds(period)
    c = _col(d)
    return c.isNull() | ((c >= F.lit(start)) & (c < F.lit(end)))
