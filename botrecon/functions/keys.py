"""Join-key normalisation.

Invoice numbers arrive typed by people and spreadsheets: with surrounding
spaces, a trailing ``.0`` left by a numeric cell, leading zeros, or junk such
as ``N/A``.  All joins use one canonical key so that every spelling of an
invoice meets every other, and junk never matches anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_key(c: Column | str) -> Column:
    """Remove all leading and trailing white space (plain ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strip_leading_zeros(digits: Column | str) -> Column:
    """``'000123'`` -> ``'123'``; an all-zero string becomes ``'0'``."""
    return F.regexp_replace(_col(digits), "^0+(?!$)", "")


def invoice_key(raw: Column | str) -> Column:
    """Canonical invoice key of a raw invoice text.

    White space is stripped, then one trailing ``.0``; what remains must be
    one or more ASCII digits, else the key is NULL.  Leading zeros are
    dropped, so ``' 040123456'`` and ``'40123456.0'`` both give ``'40123456'``.
    """
    s = strip_key(raw)
    t = F.when(s.endswith(".0"), F.substring(s, F.lit(1), F.length(s) - 2)).otherwise(s)
    return F.when(t.rlike(r"\A[0-9]+\z"), strip_leading_zeros(t))
