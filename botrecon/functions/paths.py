"""Fields derived from artifact paths.

The bots leave documents under ``<root><yyyy>/<MM yyyy>/<MM_dd_yy>/<run>/<file>``;
the invoice, the work date and the kind of document are all read from the
path text, never from file contents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from botrecon.functions.keys import strip_leading_zeros

# Invoices in paths are whole runs of digits, 8 long starting 4-9 or 9 long starting 0 or 1.

ACK = "ACK"
FORM_LETTER = "Form Letter"
PROOF = "Proof"
DOCUMENT_TYPES = (ACK, FORM_LETTER, PROOF)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slash_path(path: Column | str) -> Column:
    """The path with every backslash read as a forward slash."""
    return F.replace(_col(path), F.lit("\\"), F.lit("/"))


def file_name_of(path: Column | str) -> Column:
    """Text after the last ``/`` or ``\\``."""
    return F.substring_index(F.substring_index(_col(path), "/", -1), "\\", -1)


def month_prefix(norm_path: Column) -> Column:
    """Everything before the last three segments of a ``/``-separated path, ending with ``/``.

    Empty when the path has fewer than three segments after a ``/`` or one of
    the last three segments is empty.
    """
    last3 = F.substring_index(norm_path, "/", -3)
    prefix = F.left(norm_path, F.length(norm_path) - F.length(last3))
    return F.when(last3.rlike("^[^/]+/[^/]+/[^/]+$"), prefix).otherwise(F.lit(""))


def invoice_from_path(path: Column | str) -> Column:
    """Leftmost invoice-shaped digit run in the full path, leading zeros removed.

    The whole path is searched, so a run folder named by an invoice wins over
    the file name; NULL when the path holds no such run.
    """
    runs = F.regexp_extract_all(_col(path), F.lit("[0-9]+"), 0)
    shaped = F.filter(
        runs,
        lambda r: ((F.length(r) == 8) & (F.substring(r, 1, 1) >= F.lit("4")))
        | ((F.length(r) == 9) & (F.substring(r, 1, 1) <= F.lit("1"))),
    )
    return strip_leading_zeros(F.try_element_at(shaped, F.lit(1)))


def artifact_type(path: Column | str) -> Column:
    """Document type from the upper-cased path: form letter, else ACK, else proof.

    ``ACK`` is a plain substring test, so ``Packet`` also counts as ACK; the
    audit has always counted documents that way.
    """
    up = F.upper(_col(path))
    return F.when(up.contains("FORMLETTER"), F.lit(FORM_LETTER)).when(up.contains("ACK"), F.lit(ACK)).otherwise(F.lit(PROOF))
