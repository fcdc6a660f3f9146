"""Column expressions: key normalisation, date parsing and path fields.

Every function here takes and returns a ``Column`` built only from Spark SQL
built-ins, so the expressions stay inside whole-stage code generation.
"""

from botrecon.functions.dates import (
    file_date_from_name,
    folder_date_from_path,
    parse_post_date,
    parse_run_time,
    period_bounds,
    period_of,
    in_period_or_null,
)
from botrecon.functions.keys import invoice_key, strip_key, strip_leading_zeros
from botrecon.functions.paths import (
    artifact_type,
    file_name_of,
    invoice_from_path,
    slash_path,
)

__all__ = [
    "artifact_type",
    "file_date_from_name",
    "file_name_of",
    "folder_date_from_path",
    "in_period_or_null",
    "invoice_from_path",
    "invoice_key",
    "parse_post_date",
    "parse_run_time",
    "period_bounds",
    "period_of",
    "slash_path",
    "strip_key",
    "strip_leading_zeros",
]
