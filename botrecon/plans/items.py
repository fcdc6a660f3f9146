"""Work items: the invoices handed to the bots in one period.

Records queues each have their own work folder, so the folder names the
process.  Bundling queues share a folder and are told apart by the payer's
coding tool, and only lines denied as unbundled are worked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botrecon.functions.dates import file_date_from_name
from botrecon.functions.keys import invoice_key
from botrecon.operators.denied import denied_code_lists
from botrecon.operators.filters import filter_denied
from botrecon.operators.lookups import join_payer_tools
from botrecon.operators.periods import restrict_periods
from botrecon.plans.profiles import Profile, literal_lookup

WORK_FILE_COLUMNS = [
    "work_folder", "source_file", "row_no", "invoice", "payer", "cpt", "cpt_list", "reject_list", "file_date", "process",
]


def with_file_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("file_date", file_date_from_name("source_file"))


def profile_lines(lines: DataFrame, profile: Profile, name_filter: bool = True) -> DataFrame:
    """Rows of the profile's folders with their file date and process, those of work files only if asked."""
    rows = lines.where(F.col("work_folder").isin(profile.work_folders))
    if name_filter:
        rows = rows.where(F.col("source_file").contains("Inbound_") & F.col("source_file").endswith(".xls"))
    return with_file_date(rows).withColumn("process", literal_lookup(profile.folder_process(), F.col("work_folder")))


def scan_work_files(lines: DataFrame, profile: Profile, period: str | list[str], name_filter: bool = True) -> DataFrame:
    """The profile's work-file rows of a period, tagged with file date and process.

    Rows come from the profile's folders only (a literal ``IN`` filter that
    reaches the scan).  Files dated in the period and undated files are kept.
    ``process`` is the folder's process when exactly one process uses the
    folder, else NULL.
    """
    return restrict_periods(profile_lines(lines, profile, name_filter), "file_date", period)


def request_lines(lines: DataFrame, profile: Profile, period: str | list[str]) -> DataFrame:
    """The request ``(invoice, file_date, payer, process)`` that each of the period's work-file rows names."""
    rows = scan_work_files(lines, profile, period)
    return rows.select(invoice_key("invoice").alias("invoice"), "file_date", "payer", "process")


def distinct_requests(requests: DataFrame, profile: Profile) -> DataFrame:
    """Each request once, with the queue's bot."""
    return requests.distinct().withColumn("bot_name", literal_lookup(profile.process_bot(), F.col("process")))


def records_items(lines: DataFrame, profile: Profile, period: str | list[str]) -> DataFrame:
    """Distinct record requests ``(invoice, file_date, payer, process)`` with the queue's bot.

    Lines repeated within or across files collapse; an invoice under two
    payers or in two queues stays as separate rows.
    """
    return distinct_requests(request_lines(lines, profile, period), profile)


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Work lines with the invoice key and file date."""
    return with_file_date(lines).withColumn("invoice", invoice_key("invoice"))


def bundling_items(lines: DataFrame, payer_tools: DataFrame, profile: Profile, period: str) -> DataFrame:
    """Invoices with unbundling denials, their denied code list, and tool and bot by payer.

    The denied list is built per (invoice, file_date) over the profile's
    denied lines of the period, payer not in the group; an invoice under two
    payers therefore gives two rows with the same list.
    """
    return bundling_items_from_denied(denied_profile_lines(lines, profile, period), payer_tools)


def denied_profile_lines(lines: DataFrame, profile: Profile, period: str) -> DataFrame:
    """The profile's work lines of the period denied as unbundled, with invoice key and file date."""
    rows = scan_work_files(lines, profile, period, name_filter=False)
    return filter_denied(rows).withColumn("invoice", invoice_key("invoice"))


def bundling_items_from_denied(denied: DataFrame, payer_tools: DataFrame) -> DataFrame:
    """Bundling items from already selected denied lines (see :func:`bundling_items`)."""
    lists = denied_code_lists(denied)
    items = denied.select("invoice", "file_date", "payer", "cpt_list").distinct()
    l = lists.select(F.col("invoice").alias("_g_inv"), F.col("file_date").alias("_g_date"), "denied_list")
    cond = items["invoice"].eqNullSafe(l["_g_inv"]) & items["file_date"].eqNullSafe(l["_g_date"])
    items = items.join(l, cond, "left").drop("_g_inv", "_g_date")
    return join_payer_tools(items, payer_tools).select(
        "invoice", "file_date", "payer", "cpt_list", "denied_list", "process", "bot_name"
    )
