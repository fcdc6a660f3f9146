"""Golden cases of the column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from botrecon.functions import (
    artifact_type,
    file_date_from_name,
    file_name_of,
    folder_date_from_path,
    invoice_from_path,
    invoice_key,
    parse_post_date,
    parse_run_time,
    strip_key,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_invoice_key(spark):
    raw = [" 040123456 ", "40123456.0", "40123456", "000", "N/A", None, "\t00123 ", "12.0.0", ".0", "#VALUE!", "4012 3456"]
    assert one_column(spark, raw, invoice_key) == [
        "40123456", "40123456", "40123456", "0", None, None, "123", None, None, None, None,
    ]


def test_malformed_keys_and_times_are_null(spark):
    assert one_column(spark, ["123\n.0", "123\n"], invoice_key) == [None, "123"]
    bad = ["12/001/2022 1:05:09 PM", "12/1/+12022 1:05:09 PM", "12/1/2022 1:05:09 PM\n"]
    assert one_column(spark, bad, parse_run_time) == [None] * 3


def test_strip_key_is_idempotent(spark):
    raw = ["  O&P Records\t", "EHR Direct", "　Dawnview ", None]
    once = one_column(spark, raw, strip_key)
    assert once == ["O&P Records", "EHR Direct", "Dawnview", None]
    assert one_column(spark, once, strip_key) == once


def test_file_date_from_name(spark):
    names = ["X_Inbound_12012022.xls", "X_Inbound_12322022.xls", "X.xls", "X_Inbound_d012_0001.xls", "A_Inbound_02292023_0001.xls"]
    assert one_column(spark, names, file_date_from_name) == [dt.date(2022, 12, 1), None, None, None, None]


def test_invoice_from_path(spark):
    paths = [
        "a_41234567.pdf", "31234567_41234567", "112345678.pdf", "012345678_x.pdf", "d/51111111/62222222.pdf",
        "31234567.pdf", "412345678.pdf", "x_12012022.pdf",
    ]
    assert one_column(spark, paths, invoice_from_path) == [
        "41234567", "41234567", "112345678", "12345678", "51111111", None, None, None,
    ]


def test_folder_date(spark):
    paths = ["r\\12_01_22\\b\\f.pdf", "r/12_01_22/b/f.pdf", "r/12_01_22\\b\\f.pdf", "r/12_01_2022/b/f", "r/misc/b/f", "r/12_32_22/b/f"]
    d = dt.date(2022, 12, 1)
    assert one_column(spark, paths, folder_date_from_path) == [d, d, d, None, None, None]


def test_artifact_type_and_name(spark):
    paths = ["ack_FormLetter.pdf", "x_ack.pdf", "packet.pdf", "backup/x.pdf", "form letter.pdf", "chart.pdf"]
    assert one_column(spark, paths, artifact_type) == ["Form Letter", "ACK", "ACK", "ACK", "Proof", "Proof"]
    assert one_column(spark, ["a/b\\c.pdf", "c.pdf", "a/b/"], file_name_of) == ["c.pdf", "c.pdf", ""]


def test_run_time(spark):
    texts = ["12/1/2022 1:05:09 PM", "12/01/2022 12:00:00 AM", "2022-12-01 13:05:09", "#N/A", "", None, "13/01/2022 1:00:00 PM"]
    assert one_column(spark, texts, parse_run_time) == [
        dt.datetime(2022, 12, 1, 13, 5, 9), dt.datetime(2022, 12, 1, 0, 0, 0), dt.datetime(2022, 12, 1, 13, 5, 9),
        None, None, None, None,
    ]


def test_post_date(spark):
    texts = ["2022-12-01", "12/01/2022", "2022-12-01 13:05:09", "2022-12-01 13:05:09.000000", "2022-13-01", "00/00/0000", "", None, "12/1/2022"]
    d = dt.date(2022, 12, 1)
    assert one_column(spark, texts, parse_post_date) == [d, d, d, d, None, None, None, None, None]


def test_post_date_followed_by_a_line_break_is_malformed(spark):
    assert one_column(spark, ["2022-12-01\n", "12/01/2022\n", "2022-12-01 10:00:00\n"], parse_post_date) == [None] * 3
