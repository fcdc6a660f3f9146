"""Raw export files to input tables, on files invented for these tests."""

import datetime as dt
import os
import tempfile

import pytest
from botrecon.jobs.evidence import bundling_work_items, reconcile_window
from botrecon.jobs.ingest import ingest_exports
from botrecon.sources.raw_files import decode_files, file_rows, read_raw_folders, typed_rows
from tests.workbook_files import inline, workbook

FOLDER = "W:/Audit Share/Work Lists/Medical Record/EHR Direct/"


def frame(spark, files):
    return spark.createDataFrame([(p, k, bytearray(c)) for p, k, c in files], "path string, kind string, content binary")


def test_cells_of_every_form_and_missing_positions():
    shared = ["<r><t>0401</t></r><r><t>23456 </t></r><rPh><t>hint</t></rPh>", "<t>CO97_x0041_</t>", "<t></t>"]
    rows = (
        f"<row>{inline('Balance', 'PAYER', 'CPT', 'INVNUM', 'Txn Rej R C List')}</row>"
        '<row><c><v>1.5</v></c><c t="s"><v>2</v></c><c><v>99213.0</v></c><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
        '<row r="5"><c r="D5"><v>4.0123456E7</v></c><c t="e"><v>#N/A</v></c></row>'
        f"<row></row><row>{inline(None, 'ORVANE')}</row>"
    )
    got = list(file_rows("work_list", workbook({"Notes": "", "Sheet1": rows}, shared)))
    empty = dict.fromkeys(["payer", "cpt", "invoice", "reject_list"])
    assert got == [
        {"row_no": 2} | empty | {"cpt": "99213", "invoice": "040123456 ", "reject_list": "CO97A"},
        {"row_no": 5} | empty | {"invoice": "40123456"},
        {"row_no": 7} | empty | {"payer": "ORVANE"},
    ]


@pytest.mark.parametrize("from_1904", [False, True])
def test_dates_count_to_the_nearest_second_from_either_first_day(spark, from_1904):
    day = (dt.date(2022, 12, 1) - (dt.date(1904, 1, 1) if from_1904 else dt.date(1899, 12, 30))).days
    rows = (
        f"<row>{inline('LastModifiedDate', 'BOTRequestDate', 'INVNUM')}</row>"
        f"<row><c><v>{day + 0.545242}</v></c>{inline('12/01/2022 01:05:09 PM')}<c><v>40123456</v></c></row>"
    )
    row = typed_rows(decode_files(frame(spark, [("r.xlsx", "run_report", workbook({"Report": rows}, from_1904=from_1904))]))).first()
    assert row["modified_time"] == row["request_time"] + dt.timedelta(0) == dt.datetime(2022, 12, 1, 13, 5, 9)


def test_postings_keep_line_numbers_through_either_line_ending():
    text = "\ufeff1\t7\tS\tPIC\t1.5\t2022-12-01\tBOT101\r\n\r\n 2\t8\tS\tPIC\t\t12/02/2022\t\n".encode()
    got = [(r["row_no"], r["invoice"], r["post_date"], r["code"]) for r in file_rows("postings", text)]
    assert got == [(1, "1", "2022-12-01", "BOT101"), (3, " 2", "12/02/2022", None)]


def test_a_work_list_without_payers_stops_the_run_but_an_empty_one_does_not(spark):
    header = f"<row>{inline('INVNUM', 'CPT')}</row><row>{inline('40123456', '1')}</row>"
    with pytest.raises(Exception, match="a.xls: the header lacks PAYER"):
        decode_files(frame(spark, [("a.xls", "work_list", workbook({"Sheet1": header}))])).collect()
    assert decode_files(frame(spark, [("b.xls", "work_list", workbook({"Sheet1": ""}))])).count() == 0


def test_folders_of_raw_files_are_read_under_their_names(spark):
    folder = tempfile.mkdtemp(prefix="raw files %20 ")
    with open(os.path.join(folder, "all postings.txt"), "w") as fh:
        fh.write("40123456\t1\tS\tPIC\t1\t2022-12-01\tBOT101\n")
    row = decode_files(read_raw_folders(spark, {"postings": [folder]})).first()
    assert row["path"].endswith(f"{os.path.basename(folder)}/all postings.txt") and row["invoice"] == "40123456"


def test_every_row_of_the_export_tables_is_decoded_once(spark, sf0001):
    df = ingest_exports(spark, sf0001)
    assert df.count() == df.select("path", "row_no").distinct().count() > 400
    assert df.where("kind = 'run_report' AND request_time IS NULL").count() == 0
