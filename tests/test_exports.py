"""Readers of the raw exports, on small files the tests write."""

import datetime as dt
import os
import tempfile

import pytest

from botrecon.plans.postings import typed_postings
from botrecon.sources.exports import read_payer_lookup, read_postings_export, read_training_csv, read_work_folders


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_work_folders_glob_no_recursion_and_empty_month(spark):
    root = tempfile.mkdtemp(prefix="botrecon-work-")
    a = os.path.join(root, "Queue A")
    write(os.path.join(a, "QA_Inbound_12012022_0001.csv"), "invoice,payer\n40123456,ORVANE\n 040123457 ,\n")
    write(os.path.join(a, "notes.csv"), "invoice,payer\n49999999,X\n")
    write(os.path.join(a, "old", "QA_Inbound_11012022_0001.csv"), "invoice,payer\n48888888,X\n")
    rows = read_work_folders(spark, [a], columns=["invoice", "payer"]).collect()
    got = sorted((r["source_file"], r["invoice"], r["payer"]) for r in rows)
    assert got == [("QA_Inbound_12012022_0001.csv", " 040123457 ", None), ("QA_Inbound_12012022_0001.csv", "40123456", "ORVANE")]
    assert {r["work_folder"].rstrip("/").endswith("Queue A") for r in rows} == {True}
    empty = os.path.join(root, "Queue B")
    os.makedirs(empty)
    write(os.path.join(empty, "readme.txt"), "no work files this month\n")
    df = read_work_folders(spark, [empty], columns=["invoice", "payer"])
    assert df.count() == 0 and df.columns[:2] == ["work_folder", "source_file"]
    with pytest.raises(Exception):
        read_work_folders(spark, [os.path.join(root, "missing")]).count()


def test_postings_export_serves_the_typed_postings(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="botrecon-tsv-"), "postings.txt")
    write(path, "40123456\t1\tBOTSVC\tPIC\t10.5\t2022-12-01\tBOT101\n040123456\t2\tX\tNOTE\t\t12/02/2022\tbot102\n")
    got = [tuple(r) for r in typed_postings(read_postings_export(spark, path)).collect()]
    assert got == [(1, "40123456", dt.date(2022, 12, 1), "BOT101"), (2, "40123456", dt.date(2022, 12, 2), "bot102")]


def test_lookup_and_training_csv(spark):
    folder = tempfile.mkdtemp(prefix="botrecon-csv-")
    write(os.path.join(folder, "tools.csv"), "payer,coding_tool,bot_name\nORVANE HEALTH PLAN,Codewise,Codewise\n")
    assert [tuple(r) for r in read_payer_lookup(spark, os.path.join(folder, "tools.csv")).collect()] == [("ORVANE HEALTH PLAN", "Codewise", "Codewise")]
    write(
        os.path.join(folder, "training.csv"),
        "payer,process,retrieval_status,code_desc,ack,form_letter,records,status,category,comment\n"
        "A,P,Completed,,1,0,2,Success,Complete,Complete / acknowledged\n",
    )
    row = read_training_csv(spark, os.path.join(folder, "training.csv")).collect()[0]
    assert row["code_desc"] is None and row["records"] == 2 and row["comment"] == "Complete / acknowledged"
