"""Operators on small rows built by the tests, including odd rows."""

import datetime as dt

from botrecon.operators.artifacts import artifact_fields, count_artifacts, select_listed_files
from botrecon.operators.denied import attach_denied_list, denied_code_lists
from botrecon.operators.filters import filter_denied
from botrecon.operators.lookups import join_payer_tools
from botrecon.operators.matching import join_counts, match_evidence
from botrecon.plans.profiles import Source
from botrecon.schemas import PREPARED_RUNS

D = dt.date(2022, 12, 1)


def day(n):
    return dt.date(2022, 12, n)


def test_filter_denied(spark):
    df = spark.createDataFrame([("CO97 UNBUNDLED",), ("co97 unbundled",), (None,), ("N20 UNBUNDLED SERVICE",)], "reject_list string")
    assert [r[0] for r in filter_denied(df).collect()] == ["CO97 UNBUNDLED", "N20 UNBUNDLED SERVICE"]


def test_denied_list_keeps_file_order_and_repeats(spark):
    rows = [
        ("1", D, "f", "b.xls", 5, "99213"),
        ("1", D, "f", "a.xls", 9, "99215"),
        ("1", D, "f", "b.xls", 2, None),
        ("1", D, "f", "b.xls", 7, "99213"),
        (None, D, "f", "a.xls", 3, "11111"),
        (None, D, "f", "a.xls", 4, None),
        ("2", None, "f", "c.xls", 2, None),
    ]
    lines = spark.createDataFrame(rows, "invoice string, file_date date, work_folder string, source_file string, row_no long, cpt string")
    got = {(r["invoice"], r["file_date"]): (r["denied_list"], r["n_lines"]) for r in denied_code_lists(lines).collect()}
    assert got == {("1", D): ("99215, 99213, 99213", 4), (None, D): ("11111", 2), ("2", None): (None, 1)}
    attached = attach_denied_list(lines, denied_code_lists(lines)).collect()
    assert len(attached) == len(rows)
    assert {r["denied_list"] for r in attached if r["invoice"] is None} == {"11111"}


def _runs(spark, rows):
    full = [(inv, None, "B", "Completed", None, dt.datetime.combine(a, dt.time(13)), dt.datetime.combine(b, dt.time(9)) if b else None, a, b) for inv, a, b in rows]
    return spark.createDataFrame(full, PREPARED_RUNS)


def test_posting_modes(spark):
    items = spark.createDataFrame(
        [(str(i), day(1), "P", "Q", "B") for i in (1, 2, 3, 4)], "invoice string, file_date date, payer string, process string, bot_name string"
    )
    runs = _runs(spark, [("1", day(1), day(3)), ("2", day(1), day(2)), ("4", day(1), day(1))])
    posts = spark.createDataFrame(
        [("1", day(1), "C1", "d"), ("1", day(3), "C3", "d"), ("1", day(9), "C9", "d"), ("2", day(9), "C9", "d"), ("3", day(2), "C2", "d")],
        "invoice string, post_date date, code string, code_desc string",
    )

    def got(mode):
        out = match_evidence(items, runs, posts, mode).collect()
        return sorted((r["invoice"], r["post_date"].day if r["post_date"] else None) + ((r["in_window"],) if mode == "invoice" else ()) for r in out)

    assert got("window") == [("1", 1), ("1", 3), ("2", None), ("3", None), ("4", None)]
    assert got("same_day") == [("1", 3), ("2", None), ("3", None), ("4", None)]
    assert got("invoice") == [("1", 1, True), ("1", 3, True), ("1", 9, False), ("2", 9, False), ("3", 2, False), ("4", None, True)]


def test_repeated_runs_multiply_rows(spark):
    items = spark.createDataFrame([("1", day(1), "P", "Q", "B")], "invoice string, file_date date, payer string, process string, bot_name string")
    runs = _runs(spark, [("1", day(1), day(2)), ("1", day(1), day(2))])
    posts = spark.createDataFrame([("1", day(1), "C", "d"), ("1", day(2), "C", "d"), ("1", day(2), "C", "d")], "invoice string, post_date date, code string, code_desc string")
    assert match_evidence(items, runs, posts, "window").count() == 6
    assert match_evidence(items, runs, posts, "invoice").count() == 6


def test_null_keys_never_match(spark):
    items = spark.createDataFrame([(None, day(1), "P", "Q", "B"), ("1", None, "P", "Q", "B")], "invoice string, file_date date, payer string, process string, bot_name string")
    runs = _runs(spark, [(None, day(1), day(2))])
    posts = spark.createDataFrame([(None, day(1), "C", "d")], "invoice string, post_date date, code string, code_desc string")
    counts = spark.createDataFrame([(None, day(1), "Q", 1, 1, 1)], "invoice string, file_date date, process string, ack long, form_letter long, records long")
    out = join_counts(match_evidence(items, runs, posts, "window"), counts).collect()
    assert len(out) == 2
    assert all(r["code"] is None and r["ack"] == 0 and r["records"] == 0 for r in out)


def test_unknown_payer_kept(spark):
    items = spark.createDataFrame([("1", "KNOWN"), ("2", "known "), ("3", None)], "invoice string, payer string")
    tools = spark.createDataFrame([("KNOWN", "T1", "B1")], "payer string, coding_tool string, bot_name string")
    got = sorted(tuple(r) for r in join_payer_tools(items, tools).select("invoice", "process", "bot_name").collect())
    assert got == [("1", "T1", "B1"), ("2", None, None), ("3", None, None)]


SOURCES = [
    Source("A", "P", "records", "BOT", "w/a/", "out/A/", "window"),
    Source("B", "P", "records", "BOT", "w/b/", "out/B/", "window"),
]


def test_listing_rules_and_counts(spark):
    paths = [
        ("out/A/2022/12 2022/12_01_22/r1/41111111_ACK.pdf", 10),
        ("out/A/2022/12 2022/12_01_22/r1/41111111_FormLetter.pdf", 0),
        ("out/A/2022/12 2022/12_01_22/r1/41111111_Proof_1.pdf", 5),
        ("out\\B\\2022\\12 2022\\12_01_22\\r1\\41111111_Proof_2.pdf", 5),
        ("out/A/2022/12 2022/12_01_22/r1/_u.pdf", 1),
        ("out/A/2022/12 2022/12_01_22/r1/.~lock.pdf#", 1),
        ("out/A/2022/12 2022/12_01_22/r1/sub/deep.pdf", 1),
        ("out/A/2022/12 2022/12_01_22/shallow.pdf", 1),
        ("out/A/2022/11 2022/11_30_22/r1/41111111_ACK.pdf", 1),
        ("out/C/2022/12 2022/12_01_22/r1/41111111_ACK.pdf", 1),
    ]
    listing = spark.createDataFrame(paths, "path string, size_bytes long")
    files = select_listed_files(listing, SOURCES, "2022-12")
    names = sorted(r["path"].replace("\\", "/").rsplit("/", 1)[-1] for r in files.collect())
    assert names == ["41111111_ACK.pdf", "41111111_FormLetter.pdf", "41111111_Proof_1.pdf", "41111111_Proof_2.pdf", "_u.pdf"]
    counts = {(r["process"], r["invoice"]): (r["ack"], r["form_letter"], r["records"]) for r in count_artifacts(artifact_fields(files)).collect()}
    assert counts == {("A", "41111111"): (1, 1, 1), ("B", "41111111"): (0, 0, 1), ("A", None): (0, 0, 1)}


def test_counts_without_any_ack(spark):
    listing = spark.createDataFrame(
        [("out/A/2022/12 2022/12_01_22/r/41111111_FormLetter.pdf", 1), ("out/A/2022/12 2022/12_01_22/r/41111111_Proof_1.pdf", 1),
         ("out/A/2022/12 2022/12_01_22/r/41111111_Proof_2.pdf", 1)], "path string, size_bytes long")
    row = count_artifacts(artifact_fields(select_listed_files(listing, SOURCES, "2022-12"))).collect()[0]
    assert (row["ack"], row["form_letter"], row["records"]) == (0, 1, 2)


def test_hot_invoice_matches_brute_force(spark):
    """One invoice carries most runs and postings; the result equals a pairwise count done in Python."""
    runs_rows = [("7", day(1 + i % 5), day(1 + i % 5 + i % 3)) for i in range(60)] + [("8", day(2), day(4))]
    post_rows = [("7", day(1 + j % 9), f"C{j}", "d") for j in range(45)] + [("8", day(3), "X", "d")]
    items_rows = [("7", day(n), p, "Q", "B") for n in range(1, 8) for p in ("P1", "P2")] + [("8", day(2), "P1", "Q", "B"), ("9", day(1), "P1", "Q", "B")]
    items = spark.createDataFrame(items_rows, "invoice string, file_date date, payer string, process string, bot_name string")
    posts = spark.createDataFrame(post_rows, "invoice string, post_date date, code string, code_desc string")
    got = match_evidence(items, _runs(spark, runs_rows), posts, "window").count()
    expected = 0
    for inv, fd, _, _, _ in items_rows:
        runs_here = [r for r in runs_rows if r[0] == inv and r[1] == fd]
        if not runs_here:
            expected += 1
        for r in runs_here:
            hits = sum(1 for p in post_rows if p[0] == inv and r[1] <= p[1] <= r[2])
            expected += max(hits, 1)
    assert got == expected
