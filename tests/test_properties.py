"""Property tests: the invoice key against a plain Python statement of the rule, and layout independence."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from botrecon.functions import invoice_key
from botrecon.operators.matching import match_evidence
from botrecon.schemas import PREPARED_RUNS

WS = " \t 　"


def python_key(raw):
    if raw is None:
        return None
    t = raw.strip(WS)
    if t.endswith(".0"):
        t = t[:-2]
    if not t or not all(c in string.digits for c in t):
        return None
    return t.lstrip("0") or "0"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789. \t 　aN/", max_size=12)), min_size=1, max_size=40))
def test_invoice_key_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(invoice_key("v")).collect()]
    assert got == [python_key(v) for v in values]


def test_evidence_independent_of_partitioning(spark):
    import datetime as dt

    d = [dt.date(2022, 12, n) for n in range(1, 8)]
    items = spark.createDataFrame([(str(i % 13), d[i % 7], f"P{i % 3}", "Q", "B") for i in range(200)], "invoice string, file_date date, payer string, process string, bot_name string").distinct()
    runs = spark.createDataFrame(
        [(str(i % 13), None, "B", None, None, dt.datetime.combine(d[i % 7], dt.time(8)), dt.datetime.combine(d[min(6, i % 7 + i % 3)], dt.time(9)), d[i % 7], d[min(6, i % 7 + i % 3)]) for i in range(60)],
        PREPARED_RUNS,
    )
    posts = spark.createDataFrame([(str(i % 13), d[i % 7], f"C{i}", None) for i in range(90)], "invoice string, post_date date, code string, code_desc string")
    a = sorted(map(tuple, match_evidence(items.repartition(1), runs.repartition(1), posts.repartition(1), "window").collect()), key=str)
    b = sorted(map(tuple, match_evidence(items.repartition(7), runs.repartition(5), posts.repartition(3), "window").collect()), key=str)
    assert a == b and len(a) > 0
