"""Filter interactions against running the filters one after another, on documents invented for these tests."""

import random
import re
from itertools import permutations

import numpy as np

from botrecon.llm.filter_audit import audit_filters, merged

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(docs):
    """The filters that each document fails, computed plainly."""
    first = {}
    for doc_id, _, text in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc_id)
    out = {}
    for doc_id, _, text in docs:
        text = text or ""
        words = WORD.findall(text)
        out[doc_id] = {
            name for name, failed in {
                "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id,
            }.items() if failed
        }
    return out


def expected(docs, labels):
    failing, rows = fails(docs), {}
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    for part in {p or "" for _, p, _ in docs}:
        ids = {d for d, p, _ in docs if (p or "") == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in failing[d]}
                left -= gone
                total[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in failing[d] for d in ids) - len(gone), sum(failing[d] == {name} for d in ids),
                    len(gone & good), len(gone & toxic),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def test_all_orders_match_filtering_step_by_step(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "Ä Ö", "x" * 4000, "a\x1cb " * 60, "A b # c"]
    for _ in range(40):
        texts.append(" ".join(rng.choice(["w%d" % rng.randrange(400), "The", "GDP", "a|b", "c d"][: rng.choice([1, 2, 5])]) for _ in range(rng.randrange(20, 120))))
    docs = [(i * 70_001 - 5, rng.choice(["web", "web", "news", "", None]), rng.choice(texts)) for i in range(150)]
    labels = [(d, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for d, _, _ in docs[::2]] + [(99, 1, 1)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, source string, text string, fails string")
    got = audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got} == expected(docs, labels)
    assert len(got) == 3 * 600


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_merging_equals_the_union():
    rng = np.random.default_rng(1)
    for size in (0, 1, 50, 2000):
        a, b = np.unique(rng.integers(0, 900, size)), np.unique(rng.integers(0, 900, 40))
        assert merged(a, b).tolist() == merged(b, a).tolist() == np.union1d(a, b).tolist()
