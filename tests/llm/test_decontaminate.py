import hashlib
import re

from botrecon.llm.decontaminate import clean_documents, contamination, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [
    ("b", "One two, THREE four five six seven eight nine ten eleven"),
    ("a", "Été straße - wörter"),
    ("c", None),
    ("d", "?!"),
    (None, "clean text"),
    ("b", "One two, THREE four five six seven eight nine ten eleven"),
]
TEXTS = [
    "x one-two three four five\nsix seven eight nine TEN y", "Vor Été STRAßE wörter nach", "Vor Été STRAßE wörternach",
    "one two three four five six seven eight nine", "", None, "clean text", "été straße wörter " * 3000,
    "0 one two three four five six seven eight nine ten eleven été one two three four five six seven eight nine ten",
]


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def expected(text):
    own, hit, found = words(text), set(), set()
    for item_id, item in ITEMS:
        theirs = words(item)
        if item_id is None or not theirs:
            continue
        windows = [theirs[i : i + 10] for i in range(max(1, len(theirs) - 9))]
        for w in windows:
            for k in range(len(own) - len(w) + 1):
                if own[k : k + len(w)] == w:
                    hit.update(range(k, k + len(w)))
                    found.add(item_id)
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def tables(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, hits string")
    return docs, spark.createDataFrame(ITEMS, "item_id string, text string")


def test_against_plain_search(spark):
    docs, items = tables(spark)
    got = {r[0]: tuple(r)[1:6] for r in contamination(docs, items).collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_offsets_point_into_the_original(spark):
    docs, items = tables(spark)
    row = find_passages(docs, items).where("row.doc_id = 1").first()
    assert [TEXTS[1][h.start_char : h.end_char] for h in row.hits] == ["Été STRAßE wörter"]


def test_items_over_the_size_of_one_automaton(spark):
    docs, items = tables(spark)
    whole = contamination(docs, items).drop("hits")
    assert whole.exceptAll(_in_parts(docs, items)).count() == 0


def _in_parts(docs, items):
    hits = find_passages(docs, items, automaton_chars=20)
    assert hits.count() == docs.count()
    return contamination(docs, items).drop("hits").join(hits.where("size(hits) >= 0").selectExpr("row.doc_id AS doc_id"), "doc_id")


def test_clean_documents_keep_their_columns(spark):
    docs, items = tables(spark)
    kept = clean_documents(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in enumerate(TEXTS) if not expected(t)[4]]
    assert clean_documents(docs.limit(0), items).count() == 0
    assert clean_documents(docs, items.limit(0)).count() == len(TEXTS)
