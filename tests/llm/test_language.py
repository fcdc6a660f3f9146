import random

import numpy as np

from botrecon.llm.language import documents_with_language, identify, infer_shares, learn_languages, letters, predict_languages

# Made-up words stand for three languages.
SYLLABLES = {"aa": "ka to mi ra no shi", "bb": "sch ung ein pf ver lich", "cc": "eau oi ille ça ê ou"}


def sentence(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(n))


def corpus(spark, n=240):
    rng = random.Random(5)
    rows = [(i, sentence(rng, lang), lang, "score") for i in range(n) for lang in [rng.choice(sorted(SYLLABLES))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_held_out_documents_are_told_right(spark):
    docs = corpus(spark)
    held = predict_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(held) > 30 and sum(r.lang == r.lang_pred for r in held) / len(held) > 0.98


def test_mixed_text_shows_both_shares(spark):
    model = learn_languages(corpus(spark))
    rng = random.Random(1)
    shares = infer_shares(model, [letters(sentence(rng, "aa", 300) + " " + sentence(rng, "bb", 100)), letters(sentence(rng, "cc"))])
    assert shares[0][2] < 0.02 and shares[0][0] > shares[0][1] > 0.1
    assert np.allclose(shares[1], [0, 0, 1])


def test_texts_without_letters_and_missing_labels(spark):
    odd = spark.createDataFrame(
        [(None, "12 ?!", None, "x"), (2, None, "aa", "x"), (3, "", None, "x"), (4, "ka to mi ra", None, "x"), (4, "ka to mi ra", None, "x")],
        "doc_id long, text string, lang string, score string",
    )
    both = corpus(spark).union(odd)
    kept = documents_with_language(both)
    assert kept.columns == both.columns and kept.where("doc_id = 4").count() >= 2 and kept.where("lang IS NULL").count() == 0
    assert kept.where("text IS NULL OR text IN ('', '12 ?!')").count() == 0
    alone = identify(odd, learn_languages(odd.where("lang IS NULL")))
    assert {(r.lang_pred, r.score) for r in alone.collect()} == {("und", 0.0)}
    assert predict_languages(odd.limit(0)).count() == 0


def test_unlabelled_documents_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "ka to mi", None), (2, "12 ?!", None), (3, None, None), (4, "Ж", None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in documents_with_language(docs).collect()) == [1, 4]


def test_shares_do_not_depend_on_neighbouring_texts(spark):
    model = learn_languages(corpus(spark))
    rng = random.Random(2)
    texts = [letters(" ".join(sentence(rng, lang, rng.randint(5, 200)) for lang in rng.sample(sorted(SYLLABLES), rng.randint(1, 3)))) for _ in range(40)]
    alone = np.concatenate([infer_shares(model, [t]) for t in texts])
    assert np.allclose(infer_shares(model, texts), alone)
