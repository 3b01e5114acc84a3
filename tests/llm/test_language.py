from fleetcast.llm import language
from tests.llm.tables import documents, prose

LETTERS = {"xa": "abcdefgh", "xb": "ijklmnop", "xc": "éèàçùôîâ"}


def table(spark, seeds):
    rows = [(prose(s, 40, letters), lang) for s in seeds for lang, letters in LETTERS.items()]
    return documents(spark, [t for t, _ in rows], [lang for _, lang in rows])


def test_held_out_texts_are_told_apart_with_sober_scores(spark):
    model = language.train(table(spark, range(30)))
    unseen = table(spark, range(100, 120))
    found = {r.doc_id: r for r in language.predictions(unseen, model).collect()}
    right = [found[r.doc_id].lang_pred == r.lang for r in unseen.collect()]
    assert sum(right) >= 0.98 * len(right)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert (model.weights == 0).mean() > 0.5


def test_many_copies_of_a_text_do_not_crowd_out_its_language(spark):
    copies = documents(spark, [prose(50, 40, LETTERS["xa"])] * 3000, ["xa"] * 3000)
    model = language.train(table(spark, range(20)).unionByName(copies), language.LanguageTraining(texts_per_language=20))
    unseen = table(spark, range(100, 110))
    found = {r.doc_id: r.lang_pred for r in language.predictions(unseen, model).collect()}
    assert all(found[r.doc_id] == r.lang for r in unseen.collect())


def test_odd_rows(spark):
    model = language.train(table(spark, range(10)).unionByName(documents(spark, [None, "", "abc"], ["xa", "xa", None])))
    texts = [None, "", "123 !?", prose(1, 3000, LETTERS["xb"]), "a"]
    rows = {r.doc_id: r for r in language.predictions(documents(spark, texts), model).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3 and rows[0].score == 0
    assert rows[3].lang_pred == "xb" and rows[4].lang_pred in LETTERS
    kept = language.labelled(documents(spark, texts), model)
    assert kept.columns == documents(spark, []).columns
    assert {r.doc_id: r.lang for r in kept.collect()}[3] == "xb" and kept.count() == 2


def test_without_labels_nothing_is_learnt(spark):
    assert language.train(documents(spark, [])) is None
    assert language.train(documents(spark, ["text"])) is None
    assert [r.lang_pred for r in language.predictions(documents(spark, ["text"]), None).collect()] == ["und"]
