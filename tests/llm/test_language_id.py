"""Language identification on two made-up languages, whose words share letters but not their order."""

import random

import pytest

from strata.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score long, bytes int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    parts = {"aa": ["tion", "ing", "the", "ed"], "bb": ["noit", "gni", "eht", "dé"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(n))

    rows = [(i, text(lang, 8 + i % 90), lang, 1, 2) for i, lang in enumerate(["aa", "bb"] * 100)]
    rows += [(500, None, "aa", 1, 2), (501, "", "bb", 1, 2), (502, " 12 %\n", "aa", 1, 2), (503, text("bb", 60), None, 1, 2), (504, text("bb", 50_000), "bb", 1, 2), (505, "中", None, 1, 2)]
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_texts(docs):
    model = language_id.fit_languages(docs.where("doc_id % 5 != 0"))
    assert model.languages == ["aa", "bb"]
    found = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert len(found) == docs.count()
    held_out = {r["doc_id"]: r["lang"] for r in docs.where("doc_id % 5 = 0 and doc_id < 500").collect()}
    assert sum(found[i]["lang_pred"] == lang for i, lang in held_out.items()) >= 0.95 * len(held_out)
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0) for i in (500, 501, 502))
    assert found[503]["lang_pred"] == found[504]["lang_pred"] == "bb" and found[505]["lang_pred"] in ("aa", "bb")
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_fit_is_repeatable(docs):
    first, second = (language_id.fit_languages(docs.repartition(n)) for n in (1, 7))
    assert (first.weights == second.weights).all()


def test_nothing_to_learn_from(spark, docs):
    model = language_id.fit_languages(docs.where("lang is null"))
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify_languages(docs, model).collect()} == {("und", 0.0)}
    none = spark.createDataFrame([], SCHEMA)
    assert language_id.identify_languages(none, language_id.fit_languages(none)).collect() == []
