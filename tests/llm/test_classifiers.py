import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from storepulse.llm import language_id, quality
from tests.llm.rows import SCHEMA, documents

ALPHABETS = {"aa": "abcde", "bb": "defgh", "cc": "жзийк"}


def invented(alphabet: str, size: int = 40) -> str:
    return " ".join("".join(random.choices(alphabet, k=random.randint(2, 7))) for _ in range(size))


def test_held_out_languages_are_found(spark):
    random.seed(1)
    rows = [(k, invented(ALPHABETS[lang]), lang) for k, lang in enumerate(list(ALPHABETS) * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train(table.where("doc_id % 3 != doc_id % 9"))
    found = {r.doc_id: r for r in language_id.identify_languages(table, models).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang in rows) >= 0.98 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "ж"), (5, "日本語 " * 40)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify_languages(odd, models).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 4)] == ["und", "und", "und", "cc"]
    assert not found[5].accepted and all(0 <= r.score <= 1 for r in found.values())
    assert language_id.train(table.where("doc_id < 0")) is None
    assert {r.lang_pred for r in language_id.identify_languages(odd, None).collect()} == {"und"}


def test_limit_follows_from_all_labelled_texts(spark):
    """One in 200 of the 6,000 invented texts passes it, neither more nor less."""
    random.seed(4)
    rows = [(k, "aa", invented("abcdefghij", 6)) for k in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language_id.identify_languages(table, language_id.train(table))
    assert found.where("NOT accepted").count() == 30


def test_rare_languages_keep_their_counts_among_many(spark):
    texts = {f"l{k:03}": "".join(chr(0x4E00 + 40 * k + j) for j in range(40)) for k in range(500)}
    rows = [(lang, text) for k, (lang, text) in enumerate(texts.items()) for _ in range(4 if k < 300 else 1)]
    models = language_id.train(spark.createDataFrame(rows, "lang string, text string"))
    rare = [(k, texts[f"l{k:03}"]) for k in range(300, 500, 20)]
    found = language_id.identify_languages(spark.createDataFrame(rare, "doc_id long, text string"), models).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {k: f"l{k:03}" for k, _ in rare}


def test_held_out_quality_is_found(spark):
    random.seed(2)
    rows = [(k, invented("abcdefgh", 60) if k % 3 else invented("ab", 3) * 30 + "!!") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(600)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels, learn_from=F.col("doc_id") < 400).where("doc_id >= 400").collect()
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in found) >= 0.98 * len(found)


def test_odd_texts_and_missing_labels_are_scored(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    found = quality.score_quality(spark.createDataFrame(documents(), SCHEMA), none).collect()
    assert len(found) == 60 and {r.score for r in found} == {0.5}
    assert quality.score_quality(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_only_letters_have_sequences():
    """Emoji are no letters, also beyond the basic plane, where U+20000 is one."""
    _, offsets = language_id.sequences(pa.array(["\U0001F600\U0001F600", "\U00020000", "12 !", "a", "\U0001F600 a", None]))
    assert (np.diff(offsets) > 0).tolist() == [False, True, False, True, True, False]
