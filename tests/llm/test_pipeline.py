"""The stages of the corpus pipeline on odd rows: null and repeated ids, repeated rows, clashing names."""

import corpus_pipeline
import pytest

from muster.llm import contamination, credentials, simhash

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, number int, doc string"
ITEM = "which of these seven rivers flows north through the old capital"
# Texts and the credential made up for the test.
TEXTS = {"leak": f"Quiz night. {ITEM.title()}? Nobody knew.", "key": "the config says password = hunter2hunter2 and more",
         "clean": "a plain report about the harvest of apples and pears in autumn", "digits": "12 34", "none": None}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, "leak"), (None, "key"), (None, "clean"), (7, "clean"), (7, "clean"), (7, "key"), (8, "digits"),
            (9, "none")]
    return spark.createDataFrame([(i, TEXTS[t], "en", None, None, "x", 1, "y") for i, t in rows], COLUMNS)


def texts(frame):
    return sorted(r["text"] or "" for r in frame.collect())


def test_language_keeps_texts_in_a_language(spark, docs):
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("lang_pred = 'x'").count() == 6
    assert corpus_pipeline.keep_identified(spark, docs.limit(0), "").count() == 0


def test_one_row_of_each_group_stays(docs):
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert texts(kept) == sorted(t or "" for t in TEXTS.values())


def test_rows_are_judged_by_their_own_text(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (None, None)], "item_id long, text string")
    kept = contamination.without_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == 7 and TEXTS["leak"] not in texts(kept)


def test_secrets_go_from_rows_without_an_id(docs):
    clean = credentials.redacted(docs)
    assert clean.count() == 8 and not [t for t in texts(clean) if "hunter2" in t]
