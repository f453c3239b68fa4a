from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from farfield.functions.frames import create_local_df
from farfield.llm import queries
from farfield.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from farfield.sources.tables import read_table
from tests.llm.made_up import (
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)

LABELED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# Synthetic languages, enough that the language bitmask needs more than one byte.
ALPHABETS = dict(
    zip("abcdefghij", "abc def ghi jkl mno pqr stu vwx αβγ 漢字語".split())
)


def text_in(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[lang], k=rng.randint(1, 8)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [(i, text_in(lang, 2000, i), lang) for i, lang in enumerate(ALPHABETS)]
    rows += [
        (None, None, "a"),
        (20, "zzz zzz", None),
        (21, text_in("b", 20), "a"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_local_df(spark, rows, LABELED_SCHEMA), "language", "rate"
        )
    )


def test_identifies_every_language(spark, model):
    docs_df = make_documents_df(
        spark, [text_in(lang, 5, 99).upper() for lang in ALPHABETS]
    )
    rows = collect_sorted_by_id(identify_languages(docs_df, model))
    assert [row.lang_pred for row in rows] == list(ALPHABETS) and min(
        row.score for row in rows
    ) > 0.95


def test_handles_edge_case_texts_and_tables(spark, model):
    mixed_language_text = text_in("a", 20_000) + " " + text_in("b", 30_000)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [None, "", "12 -- ½", "zzz", mixed_language_text]),
        "score",
        "lang_pred",
    )
    rows = collect_sorted_by_id(identify_languages(docs_df.union(docs_df), model))[::2]
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3].lang_pred in ALPHABETS and rows[3].score == 0
    assert (rows[4].lang_pred, rows[4].score) == ("b", pytest.approx(0.6, abs=0.02))
    assert (
        filter_known_languages(docs_df, model).collect()
        == collect_sorted_by_id(docs_df)[4:]
    )
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_saturated_filter_false_positives_do_not_bias_prediction(spark, model):
    filter_table = model.table.copy()
    filter_table[:, 0] |= np.random.default_rng(0).random(len(filter_table)) < 0.9
    docs_df = make_documents_df(
        spark, [" ".join(map(text_in, "bcdef", (500, 300, 300, 300, 300)))]
    )
    assert (
        identify_languages(docs_df, LanguageModel(model.languages, filter_table))
        .first()
        .lang_pred
        == "b"
    )


def test_breaks_ties_alphabetically(spark):
    docs_df = create_local_df(
        spark, [(1, "same words", "y"), (2, "same words", "x")], LABELED_SCHEMA
    )
    assert {
        row.lang_pred
        for row in identify_languages(docs_df, fit_language_model(docs_df)).collect()
    } == {"x"}


def test_handles_no_labeled_training_data(spark):
    docs_df = create_local_df(
        spark, [(1, "words", None), (2, "42", None)], LABELED_SCHEMA
    )
    model = fit_language_model(docs_df)
    assert {row.lang_pred for row in identify_languages(docs_df, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_known_languages(docs_df, model).collect()] == [
        1
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs = collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
    rows = collect_sorted_by_id(queries.document_languages(spark, sample_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % doc.doc_id) % 5 == 0 for doc in docs
    ]
    assert (
        np.mean(
            [row.lang_pred == doc.lang for doc, row in zip(docs, rows) if row.held_out]
        )
        >= 0.98
    )
