from __future__ import annotations

import random

import pytest

import corpus_pipeline
from farfield.functions.frames import create_local_df
from farfield.sources.scratch import materialize
from tests.llm.made_up import (
    collect_sorted_by_id,
    make_documents_df,
    apply_random_edits,
    with_conflicting_columns,
    words,
)

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_applies_and_preserves_clean_documents(spark):
    rng = random.Random(0)
    original = words(rng, 200)
    clean_text = " ".join(words(rng, 5000))
    filler_text = " ".join(words(rng, 60))
    texts = [
        " ".join(original),
        " ".join(apply_random_edits(rng, original, 1)),
        clean_text,
        None,
        "",
        "12 34",
        "ψψψ ωωω",
    ]
    # The password is a dummy value, not a real credential.
    texts.append(f"{filler_text} password=madeup12345 {filler_text}")
    rows = [
        (i, text, None if i == 6 else "xx", None, len(text or ""))
        for i, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[2]], DOCUMENT_SCHEMA),
        "score",
        "kept",
        "secrets",
        "length",
    )

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_columns, docs_df = docs_df.columns, materialize(stage(spark, docs_df, ""))
        assert docs_df.columns == input_columns
        doc_ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs_df)])
    assert doc_ids_by_stage == [[0, 1, 2, 2, 7], [0, 2, 7], [0, 2, 7]]
    redacted = f"{filler_text} [REDACTED] {filler_text}"
    assert [row[:5] for row in collect_sorted_by_id(docs_df)] == [
        rows[0],
        rows[2],
        (7, redacted, "xx", None, len(redacted)),
    ]
    assert {
        row.doc_id
        for row in corpus_pipeline.best_fit_packing(spark, docs_df, "").collect()
    } == {0, 2, 7}


def test_near_dedup_uses_five_word_shingles(spark):
    original = [f"w{i}" for i in range(88)]

    def replace_words(*indices: int) -> str:
        return " ".join(
            "new" if i in indices else word for i, word in enumerate(original)
        )

    # Two edits give a Jaccard similarity of 77/93 with four-word shingles, but only 74/94 with five-word ones.
    docs_df = make_documents_df(
        spark, [replace_words(), replace_words(10), replace_words(30, 60)]
    )
    assert [
        row.doc_id
        for row in collect_sorted_by_id(corpus_pipeline.near_dedup(spark, docs_df, ""))
    ] == [0, 2]


def test_interrupted_run_resumes_unless_input_changed(
    spark, tmp_path, monkeypatch, capsys
):
    calls = []
    input_path = f"{tmp_path}/documents.parquet"
    work_dir = f"{tmp_path}/work"

    def make_drop_stage(doc_id: int):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                raise InterruptedError
            return docs_df.filter(f"doc_id != {doc_id}")

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(0)), ("second", make_drop_stage(1))],
    )
    docs_df = create_local_df(
        spark, [(i, "text", None, None, 4) for i in range(4)], DOCUMENT_SCHEMA
    )
    docs_df = with_conflicting_columns(docs_df, "_metadata", "file")
    docs_df.filter("doc_id < 3").write.parquet(input_path)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_stages(spark, str(tmp_path), work_dir)

    corpus_pipeline.main([str(tmp_path), work_dir])
    reported_paths = dict(
        line.split(" rows in ") for line in capsys.readouterr().out.splitlines()
    )
    assert calls == [0, 1, 1] and list(reported_paths) == ["first: 2", "second: 1"]
    assert [
        row.doc_id for row in spark.read.parquet(reported_paths["second: 1"]).collect()
    ] == [2]

    docs_df.filter("doc_id = 3").write.mode("append").parquet(input_path)
    results = corpus_pipeline.run_stages(spark, str(tmp_path), work_dir)
    assert [row.doc_id for row in collect_sorted_by_id(results["second"])] == [2, 3]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_id_keeps_all_sample_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert (
        corpus_pipeline.language_id(spark, docs_df, sample_dir).count()
        == docs_df.count()
    )


def test_language_id_rejects_gibberish_and_unseen_languages_in_known_script(
    spark, sample_dir
):
    # Synthetic gibberish, Finnish and Indonesian samples.
    texts = [
        " ".join(words(random.Random(0), 80)),
        "Aamulla kalastaja souti hiljaa saaren taakse ja laski verkot veteen. Illalla koko perhe istui "
        "rannalla, paistoi ahvenia nuotiolla ja kuunteli kuinka kuikka huusi kaukana tyynen lahden takana.",
        "Setiap pagi nelayan itu mendayung perahunya ke tengah danau dan menebarkan jala. Pada malam hari "
        "seluruh keluarga duduk di tepi pantai, membakar ikan dan mendengarkan suara burung dari kejauhan.",
    ]
    unknown_lang_df = create_local_df(
        spark, [(-1, text, None, None, len(text)) for text in texts], DOCUMENT_SCHEMA
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").unionByName(
        unknown_lang_df
    )
    assert (
        corpus_pipeline.language_id(spark, docs_df, sample_dir)
        .filter("doc_id = -1")
        .collect()
        == []
    )
