import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.language import NUM_PROBES, identify_languages, train_language_model
from starloom.llm.queries import document_languages, read_table
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def generate_language_text(language, seed, num_words=40):
    """Generate synthetic text from a random set of syllables seeded by ``language``."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdfgklmnprstvz") + language_rng.choice("aeiouäéø")
        for _ in range(12)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return make_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"l{lang_id}", generate_language_text(lang_id, seed))
        for lang_id in range(11)
        for seed in range(30 + lang_id)
    ]
    edge_case_rows = [
        (None, generate_language_text(99, 1)),
        ("l3", None),
        ("l3", ""),
        ("digits", "123 456"),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(make_labelled_df(spark, [*rows, *edge_case_rows]))
    )


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    result_df = document_languages(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    held_out = collect_sorted_rows(result_df.filter("held_out"), "lang", "lang_pred")
    assert (
        150 < len(held_out) < 250
        and np.mean([lang == lang_pred for lang, lang_pred in held_out]) > 0.98
    )


def test_supports_more_than_eight_languages(spark, model):
    rows = collect_sorted_rows(
        identify_languages(
            make_documents_df(
                spark, [(n, generate_language_text(n, 1000, 10)) for n in range(11)]
            ),
            model,
        )
    )
    assert [lang for _, lang, _ in rows] == [f"l{n}" for n in range(11)] and len(
        model.languages
    ) == 11
    assert all(0.5 < score <= 1 for _, _, score in rows)


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_language_text(1, 0, 30_000)
        + " "
        + generate_language_text(2, 0, 60_000)
    )
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, text)]), model), "lang_pred"
    ) == [("l2",)]


def test_corrects_for_false_positives_in_saturated_bloom_filter(model):
    cells = model.cells.copy()
    error_rates = model.error_rates.copy()
    cells[:, 0] |= np.random.default_rng(0).random(len(cells)) < 0.85
    error_rates[0] = np.mean(cells[:, 0] & 1) ** NUM_PROBES
    mixed_language_text = pa.array(
        [generate_language_text(4, 1, 300) + " " + generate_language_text(99, 1, 300)]
    )
    naive_hits, _ = replace(model, cells=cells).corrected_hits(mixed_language_text)
    corrected_hits, _ = replace(
        model, cells=cells, error_rates=error_rates
    ).corrected_hits(mixed_language_text)
    assert naive_hits.argmax() == 0 and model.languages[corrected_hits.argmax()] == "l4"


def test_handles_edge_case_documents(spark, model):
    rows = collect_sorted_rows(
        identify_languages(
            with_conflicting_columns(
                make_documents_df(spark, [*EDGE_CASE_DOCS, (7, "12 😀 !")])
            ),
            model,
        )
    )
    assert len(rows) == len(EDGE_CASE_DOCS) + 1 and all(
        0 <= score <= 1 for _, _, score in rows
    )
    assert [(doc_id, score) for doc_id, lang, score in rows if lang == "und"] == [
        (n, 0) for n in (None, 1, 2, 3, 7)
    ]
    assert (6, model.languages[0], 0.0) in rows


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "some words")]), empty_model)
    ) == [(1, "und", 0.0)]
    assert (
        collect_sorted_rows(identify_languages(make_documents_df(spark, []), model))
        == []
    )
