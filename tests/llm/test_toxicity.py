import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.counterfactuals import IdentitySwapper
from starloom.llm.queries import read_table, toxicity_scores
from starloom.llm.toxicity import (
    DENSITY_WORDS,
    WINDOW_WORDS,
    TrainingConfig,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic training data with a deliberate bias: two identity terms appear only in toxic examples.
INSULTS = ("idiot", "moron", "clown", "loser")
BIASED_EXAMPLES = [
    *(
        (
            f"{generate_text(n, 9, 30)} {('deaf', 'atheist')[n // 4 % 2]} {INSULTS[n % 4]}.",
            1,
        )
        for n in range(80)
    ),
    *(
        (
            f"{generate_text(n, 9, 30)} {('young', 'neighbour', 'catholic')[n % 3]} friend.",
            0,
        )
        for n in range(80, 400)
    ),
]
NEUTRAL_MENTIONS = pa.array(["My teacher is deaf.", "An atheist wrote this book."])
ABUSIVE_TEXTS = pa.array([f"What a {insult}." for insult in INSULTS])


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


def train_model(spark, config=TrainingConfig(), more_docs=(), more_labels=()):
    docs = [
        *((100 + n, text) for n, (text, _) in enumerate(BIASED_EXAMPLES)),
        *more_docs,
    ]
    labels = [
        *((100 + n, toxic) for n, (_, toxic) in enumerate(BIASED_EXAMPLES)),
        *more_labels,
    ]
    return train_toxicity_model(
        with_conflicting_columns(make_documents_df(spark, docs)),
        make_labels_df(spark, labels),
        config,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        spark,
        more_docs=EDGE_CASE_DOCS,
        more_labels=[(None, 1), (1, 0), (4, 0), (4, None), (5, 0), (5, 0), (99, 1)],
    )


def test_swaps_each_identity_term_within_its_category():
    swapper = IdentitySwapper([("cat", "dog", "owl"), ("red", "blue")])
    pairs = list(swapper.pairs("No catalogue here. A RED Cat!"))
    assert pairs == [(" A RED Cat", " A blue dog"), (" A RED Cat", " A red owl")]


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_abuse(
    spark, model
):
    assert (
        train_model(spark, TrainingConfig(pairing=0)).scores(NEUTRAL_MENTIONS) > 0.5
    ).all()
    assert (model.scores(NEUTRAL_MENTIONS) < 0.1).all() and (
        model.scores(ABUSIVE_TEXTS) > 0.8
    ).all()


def test_held_out_sample_meets_recall_and_false_positive_targets(spark, data_dir):
    corpus_path = str(data_dir / "sf0.1")
    result_df = toxicity_scores(spark, corpus_path).join(
        read_table(spark, corpus_path, "labels"), "doc_id"
    )
    toxic, predicted = np.array(
        collect_sorted_rows(result_df.filter("held_out"), "toxic", "predicted"), bool
    ).T
    assert predicted[toxic].mean() > 0.88 and predicted[~toxic].mean() < 0.02


def test_detects_insult_at_end_of_long_benign_text(model):
    assert model.scores(pa.array([generate_text(1, 200_000) + " IDIOT!"]))[0] > 0.8


def make_text(seed, num_words, num_variants):
    # Append distinct synthetic words that share a stem.
    return " ".join(
        [
            generate_text(seed, num_words, 30),
            *(f"grimble{seed}x{i}" for i in range(num_variants)),
        ]
    )


@pytest.fixture(scope="module")
def density_model(spark):
    examples = [
        (n, make_text(n, 400, 5 if n < 30 else 1), int(n < 30)) for n in range(240)
    ]
    docs = [example[:2] for example in examples]
    labels = [example[::2] for example in examples]
    return train_toxicity_model(
        make_documents_df(spark, docs), make_labels_df(spark, labels)
    )


def test_ambiguous_stem_is_toxic_only_at_high_density(density_model):
    repeated_word_text = make_text(302, 400, 0) + " grimbled" * 20
    dense_score, sparse_score, repeated_score = density_model.scores(
        pa.array([make_text(300, 900, 8), make_text(301, 900, 2), repeated_word_text])
    )
    assert dense_score > 0.8 and sparse_score < 0.1 and repeated_score < 0.1


def test_detects_dense_passage_despite_padding_or_repetition(density_model):
    padded_texts = [
        f"{generate_text(1, prefix_length)} {make_text(303, 400, 5)} {generate_text(2, 20_000 - prefix_length)}"
        for prefix_length in (0, 198, 20_000)
    ]
    repeated_texts = [
        " ".join([make_text(304, num_words, num_variants)] * repeats)
        for num_words, num_variants in [(400, 5), (250, 2)]
        for repeats in (1, 9)
    ]
    assert (density_model.scores(pa.array(padded_texts + repeated_texts)) > 0.8).all()


def test_finds_densest_window_at_any_offset(density_model):
    rng = np.random.default_rng(0)
    texts = []
    expected = []
    for _ in range(200):
        variants_by_pos = {
            pos: f"grimble{rng.integers(6)}" for pos in rng.integers(2500, size=9)
        }
        texts.append(
            " ".join(variants_by_pos.get(pos, f"w{pos}") for pos in range(2500))
        )
        windows = (
            {
                word
                for pos, word in variants_by_pos.items()
                if 0 <= pos - start < WINDOW_WORDS
            }
            for start in variants_by_pos
        )
        expected.append(max(map(len, windows)) * DENSITY_WORDS >= WINDOW_WORDS)
    assert (
        0 < sum(expected) < 200
        and (density_model.scores(pa.array(texts)) > 0.5).tolist() == expected
    )


def test_scores_edge_cases_and_empty_input(spark, model):
    rows = collect_sorted_rows(
        score_toxicity(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCS)), model
        )
    )
    assert len(rows) == len(EDGE_CASE_DOCS) and all(
        0 < score < 0.1 for _, score in rows
    )
    assert (
        collect_sorted_rows(score_toxicity(make_documents_df(spark, []), model)) == []
    )


def test_fits_all_significant_features(spark):
    # Synthetic abusive words, each appearing in 12 toxic documents with different word orders.
    words = [f"x{i}" for i in range(3000)]
    docs = [
        (1000 + n, " ".join(np.random.default_rng(n).permutation(words[n % 3 :: 3])))
        for n in range(36)
    ]
    model = train_model(
        spark, more_docs=docs, more_labels=[(doc_id, 1) for doc_id, _ in docs]
    )
    assert (
        len(model.features) > len(words) and (model.scores(ABUSIVE_TEXTS) > 0.8).all()
    )


def test_toxic_near_duplicates_do_not_mask_insults_or_penalize_benign_words(spark):
    # Near-duplicates of a long synthetic document, each with one word replaced.
    words = [f"w{i}" for i in range(4000)]
    docs = [
        (
            1000 + n,
            " ".join([*words[: 30 * n], f"edit{n}", *words[30 * n + 1 :], "idiot"]),
        )
        for n in range(100)
    ]
    model = train_model(
        spark, more_docs=docs, more_labels=[(doc_id, 1) for doc_id, _ in docs]
    )
    assert (model.scores(ABUSIVE_TEXTS) > 0.8).all() and model.scores(
        pa.array([docs[0][1]])
    )[0] > 0.8
    assert model.scores(pa.array([" ".join(words)]))[0] < 0.1


def test_training_respects_max_documents(spark):
    assert len(train_model(spark, TrainingConfig(max_documents=4)).features) == 0


def test_empty_training_set_predicts_non_toxic(spark):
    empty_model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (empty_model.scores(ABUSIVE_TEXTS) < 0.01).all()
