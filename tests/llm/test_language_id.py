"""Tests for the byte-level network and language identification on held-out texts."""

import numpy as np
import pytest

from milepost.llm.byte_network import ByteNetwork, to_byte_windows, train_network
from milepost.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.builders import (
    SYLLABLES,
    to_multiset,
    documents,
    make_edge_case_rows,
    make_text,
    table,
    with_conflicting_columns,
)

LABELLED_ROWS = [
    (make_text(seed, 60, language), language)
    for seed in range(40)
    for language in SYLLABLES
]
INVALID_ROWS = [
    (None, "null text"),
    ("123", "no letter"),
    (make_text("unlabelled"), None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(
            table(spark, "text lang", LABELLED_ROWS + INVALID_ROWS)
        ),
        60,
        steps=120,
    )


def test_predicts_language_of_held_out_texts(spark, model):
    languages = [*SYLLABLES] * 30
    rows = [
        (doc_id, make_text(-doc_id, 5 + doc_id, language).title())
        for doc_id, language in enumerate(languages)
    ]
    assert model.languages == tuple(SYLLABLES)
    assert to_multiset(
        identify_languages(documents(spark, rows), model), "doc_id", "lang_pred"
    ) == to_multiset(enumerate(languages))


def test_prediction_uses_full_text_and_scores_by_language_share(spark, model):
    prefix = make_text(1, 3000, "xb")
    body = make_text(2, 9000, "xa")
    (row,) = identify_languages(
        documents(spark, [(1, f"{prefix} {body}")]), model
    ).collect()
    assert (row.lang_pred, row.score) == (
        "xa",
        pytest.approx(len(body) / len((prefix + body).encode()), abs=0.03),
    )


def test_edge_case_rows_without_letters_are_undetermined(spark, model):
    rows = make_edge_case_rows()
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    expected = [
        (doc_id, *[not any(map(str.isalpha, text or ""))] * 2, True)
        for doc_id, text in rows
    ]
    assert to_multiset(
        predictions_df.selectExpr(
            "doc_id", "lang_pred = 'und'", "score = 0", "score <= 1"
        )
    ) == to_multiset(expected)


def test_model_is_independent_of_row_order_and_round_trips_through_json(spark, model):
    retrained_model = train_language_model(
        table(spark, "text lang", LABELLED_ROWS[::-1]).repartition(5), 60, steps=120
    )
    assert (
        LanguageModel.from_json(retrained_model.to_json()).to_json() == model.to_json()
    )


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0.0)), ([("only", "xa")] * 2, ("xa", 1.0))]
)
def test_trains_with_zero_or_one_language(spark, labelled, expected):
    model = train_language_model(table(spark, "text lang", labelled), steps=2)
    assert to_multiset(
        identify_languages(documents(spark, [(1, "text")]), model)
    ) == to_multiset([(1, *expected)])


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = LanguageModel(
        model.languages, ByteNetwork(*map(np.zeros_like, model.network))
    )
    assert (
        identify_languages(documents(spark, [(1, "text")]), zero_weight_model)
        .first()
        .lang_pred
        == "xa"
    )


def test_gradients_match_finite_differences_and_filter_padding_stays_zero():
    texts = [make_text(seed, 40).encode()[:128] for seed in range(4)]
    labels = np.array([0, 1, 2, 1])
    network = ByteNetwork(
        *[
            weights.astype(float)
            for weights in train_network(texts, labels, (2, 4), 3, steps=3)
        ]
    )
    windows = to_byte_windows(texts)
    assert not network.filters[2:, :, :3].any() and network.filters[:, :, 3:].all()

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(4), labels]).mean()

    for weights, gradient in zip(
        network, network.gradients(windows, labels), strict=True
    ):
        index = np.unravel_index(np.abs(gradient[:2]).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        if weights is network.embeddings:
            index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )
