import random

import numpy as np
import pytest

from starmart.llm.ordinal import OrdinalRegression, SparseMatrix
from starmart.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
# The toxic words are synthetic test data.
TOXIC_WORDS = ["grumfy", "zorblat", "snivvic", "quogg", "flurch", "yaxxer"]


def graded_text(seed):
    """Generate a text with ``seed % 4`` toxic words; that count is its toxicity grade."""
    rng = random.Random(seed)
    tokens = words(seed, rng.randint(5, 150)) + rng.sample(TOXIC_WORDS, seed % 4)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents([*map(graded_text, range(400)), *EDGE_CASE_TEXTS])
    labels = [(i, i % 4) for i in range(400)] + [
        (3, 3),
        (400, 0),
        (401, None),
        (None, 3),
    ]
    return ToxicityModel.fit(
        with_conflicting_columns(docs, "label", "term"), make_df(LABEL_SCHEMA, *labels)
    )


def test_ordinal_regression_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 1.0, 3.0])
    thresholds = np.array([0.5, 1.5, 4.0])
    dense = (rng.random((8000, 4)) < 0.3).astype(float)
    grades = ((dense @ weights + rng.logistic(size=8000))[:, None] > thresholds).sum(
        axis=1
    )
    features = SparseMatrix(*dense.nonzero(), dense[dense > 0], 8000)
    fitted = OrdinalRegression.fit(features, 4, grades, penalty=1.0)
    assert fitted.weights == pytest.approx(weights, abs=0.15)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.15)


def test_predicts_correct_grade_for_held_out_texts(model):
    docs = make_documents(map(graded_text, range(1000, 1100)))
    for doc_id, prediction in docs.select("doc_id", model.assess("text")).collect():
        assert prediction.grade == doc_id % 4 == round(prediction.severity)
        assert sum(prediction.probabilities) == pytest.approx(1)
        assert prediction.severity == pytest.approx(
            np.dot(prediction.probabilities, range(4))
        )


def test_filter_detects_toxic_words_in_any_position_or_case_and_keeps_clean_texts(
    model,
):
    clean_texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), "same", "same"]
    toxic_texts = [
        prose(0, 100_000) + " quogg",
        "«GRUMFY»,zorblat!",
        "the yaxxers' snivvicness",
    ]
    filtered_df = model.keep(
        with_conflicting_columns(make_documents(clean_texts + toxic_texts), "severity")
    )
    assert_rows_equal(
        filtered_df, [(i, text, "mine") for i, text in enumerate(clean_texts)]
    )


def test_saved_model_preserves_predictions_and_rejects_overwrite(
    spark, model, tmp_path
):
    path = str(tmp_path / "model.json")
    docs = make_documents([*EDGE_CASE_TEXTS, *map(graded_text, range(8))])
    model.save(spark, path)
    predictions_df = docs.select(
        model.assess("text"), ToxicityModel.load(spark, path).assess("text")
    )
    assert all(before == after for before, after in predictions_df.collect())
    with pytest.raises(FileExistsError):
        model.save(spark, path)


@pytest.mark.parametrize(("labels", "severity"), [([], 0.0), ([(0, 2), (1, 2)], 2.0)])
def test_predicts_constant_severity_with_fewer_than_two_grades(labels, severity):
    docs = make_documents([None, "a b"])
    constant_model = ToxicityModel.fit(docs, make_df(LABEL_SCHEMA, *labels))
    assert_rows_equal(
        docs.select(constant_model.assess("text")["severity"]), [(severity,)] * 2
    )
    assert constant_model.keep(make_documents([])).isEmpty()
