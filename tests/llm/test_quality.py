import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import convnet
from starmart.llm.convnet import CHUNK_OVERLAP, PADDING_ID, Chunks
from starmart.llm.learning import sample_labelled_docs
from starmart.llm.quality import QualityClassifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, make_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed, count):
    # The corrupted texts are synthetic test data.
    tokens = words(seed, count)
    return [
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * count),
    ][seed % 3]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        (prose if i % 2 else junk)(i, 40 + i) for i in range(240)
    ] + EDGE_CASE_TEXTS
    labels = [(i, i % 2) for i in range(240)] + [
        (1, 1),
        (240, 0),
        (241, None),
        (None, 1),
        (999, 0),
    ]
    return QualityClassifier.fit(
        make_documents(texts), make_df(LABEL_SCHEMA, *labels), steps=150
    )


def test_chunks_overlap_and_cover_every_byte():
    texts = [prose(n, 400)[:n] for n in (0, 1, 230, 255, 256, 257, 496, 497, 1500)]
    chunks = Chunks.covering(pa.array(["unused", *texts])[1:])
    for text, text_chunks in zip(
        texts, np.split(chunks.symbols, chunks.offsets[1:-1]), strict=True
    ):
        reassembled = np.concatenate(
            [text_chunks[0], text_chunks[1:, CHUNK_OVERLAP:].ravel()]
        )
        assert bytes(reassembled[reassembled != PADDING_ID].tolist()) == text.encode()
        assert (
            text_chunks[:-1, -CHUNK_OVERLAP:] == text_chunks[1:, :CHUNK_OVERLAP]
        ).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: value.shape for name, value in convnet.init_weights(rng).items()}
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    chunks = Chunks.covering(pa.array([prose(0, 150), "", junk(0, 9)]))
    labels = np.array([1, 0, 0])

    def compute_loss(name, delta):
        probabilities = convnet.probabilities(
            weights | {name: weights[name] + delta}, chunks
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in convnet.compute_gradients(weights, chunks, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(
            central_difference, rel=1e-4, abs=1e-14
        )


def test_filter_drops_junk_and_keeps_prose_on_held_out_texts(classifier):
    texts = [(prose if i % 2 else junk)(i, 60 + i % 200) for i in range(1000, 1100)]
    filtered_df = classifier.keep(
        with_conflicting_columns(make_documents(texts), "score", "label")
    )
    assert_rows_equal(
        filtered_df, [(i, texts[i], "mine", "mine") for i in range(1, 100, 2)]
    )


def test_score_uses_full_text_and_handles_edge_cases(classifier):
    long_prose = prose(5, 100_000)
    texts = [long_prose, long_prose, prose(5, 1000) + junk(3, 20_000), *EDGE_CASE_TEXTS]
    rows = make_documents(texts).select("doc_id", classifier.score("text")).collect()
    clean, duplicate, corrupted, null, empty, *other_scores = (
        score for _, score in sorted(rows)
    )
    assert clean == duplicate > 0.9 and corrupted < 0.1 and null == empty
    assert all(0 <= score <= 1 for score in [null, *other_scores])


def test_score_defaults_to_half_without_labels():
    untrained = QualityClassifier.fit(make_documents([]), make_df(LABEL_SCHEMA))
    assert_rows_equal(
        make_documents(["x", None]).select(untrained.score("text")), [(0.5,), (0.5,)]
    )
    assert untrained.keep(make_documents([])).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning():
    docs = make_documents(map(str, range(50)))
    labels = make_df(LABEL_SCHEMA, *((i, 1) for i in range(500)))
    sample = sample_labelled_docs(docs, labels, "quality", 20).collect()
    assert len(sample) == 20
    assert_rows_equal(
        sample_labelled_docs(docs.union(docs).repartition(3), labels, "quality", 20),
        sample,
    )


def test_save_and_load_preserve_scores(spark, tmp_path):
    path = str(tmp_path / "model.json")
    docs = make_documents(EDGE_CASE_TEXTS)
    labels = make_df("doc_id bigint, quality int", (1, 0), (4, 1))
    trained = QualityClassifier.fit(docs, labels, steps=10)
    trained.save(spark, path)
    scores_df = docs.select(
        trained.score("text"), QualityClassifier.load(spark, path).score("text")
    )
    assert all(before == after != 0.5 for before, after in scores_df.collect())
