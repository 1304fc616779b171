import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import mixing
from starmart.llm.groups import uniform
from starmart.llm.mixing import Mix, weight_round_robin, weight_by_name, word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_rows_equal, get_final_plan, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["B"] * 1500 + ["a"] * 300 + ["b"] * 20 + ["é"] * 250 + [None] * 400
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1.2)), name)
        for i, name in enumerate(sources)
    ]
    return with_conflicting_columns(
        make_df(DOCUMENT_SCHEMA, *rows), "size", "copies", "row", "stratum", "col"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return Mix.plan(docs, weight_round_robin([1, 2, 3]))


def test_word_count_splits_on_ascii_whitespace():
    counts_df = make_documents([*EDGE_CASE_TEXTS, "w " * 200_000]).select(
        "doc_id", word_count("text")
    )
    assert_rows_equal(counts_df, enumerate([0, 0, 0, 1, 4, 3, 200_000]))


def test_allocation_redistributes_excess_and_approximates_word_targets(mix):
    allocation_pdf = (
        mix.allocation().fillna("~").toPandas().eval("taken = size * copies")
    )
    sources = allocation_pdf.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    weights, capped = dict(zip(["B", "a", "b", "é", "~"], [1, 2, 3, 1, 2])), {}
    for _ in weights:
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        words_per_weight = (
            sources["size"].sum() - sum(capped.values())
        ) / uncapped_weight
        capped = {
            s: 3 * size
            for s, size in sources["size"].items()
            if 3 * size < weights[s] * words_per_weight
        }
    targets = {
        name: capped.get(name, weight * words_per_weight)
        for name, weight in weights.items()
    }
    assert "b" in capped and sources["target"].to_dict() == pytest.approx(targets)
    assert sources["taken"].to_dict() == pytest.approx(targets, rel=0.03)
    assert allocation_pdf["copies"].between(0, 3).all()


def test_each_stratum_selects_fixed_size_sample_by_lowest_odds_ratio(mix):
    draw = uniform(F.col("doc_id"), F.col("size"), F.lit(0)).alias("draw")
    rows = mix.allocation().select("*", draw).where("size > 0").collect()
    for stratum in mix.strata.where("words > 0 AND fraction > 0").collect():
        members = [
            r for r in rows if (r.source, r.size.bit_length() - 1) == stratum.stratum
        ]
        fraction, weighted_mean_size = (
            stratum.fraction,
            sum(row.size**2 for row in members) / stratum.words,
        )
        probs = {
            r: fraction
            + min(fraction, 1 - fraction) * (r.size / weighted_mean_size - 1)
            for r in members
        }
        assert sum(r.size * probs[r] for r in members) == pytest.approx(
            fraction * stratum.words
        )
        members.sort(key=lambda r: r.draw / (1 - r.draw) / (probs[r] / (1 - probs[r])))
        extra_copies = [row.copies - stratum.whole_copies for row in members]
        assert extra_copies == [1] * stratum.sample_size + [0] * (
            len(members) - stratum.sample_size
        )


def test_apply_replicates_full_rows_without_python_udfs(mix, docs):
    mixed_df = mix.apply(docs)
    copies = Counter(dict(mix.allocation().select("doc_id", "copies").collect()))
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df, [row for row in docs.collect() for _ in range(copies[row.doc_id])]
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(mix.allocation()))


def test_allocation_is_reproducible_when_strata_exceed_broadcast_limit(
    mix, docs, monkeypatch
):
    expected = mix.allocation().collect()
    monkeypatch.setattr(mixing, "_BROADCAST_MEGABYTES", 0)
    assert_rows_equal(
        Mix.plan(docs.repartition(5), weight_round_robin([1, 2, 3])).allocation(),
        expected,
    )


def test_keeps_edge_case_rows_and_drops_sources_without_words_or_weight():
    retained_rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, None, "x"),
    ]
    docs = make_df(
        DOCUMENT_SCHEMA, *retained_rows, (3, "", "wordless"), (4, "d " * 99, "unlisted")
    )
    weight_fn = weight_by_name({"x": 1, None: 1, "wordless": 5})
    assert_rows_equal(Mix.plan(docs, weight_fn).apply(docs), retained_rows * 3)


def test_empty_input_returns_empty_allocation():
    assert (
        Mix.plan(make_df(DOCUMENT_SCHEMA), weight_round_robin([1]))
        .allocation()
        .isEmpty()
    )
