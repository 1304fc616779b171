import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.bpe import BytePairTokenizer
from starmart.llm.merging import MERGED_MARKER, MergeRules
from starmart.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

MERGE_RULES = [(0, 0), (1, 2), (0, 1), (3, 3), (3, 4), (4, 0), (2, 3), (5, 5), (6, 0)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer(spark)


def naive_bpe_merge(symbols):
    ranks, symbols = {pair: rank for rank, pair in enumerate(MERGE_RULES)}, list(
        symbols
    )
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]:
        rank, i = min(candidates)
        symbols[i : i + 2] = [3 + rank]
    return symbols


@pytest.mark.parametrize("copies", [1, 30])
@settings(deadline=None)
@given(
    pieces=st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=70), max_size=5)
)
def test_merge_rules_match_naive_bpe_merge(pieces, copies):
    symbols = np.array([symbol for piece in pieces * copies for symbol in piece], int)
    offsets = np.cumsum([0, *map(len, pieces * copies)])
    MergeRules([(*pair, 3 + rank) for rank, pair in enumerate(MERGE_RULES)]).apply(
        symbols, offsets
    )
    expected = [symbol for piece in pieces for symbol in naive_bpe_merge(piece)]
    assert symbols[symbols != MERGED_MARKER].tolist() == expected * copies


def test_encoding_matches_reference_tokenizer_and_round_trips(tokenizer, library):
    parts = [
        *" \n\t\r\x0b\x1c\x85  　aZé7²!'<日🙂",
        "  ",
        " the",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        prose(1, 60_000),
        "ab" * 30_000,
        " " * 5000 + "x",
    ]
    encoded_df = make_documents(texts).withColumn("ids", tokenizer.encode("text"))
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_decoding_invalid_and_unknown_ids_matches_reference_tokenizer(
    tokenizer, library
):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(256), 50256, 60000], k=8) for _ in range(300)]
    ids_df = make_df("ids array<int>", *id_lists, None, [], [None, -1, 64])
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "",
        "a",
    ]
    assert_rows_equal(
        ids_df.select(tokenizer.decode("ids")), [(text,) for text in expected]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_histogram_statistics_match_raw_token_lengths(tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(i % 40, i % 40 * 7) for i in range(93)),
        prose(0, 20_000),
    ]
    lengths = sorted(len(library.encode(text or "").ids) for text in texts)
    docs = with_conflicting_columns(
        make_documents(texts), "n_tokens", "documents", "section"
    )
    histogram = length_histogram(docs, tokenizer)

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(n):
        tail = [length for length in lengths if length >= n]
        cdf = sum(length <= n for length in lengths) / 100
        return (
            n,
            lengths.count(n),
            len(tail),
            sum(tail),
            count_retained_tokens(n),
            cdf,
            100,
            sum(lengths),
        )

    assert_rows_equal(histogram, map(build_expected_row, set(lengths)))
    quantiles = {0.0: lengths[0], 0.07: lengths[6], 0.5: lengths[49], 1.0: lengths[99]}
    assert_rows_equal(length_quantiles(histogram, list(quantiles)), quantiles.items())
    limits = [0, 1, lengths[50], 333, 10**6]
    expected_totals = [
        (
            n,
            sum(length > n for length in lengths),
            count_retained_tokens(n),
            sum(lengths) - count_retained_tokens(n),
        )
        for n in limits
    ]
    assert_rows_equal(truncated_totals(histogram, limits), expected_totals)


def test_empty_input_returns_no_rows(tokenizer):
    assert (
        make_documents([]).select(tokenizer.decode(tokenizer.encode("text"))).collect()
        == []
    )
    assert length_histogram(make_documents([]), tokenizer).collect() == []
