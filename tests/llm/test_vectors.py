"""Exact inner-product search against all pairs, with ties and odd vectors."""

import numpy as np
import pytest

from seasonscope.llm import inner_products


@pytest.mark.parametrize("spread, block", [(0, 4096), (2, 40)])
def test_search_equals_all_pairs(spark, spread, block):
    rng = np.random.default_rng(5)
    vectors = {i: (rng.normal(size=12) * np.exp(spread * rng.normal())).round(1).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}  # copies tie
    odd = {400: None, 401: [1.0, None], 402: [float("nan")] * 12, 403: [], 404: [9.0]}
    df = spark.createDataFrame(list({**vectors, **odd}.items()), "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.float32(np.pad(v, (0, 12 - len(v)))).astype(float)).astype(int)
             for i, v in {**vectors, 403: [], 404: [9.0]}.items()}
    prepared = inner_products.whole_vectors(df)
    found = inner_products.top_inner_products(prepared.where("vec_id % 20 = 0"), prepared, k=5, query_rows=8,
                                              candidate_rows=block).collect()
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert inner_products.top_inner_products(prepared.limit(0), prepared).count() == 0


def test_blocks_of_short_vectors_are_left_out():
    longest = np.array([9.0, 4.0, 4.0, 1.0])
    length, needed = np.array([2.0, 2.0, 2.0, 2.0, 0.0]), np.array([17.0, 8.0, -3.0, -np.inf, 0.0])
    assert inner_products.blocks_in_reach(longest, length, needed).tolist() == [1, 3, 4, 4, 4]
