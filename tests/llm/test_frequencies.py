"""Test that key totals are exact for any number of hops and that bucket fan-in is bounded."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from frostlane.llm.frequencies import Route, totals


@pytest.mark.parametrize("fan_out, hops", [(64, 1), (6, 2), (3, 3)])
def test_each_block_receives_exact_key_totals(spark, fan_out, hops):
    rng = np.random.default_rng(3)
    key_pool = rng.integers(2**64, size=2000, dtype=np.uint64)
    hot_keys = np.array([0, 2**64 - 1], np.uint64)
    blocks = {
        n: np.union1d(rng.choice(key_pool, 20 * n), hot_keys)
        for n in range(23)
        if n != 7
    }
    expected = Counter()
    for block, keys in blocks.items():
        expected.update(dict.fromkeys(keys.tolist(), block + 1))

    route = Route.between(23, fan_out)
    requests = [
        route.ask(n, keys, np.full(len(keys), n + 1)) for n, keys in blocks.items()
    ]
    responses = route.answer(
        spark.createDataFrame(pa.concat_tables(requests))
    ).toArrow()
    for block, keys in blocks.items():
        actual = totals(responses.filter(pc.field("asker") == block))
        assert actual.tolist() == [expected[key] for key in keys.tolist()]
    assert route.hops == hops
    assert max(Counter(responses["bucket"].to_pylist()).values()) <= fan_out


def test_request_rows_stay_packed_with_millions_of_blocks():
    keys = np.unique(
        np.random.default_rng(4).integers(2**64, size=1_000_000, dtype=np.uint64)
    )
    route = Route.between(12_000_000, 16_384)
    assert route == Route(3465, 2)
    assert len(route.ask(11_999_999, keys, np.ones(len(keys)))) == 3465


def test_rejects_fan_out_below_two():
    assert Route.between(1, 2) == Route(1, 1)
    with pytest.raises(ValueError):
        Route.between(2, 1)
