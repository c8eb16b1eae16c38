"""Bit planes against plain arrays."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from chainlens.llm.wavelet import WaveletMatrix


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2000), st.sampled_from([1, 2, 50, 49408, 1 << 20]), st.integers(0, 99))
def test_answers_equal_those_of_the_array(size, top, seed):
    rng = np.random.default_rng(seed)
    numbers = rng.integers(0, top, size)
    matrix = WaveletMatrix.build(numbers)
    assert (matrix.numbers() == numbers).all()
    places = rng.integers(0, size, 20) if size else []
    assert (matrix.access(places) == numbers[np.asarray(places, int)]).all()
    start, stop = sorted(rng.integers(0, size + 1, 2).tolist())
    for number in [*numbers[:3].tolist(), top, 0]:
        assert matrix.count(number) == (numbers == number).sum()
        assert matrix.find(number, start, stop).tolist() == (start + np.flatnonzero(numbers[start:stop] == number)).tolist()


def test_planes_take_about_as_many_bits_as_the_largest_number():
    matrix = WaveletMatrix.build(np.arange(100_000) % 50_000)
    assert (matrix.planes.nbytes + matrix.ranks.nbytes) * 8 / 100_000 == pytest.approx(17, abs=0.2)
