import numpy as np
import pytest

from shrinkfit.llm.arrays import stable_argsort


@pytest.mark.parametrize("kind", [np.int32, np.uint32, np.int64, np.uint64])
def test_stable_argsort_sorts_wide_keys_without_numpy_argsort(kind, monkeypatch):
    rng = np.random.default_rng(0)
    keys = rng.choice(rng.integers(0, np.iinfo(kind).max, 300, dtype=kind), 2_000)
    expected = np.argsort(keys, kind="stable")
    monkeypatch.delattr(np, "argsort")
    assert stable_argsort(keys).tolist() == expected.tolist()
