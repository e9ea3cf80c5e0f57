"""Counting keys in a buffer that is smaller than the input."""

from collections import Counter as Plain

import numpy as np

from paylake.llm.ppm import Counter


def test_counts_add_up_over_full_buffers():
    keys = np.random.default_rng(1).integers(0, 9, 100).astype(np.uint64)
    counter, found = Counter(7), Plain()
    for part in (keys[:3], keys[3:3], keys[3:80], keys[80:]):
        for distinct, n in counter.add(part):
            found.update(dict(zip(distinct.tolist(), n.tolist())))
    for distinct, n in counter.flush():
        found.update(dict(zip(distinct.tolist(), n.tolist())))
    assert found == Plain(keys.tolist()) and not list(counter.flush())
