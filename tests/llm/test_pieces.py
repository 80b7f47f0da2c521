"""Values of distinct pieces are remembered, and found without much memory at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from invoice_marts.llm.pieces import TOGETHER, Remembered


def test_new_pieces_are_encoded_in_bounded_groups():
    groups = []

    def encode(new):
        groups.append(len(new))
        counts = np.array([int(x) % 3 for x in new])
        return np.repeat(np.array([int(x) for x in new]), counts), counts

    pieces = [str(i) for i in range(2 * TOGETHER + 5)] + ["7", "5"]
    values, counts = Remembered(encode)(pa.array(pieces))
    assert max(groups) <= TOGETHER and sum(groups) == 2 * TOGETHER + 5
    assert counts.tolist() == [int(x) % 3 for x in pieces]
    assert values.tolist() == [int(x) for x in pieces for _ in range(int(x) % 3)]
