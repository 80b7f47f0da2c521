"""Token ids of many texts from those of their distinct pieces.

Texts are cut into pieces that a tokenizer treats independently. Each distinct piece is
encoded once and remembered for the following batches of the same worker; the ids of whole
texts are then put together with array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Pieces remembered per worker process before the memory is emptied (about 100 bytes each).
REMEMBERED = 600_000
#: New pieces encoded at a time, since encoding needs far more memory than its result.
TOGETHER = 20_000


class Remembered:
    """Values by piece. ``encode`` maps new pieces to all their values and each one's number."""

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], kind: type = np.int32,
                 limit: int = REMEMBERED):
        self.encode = encode
        self.limit = limit
        self.kind = np.dtype(kind)
        self.known: dict = {}

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The values of all pieces in order, and the number of values of each piece."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if not distinct:
            return np.zeros(0, self.kind), np.zeros(0, np.int64)
        if len(self.known) > self.limit:
            self.known.clear()
        new = [x for x in distinct if x not in self.known]
        for at in range(0, len(new), TOGETHER):
            some = new[at:at + TOGETHER]
            values, counts = self.encode(some)
            data = np.ascontiguousarray(values, self.kind).tobytes()
            ends = (np.cumsum(counts) * self.kind.itemsize).tolist()
            for piece, a, b in zip(some, [0, *ends], ends, strict=False):
                self.known[piece] = data[a:b]
        parts = [self.known[x] for x in distinct]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // self.kind.itemsize
        flat = np.frombuffer(b"".join(parts), self.kind)
        which = np.asarray(coded.indices)
        return gather(flat, np.cumsum(sizes) - sizes, sizes, which), sizes[which]


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray):
    """The stretches ``which`` of ``flat``, one after the other."""
    counts = sizes[which]
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts[which] - ends + counts, counts)]
