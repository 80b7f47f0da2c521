"""Fingerprints: equal texts agree, edits lower the likeness, and every document meets its next."""

from __future__ import annotations

import hashlib
import random

import pytest

from invoice_marts.llm import fingerprints as fp


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlué", k=rng.randrange(1, 9))) for _ in range(n))


def test_likeness_falls_with_edits():
    rng = random.Random(1)
    text = prose(rng, 8000)
    words = text.split(" ")
    few = " ".join(w if rng.random() > 0.01 else "new" for w in words)
    many = " ".join(w if rng.random() > 0.1 else "new" for w in words)
    moved = " ".join(w for i in range(0, 8000, 40) for w in words[i + 20:i + 40] + words[i:i + 20])
    near = [fp.likeness(fp.fingerprint(text), fp.fingerprint(t)) for t in (text, few, many, prose(rng, 8000))]
    assert near[0] == 1 > near[1] > near[2] > near[3] and near[1] > 0.6 and near[3] < 0.1
    assert fp.likeness(fp.fingerprint(text[:20_000]), fp.fingerprint(text[10_000:20_000] + text[:10_000])) < 0.75
    assert fp.likeness(fp.fingerprint(text), fp.fingerprint(moved)) > 0.3
