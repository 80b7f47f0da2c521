"""Language, toxicity and main-text models learn from made-up rows and judge held-out ones."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from invoice_marts.llm import language, main_text, toxicity

DOC = "doc_id long, text string, lang string, score double"


def sentence(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_forward_backward_equals_enumeration():
    import itertools

    import numpy as np

    rng = np.random.default_rng(2)
    model = language.Model(["a", "b", "c"])
    model.moves = rng.normal(size=(3, 3))
    scores, lengths = rng.normal(size=(9, 3)), np.array([4, 0, 5])
    want = []
    for start, n in ((0, 4), (4, 5)):
        total = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=n):
            weight = sum(scores[start + t, y] for t, y in enumerate(path))
            weight += sum(model.moves[a, b] for a, b in itertools.pairwise(path))
            for t, y in enumerate(path):
                total[t, y] += np.exp(weight)
        want.append(total / total.sum(axis=1, keepdims=True))
    assert np.allclose(model.marginals(scores, lengths), np.concatenate(want))


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/">Home</a><li>News &amp; more</ul></nav><div class="cookie-notice">We use cookies</div>
<div class=wrap><{tag}><h1>A  title</h1><p>First &lt;b&gt; <b>bold</b> and<br>more&nbsp;text, AT&ampT &eacute;.
<p>Second paragraph of the made-up page goes on for a while.<div class="ad">Buy now</div>
<ul><li>one<li>two</ul><form><input name=x>Search</form></{tag}></div>
<section class="comments"><p>Nice article, I agree with every word of it</section>
<aside>See also</aside><footer>&copy; nobody</footer></body></html>"""
TEXT = "A title\nFirst <b> bold and more text, AT&T é.\nSecond paragraph of the made-up page goes on for a while.\none\ntwo"


def test_menus_inside_the_text_cost_nothing():
    menu = "<nav><ul>" + '<li><a href="#x">part</a></li>' * 200 + "</ul></nav>"
    html = f"<body><div><p>A short lead of the made-up page</p>{menu}<p>{'The long text follows. ' * 30}</p></div></body>"
    text = main_text.main_text(html, {"<tag>": 1.0})
    assert text.split("\n") == ["A short lead of the made-up page", ("The long text follows. " * 30).strip()]


def test_best_region_equals_all_regions():
    rng = random.Random(6)
    for _ in range(200):
        s = [rng.randrange(-5, 6) for _ in range(rng.randrange(12))]
        a, b = main_text.best_region(s)
        assert sum(s[a:b]) == max(sum(s[i:j]) for i in range(len(s) + 1) for j in range(i, len(s) + 1))
