"""Main text of web pages by the maximum-scoring subsequence.

A page is a sequence of tags and words. Words score positive where their surroundings look
like those of article text, negative where they look like menus or footers, and tags score
negative. The contiguous region with the highest sum is the content; one scan finds it. The
weights come from labelled pages: those that mark their own content as ``<article>`` or
``<main>``. Parts that never belong to an article, such as scripts, forms, adverts and
reader comments, are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = re.compile(r"\s+")
#: Elements without content and elements that do not interrupt a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never article text.
SKIPPED = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object option script "
    "select style svg template textarea title".split()
)
#: Words in class, id or role that mark a part as something else than the article.
FOREIGN = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer"
    r"|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar"
    r"|social|sponsor\w*|subscribe|toolbar)(?:$|[-_ ])",
    re.IGNORECASE,
)
CONTENT = frozenset(["article", "main"])
#: An open paragraph ends where one of these begins; a list item ends at the next.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
    "main nav ol p pre section table ul".split()
)


class Page(HTMLParser):
    """The blocks of a page: text, features of its surroundings, tags before it, and flags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset, bool]] = []
        self.blocks: list[tuple[str, frozenset, int, bool, bool]] = []
        self.parts: list[str] = []
        self.tags = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts = []
        if text:
            around = frozenset().union(*(names for _, names, _ in self.open))
            skipped = any(foreign for _, _, foreign in self.open)
            inside = any(tag in CONTENT for tag, _, _ in self.open)
            self.blocks.append((text, around, 0 if skipped else self.tags, skipped, inside))
            if not skipped:
                self.tags = 0

    def _count_tag(self) -> None:
        """Count a tag for the next block, unless it belongs to a skipped part."""
        self.tags += not any(foreign for _, _, foreign in self.open)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID and tag != "hr":
            self._count_tag()
            return
        inline = tag in INLINE
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        foreign = tag in SKIPPED or bool(marks and FOREIGN.search(marks))
        foreign |= tag == "header" and not any(t in CONTENT for t, _, _ in self.open)
        if not inline or foreign:
            self.end_block()
        if tag in ENDS_PARAGRAPH:
            self._close("p", ENDS_PARAGRAPH - {"p"})
        if tag == "li":
            self._close("li", frozenset(["ul", "ol", "menu"]))
        if not foreign:
            self._count_tag()
        if tag != "hr":
            names = frozenset() if inline else frozenset([tag, *(f"{tag}.{m}" for m in marks.lower().split())])
            self.open.append((tag, names, foreign))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._count_tag()
        if tag not in INLINE:
            self.end_block()
        self._close(tag, CONTENT | {"body"} if tag in INLINE or tag == "p" else frozenset())

    def _close(self, tag: str, within: frozenset) -> None:
        """Close the innermost open ``tag``, unless an element of ``within`` lies between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if any(foreign for _, _, foreign in self.open[i:]):
                    self.end_block()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def best_region(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the contiguous region with the highest sum (empty if none is positive)."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best region, one a line; empty if a page has no such text."""
    blocks = Page(html or "").blocks
    scores = []
    for text, around, tags, skipped, _ in blocks:
        word = np.clip(1.0 + sum(weights.get(x, 0.0) for x in around), -3.0, 3.0)
        scores.append(0.0 if skipped else word * (text.count(" ") + 1) - weights.get("<tag>", 0.1) * tags)
    start, end = best_region(np.array(scores))
    return "\n".join(b[0] for b in blocks[start:end] if not b[3])


def train(pages: DataFrame, n_pages: int = 2000) -> dict[str, float]:
    """Weights of surroundings and tags from the pages that mark their own content.

    At most ``n_pages`` pages are read, those with the smallest hash of their ``page_id``.
    A surrounding's weight says how much likelier than other words its words lie inside the
    marked content (in log-odds), and the tag's how much denser tags are outside it. Parts
    that are always left out teach nothing. Without labelled pages all words count alike.
    """

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for html in batch["html"]:
                blocks = Page(html).blocks
                if any(b[4] for b in blocks):
                    for text, around, tags, skipped, inside in blocks:
                        if skipped:
                            continue
                        n_words = text.count(" ") + 1
                        rows += [(x, inside, n_words) for x in around] + [("<tag>", inside, tags), ("<word>", inside, n_words)]
            yield pd.DataFrame(rows, columns=["name", "inside", "n"])

    found = (
        pages.where("html is not null").select("html", F.xxhash64("page_id").alias("at"))
        .orderBy("at", "html").limit(n_pages).select("html").repartition(8)
        .mapInPandas(emit, "name string, inside boolean, n long")
        .groupBy("name")
        .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n"))
        .where("n >= 50 or name like '<%'")
        .orderBy(F.desc("n"), "name")
        .limit(5000)
        .collect()
    )
    counts = {r.name: (r.inside, r.n - r.inside) for r in found}
    inside, outside = counts.pop("<word>", (0, 0))
    tags = counts.pop("<tag>", (0, 0))
    if not inside:
        return {}
    usual = (inside + 10) / (inside + outside + 20)
    odds = {
        name: float(np.log((a + 10 * usual) / (b + 10 * (1 - usual))) - np.log(usual / (1 - usual)))
        for name, (a, b) in counts.items()
    }
    # Where few words lie outside the marked content, tags count as equally dense there.
    density = (sum(tags) + 1) / (inside + outside)
    denser = np.log((tags[1] + 10 * density) / (outside + 10)) - np.log((tags[0] + 10 * density) / (inside + 10))
    return odds | {"<tag>": float(np.clip(denser, 0.1, 1.0))}


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of the whole page, one row per page.

    Character references are decoded, white space inside a block becomes one blank, and
    blocks follow each other on lines of their own. A null or empty page, or one without
    article text, gives an empty text. Other columns are not read.
    """

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(x, weights) for x in batch["html"]])

    return pages.select("page_id", "url", "html").mapInPandas(
        emit, "page_id long, url string, text string"
    )
