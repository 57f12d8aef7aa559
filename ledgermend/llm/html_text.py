"""Main text of web pages: block rules in two passes.

A page is cut into blocks at block-level tags. Parts that the page itself sets aside are left out first: menus,
footers, sidebars, notices, adverts, forms and reader comments. The first pass then decides what it can: blocks made
of links are boilerplate, long blocks with enough stop words are text. The second pass gives each undecided block,
short or in words that no stop-word list knows, the label of its nearest decided neighbour; at equal distance text
wins. Parts set aside are no neighbours, so a short line next to a menu or footer follows the text it belongs to.

Where a page marks its article (``article`` or ``main``), that is one more hint: only blocks in it can be text.

Defined results: null or empty pages, and pages without text, give an empty string; markup that is cut
off or badly nested is read as far as it goes; repeated rows are extracted alike; no length is capped.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a about after all also an and are as at be because been but by can for from had has have he her his how i if in
into is it its more not of on one or our she so some than that the their them then there they this to was we were
what when which who will with would you your
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus
pour qu que qui sa se ses son sont sur un une vous
aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat
ich im ist kann mit nach nicht noch nur oder sein sich sie sind so über um und uns von vor war was wie wir zu zum
zur
al como con cuando del desde donde el ella en era es esta este fue ha hay la las lo los más muy no nos o para pero
por porque se ser si sin sobre su sus también una y ya
""".split())

# Elements that a page sets aside from its main text.
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
# Words in class and id attributes that name such parts.
BOILERPLATE_NAMES = frozenset("""
ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
discussion disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promotion related
replies reply share sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
HIDDEN_TAGS = frozenset("""
script style head title noscript template svg math iframe object canvas audio video select option textarea button
""".split())
BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CONTAINERS = (BLOCK_TAGS - {"p", "li", "dd", "dt", "tr", "hr"}) | HIDDEN_TAGS | {"span"}
_NAME_PARTS = re.compile(r"[^a-z0-9]+")

LONG_BLOCK = 70
MIN_STOP_SHARE = 0.10
MAX_LINK_SHARE = 0.5


class _Blocks(HTMLParser):
    """Collects ``[text, link characters, in boilerplate, in article]`` per block, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]  # tag, boilerplate, article, hidden
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            _, boilerplate, article, _ = self.open[-1]
            self.blocks.append((text, self.linked, boilerplate, article))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
            self.in_link = self.in_link and tag not in ("p", "li")
        if tag == "a":
            self.in_link = True
        elif tag in ("br", "td", "th", "img"):
            self.pieces.append(" ")
        if tag in _CONTAINERS and tag not in VOID_TAGS:
            _, boilerplate, article, hidden = self.open[-1]
            given = dict(attrs)
            names = _NAME_PARTS.split(f"{given.get('class') or ''} {given.get('id') or ''}".lower())
            aside = (
                tag in BOILERPLATE_TAGS
                or (tag == "header" and not article)
                or (given.get("role") or "").lower() in BOILERPLATE_ROLES
                or (tag not in ("body", "html", "main") and not BOILERPLATE_NAMES.isdisjoint(names)
                    and not (tag == "article" and not article and "comment" not in names))
            )
            hide = tag in HIDDEN_TAGS or "hidden" in given
            if tag == "span" and not (aside or hide):
                return
            if tag == "span":
                self._end_block()
            self.open.append((tag, boilerplate or aside, article or tag in ("article", "main"), hidden or hide))

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
        elif tag in VOID_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "a":
            self.in_link = False
        elif tag in _CONTAINERS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    self._end_block()
                    del self.open[depth:]
                    break

    def handle_data(self, data):
        if not self.open[-1][3]:
            self.pieces.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def read(self, html: str) -> list[tuple[str, int, bool, bool]]:
        self.feed(html)
        self.close()
        self._end_block()
        return self.blocks


def _first_pass(text: str, linked: int) -> bool | None:
    """True for text, False for boilerplate, None if undecided."""
    if linked > MAX_LINK_SHARE * len(text):
        return False
    words = text.lower().split()
    stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)
    return True if len(text) >= LONG_BLOCK and stops >= MIN_STOP_SHARE * len(words) else None


def _nearest(labels: list[bool | None]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; with none decided all are text."""
    n = len(labels)
    best: list[tuple[int, bool]] = [(n + 1, True)] * n
    for order in (range(n), range(n - 1, -1, -1)):
        last = None
        for i in order:
            if labels[i] is not None:
                last = i
            if last is not None:
                best[i] = min(best[i], (abs(i - last), not labels[last]))
    return [distance > n or not boilerplate for distance, boilerplate in best]


def main_text(html: str | None) -> str:
    """The main text of one page, one line per block."""
    if not html:
        return ""
    blocks = [(text, linked, article) for text, linked, aside, article in _Blocks().read(html) if not aside]
    marked = any(article for _, _, article in blocks)
    blocks = [block for block in blocks if block[2] or not marked]
    labels = [_first_pass(text, linked) for text, linked, _ in blocks]
    # Links are part of a marked article's text, so there they say nothing about their neighbours.
    near = _nearest([label or None for label in labels] if marked else labels)
    return "\n".join(block[0] for block, label, follows in zip(blocks, labels, near, strict=True)
                     if (follows if label is None else label))


def text_column(html: Column) -> Column:
    """The main text of a column of pages."""

    def rows(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in html], type=pa.string())

    return F.arrow_udf(rows, returnType=StringType()).asNondeterministic()(html)


def extract_pages(spark: SparkSession, source: str) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    pages = spark.read.parquet(f"{source}/pages.parquet")
    texts = pages.select("page_id", "url", text_column(F.col("html").cast("string")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
