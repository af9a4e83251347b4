"""The main text of web pages, from flat blocks judged by a decision tree.

A page is cut into blocks of text at its block-level tags. Each block has a few
plain features: its number of words and share of linked words, the same of its
neighbours, and where it stands (inside the page's article, or inside a part
whose tag or name marks it as menu, footer, advert and the like). A small tree,
trained on the labelled pages below, decides which blocks are main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.tables import read_table

#: Tags that end a block of text. All other tags stand inside one.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section
select summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content HTML reads as raw text up to their end tag, or else to the end of the page; it is no text of the page.
RAW_TAGS = frozenset("script style noscript textarea iframe title".split())
#: Elements whose content is no text of the page.
SKIPPED_TAGS = RAW_TAGS | {"template", "svg"}
#: Elements that close by their own end tag, so that what they hold is known.
NESTING_TAGS = frozenset("""article aside button details dialog div dl fieldset figure footer form header main menu nav ol section
select table ul""".split())
#: Tags and names of the parts around the main text.
MARGIN_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_MARGIN_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|hidden|login|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|recommend\w*|related|replies|respond|share"
    r"|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|main|story|post|entry)(?:[\s_-](?:body|content|text))?(?:$|\s)", re.I)

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>""", re.S)
_UNENDED = re.compile(r"<!--.*|<!\[CDATA\[", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)

INSIDE, NOWHERE, OUTSIDE = 1, 0, -1


@dataclass
class Block:
    text: str
    words: int
    linked: int
    margin: bool
    inside: bool


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of text in order, with references decoded and white space made one space."""
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    stack: list[tuple[str, bool, bool]] = []  # tag, and whether what it holds is margin or article
    at, link, own_margin = 0, False, False
    endless: set[str] = set()  # skipped tags without a further end tag

    def close() -> None:
        text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = len(html.unescape(" ".join(t for t, in_link in parts if in_link)).split())
            _, margin, inside = stack[-1] if stack else ("", False, False)
            found.append(Block(text, len(text.split()), linked, margin or own_margin, inside))
        parts.clear()

    last_end = page.rfind(">")  # beyond it no tag is complete, and looking for one at each "<" would take quadratic time
    while m := (_MARKUP if at <= last_end else _UNENDED).search(page, at):
        parts.append((page[at:m.start()], link))
        at = m.end()
        if m.re is _UNENDED or not m[2]:
            continue
        tag, ends = m[2].lower(), bool(m[1])
        if tag in SKIPPED_TAGS:
            if not ends and not m[3].endswith("/") and tag not in endless:
                over = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                if over:
                    at = over.end()
                elif tag in RAW_TAGS:
                    at = len(page)
                else:
                    endless.add(tag)
        elif tag == "a":
            link = not ends
        elif tag == "br":
            parts.append((" ", link))
        elif tag in BLOCK_TAGS:
            close()
            link = own_margin = False
            names = " ".join(filter(None, (x for group in _NAMES.findall(m[3]) for x in group)))
            _, margin, inside = stack[-1] if stack else ("", False, False)
            marked = bool(names and _MARGIN_NAMES.search(names)) or bool(m[3] and _HIDDEN.search(m[3]))
            if tag in NESTING_TAGS and ends:
                if any(t == tag for t, *_ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag in NESTING_TAGS:
                margin |= marked or tag in MARGIN_TAGS or (tag == "header" and not inside)
                inside |= tag in ("article", "main") or bool(names and _MAIN_NAMES.search(names))
                stack.append((tag, margin, inside))
            elif not ends and tag not in ("body", "html"):
                own_margin = marked
    parts.append((page[at:], link))
    close()
    return found


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Of each block: margin, place, then words and share of linked words of itself, the one before and the one after."""
    has_article = any(b.inside for b in blocks)
    own = [(b.words, b.linked / b.words) for b in blocks]
    around = [(0, 0.0), *own, (0, 0.0)]
    return [(float(b.margin), INSIDE if b.inside else OUTSIDE if has_article else NOWHERE, *around[i + 1], *around[i], *around[i + 2])
            for i, b in enumerate(blocks)]


#: Small pages made up for training. A block that starts with + is main text, one that starts with - is not.
LABELLED_PAGES = (
    """<nav><ul><li><a href=/>- Home</a><li><a href=/a>- About us</a></ul></nav><div class="ad">- Buy two shirts and get one free today</div>
    <article><h1>+ Bridge reopens</h1><p>+ The old bridge over the river opened to carts and walkers again on Monday after two years.</p>
    <p>+ Yes.</p><p>+ See <a href=/x>the plans</a></p><aside>- More about bridges and the people who build them in our town</aside></article>
    <footer>- All rights reserved by the Example Times and its writers</footer>""",
    """<header><a href=/>- The Example Times</a><p>- News from the valley since 1901, every day of the week</p></header><main><h2>+ Rain</h2>
    <p>+ It rained.</p><ul><li>+ Boots</li><li>+ Coats</li></ul><p>+ Farmers were glad of the first rain in weeks, and said so to anyone who asked.</p>
    <div class="comments"><p>- I do not believe a word of this, it was dry at my house all week long</p></div></main><p>- Terms</p>
    <p>- This site is run by volunteers who like to write about weather and the fields around us</p>""",
    """<div><a href=/a>- News</a> <a href=/b>- Sport</a> <a href=/c>- Weather</a></div><p>+ The council met on Tuesday night to vote on a new
    road, and after four hours of debate it put the vote off until spring.</p><p>+ Members of both parties said that they needed more time to
    read the report, which runs to nine hundred pages with its tables.</p><div><a href=/1>- Older stories</a></div><div>- Copyright 2020</div>""",
    """<div id="menu"><p>- Start here</p></div><h1>+ How to bake a loaf of bread at home</h1><p>+ Mix flour, water, salt and yeast in a wide bowl
    and let the dough rest under a cloth for an hour.</p><p>+ Bake it for forty minutes until the crust is dark and sounds hollow when tapped.</p>
    <p class="share">- Tell your friends about this recipe if you liked it as much as we did</p><form>- Your mail address please</form>""",
    """<p>- Search</p><p><a href=/n>- Next page of results for you, with all the walks that other readers of this site liked best</a></p><p>+ A long walk along the coast leads past three lighthouses, two of
    which can be climbed in summer when the keepers are there to open the doors.</p><p>- Contact</p>""",
)

#: Words in the blocks of made-up main texts, a heading first.
LAYOUTS = ((4, 25, 2, 30), (3, 12, 45), (1, 20, 1, 1, 35), (7, 9, 16, 3, 21), (5, 14, 6, 6, 90, 11), (9, 60), (6, 18, 3, 17), (2, 22, 14))


def arranged_pages() -> Iterator[str]:
    """More pages for training: each layout with and without an article element, and with various parts around it."""
    def some(sign: str, words: int) -> str:
        return f"{sign} " + "word " * (words - 1)

    def links(sign: str, *words: int) -> str:
        return "".join(f"<a href=/x>{some(sign, n)}</a> " for n in words)

    before = ("", f"<div>{links('-', 1, 2)}</div>", f"<p>{links('-', 4, 6, 5)}</p>", f"<div class=ad>{some('-', 12)}</div>")
    after = ("", f"<p>{links('-', 5, 7, 3)}</p>", f"<p>{some('-', 3)}</p>", f"<ul><li>{links('-', 6)}<li>{links('-', 2)}</ul><footer>{some('-', 15)}</footer>")
    for layout, head, tail in product(LAYOUTS, before, after):
        text = "".join(f"<p>{some('+', n)}</p>" for n in layout)
        yield f"{head}{text}{tail}"
        yield f"{head}<p>{some('-', 14)}</p><article>{text}<p>{links('+', 9)}</p><aside>{some('-', 20)}</aside><p>{some('+', 2)}</p></article>{tail}"


def grow(rows: list[tuple[tuple[float, ...], bool]], depth: int = 8):
    """A binary tree of thresholds with the least Gini impurity: (feature, bound, below, above), or a verdict."""
    yes = sum(y for _, y in rows)
    if not depth or yes in (0, len(rows)):
        return 2 * yes > len(rows)

    def impurity(part: list[bool]) -> float:
        return 2 * sum(part) * (1 - sum(part) / len(part))

    best = None
    for f in range(len(rows[0][0])):
        values = sorted({x[f] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            bound = (low + high) / 2
            below, above = [y for x, y in rows if x[f] <= bound], [y for x, y in rows if x[f] > bound]
            score = impurity(below) + impurity(above)
            if best is None or score < best[0] - 1e-9:
                best = score, f, bound
    if best is None:
        return 2 * yes > len(rows)
    _, f, bound = best
    return f, bound, grow([r for r in rows if r[0][f] <= bound], depth - 1), grow([r for r in rows if r[0][f] > bound], depth - 1)


@lru_cache(maxsize=1)
def trained_tree():
    """The tree grown on the labelled pages."""
    rows = []
    for page in (*LABELLED_PAGES, *arranged_pages()):
        blocks = blocks_of(page)
        rows += [(x, b.text[0] == "+") for b, x in zip(blocks, features(blocks))]
    return grow(rows)


def is_main(tree, row: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        f, bound, below, above = tree
        tree = below if row[f] <= bound else above
    return tree


def main_text(page: str | None, tree=None) -> str:
    """The main blocks of a page, one to a line; empty for null, empty and textless pages."""
    blocks = blocks_of(page or "")
    tree = trained_tree() if tree is None else tree
    return "\n".join(b.text for b, x in zip(blocks, features(blocks)) if is_main(tree, x))


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, the main text of its whole html and its number of characters.

    Repeated rows are extracted each; other columns are left out.
    """
    def run(batches):
        tree = trained_tree()
        for batch in batches:
            texts = [main_text(h.as_py(), tree) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, base_dir, "pages"))
