"""Main text of web pages, found by the template that pages of one host share.

A page is read as a tree of elements, and an element is known by its path: the names and
classes from the root down.  Elements and texts that occur once on most pages of a host
are its template.  The innermost template element that holds practically all running text
is the slot that the article fills.  A page's main text is all its text but the template's
own and that of menus, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from heapq import nlargest
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.storage import read

#: Share of a host's pages on which a part of its template occurs.
TEMPLATE_SHARE = 0.5
#: Share of the running text that the article's slot holds.
SLOT_SHARE = 0.9
#: Shorter lines within an article, such as "Summary" or "Yes", recur by chance and are not taken for template text.
TEMPLATE_WORDS = 4
#: On fewer pages, a text is repeated by chance.
TEMPLATE_PAGES = 3

#: Elements within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never belong to an article.
ASIDE = frozenset("head nav header footer aside button select menu dialog iframe object video audio canvas map".split())
#: Elements that belong to no article unless they enclose it.
FORMS = frozenset("form fieldset".split())
#: Words in an element's class, id or role that hint that it is no part of an article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related reply replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Classes and roles of adverts and reader comments, which belong to no article even where it encloses them.
FOREIGN_NAMES = frozenset("ad ads advert advertisement adverts comment comments disqus promo replies reply sponsor sponsored".split())
#: Share of a page's text that is left at least when foreign elements go. A page without an `article` that is made of comments keeps them.
LEAST_OWN_SHARE = 0.05
#: Elements that can hold an article.
CONTAINERS = frozenset("article body center div main section table tbody td tr".split())
#: Elements whose class, id or role says nothing about what they hold.
UNHINTED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CLASSES = re.compile(r"""\b(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""^(?:[^"']|"[^"]*"|'[^']*')*?\s(?:hidden(?:[\s=/]|$)|style\s*=\s*(?:"[^"]*?display\s*:\s*none|'[^']*?display\s*:\s*none))""", re.IGNORECASE)


class Hint(NamedTuple):
    """An element that is likely no part of an article, and whether only a word in its class, id or role says so.

    It is `foreign` if a whole class names it an advert or a comment.
    """

    path: str
    by_word: bool
    foreign: bool = False


class Block(NamedTuple):
    """A text, the name of its element, and the hints on the elements around it from the outside in."""

    name: str
    text: str
    hints: tuple[Hint, ...]


class Page(NamedTuple):
    """Text blocks outside of asides; and by path how often it occurs, and the letters in it that no hint further inside concerns."""

    blocks: list[Block]
    paths: dict[str, int]
    letters: dict[str, int]


def read_page(html: str) -> Page:
    """Read a page's elements and texts.  White space within a block is one space."""
    blocks: list[Block] = []
    paths: dict[str, int] = defaultdict(int, {"": 1})
    letters: dict[str, int] = defaultdict(int)
    seen: dict[str, int] = defaultdict(int)
    open_elements: list[tuple[str, str, bool, tuple[Hint, ...]]] = [("", "", False, ())]
    line: list[str] = []

    def end_block() -> None:
        if line:
            name, _, aside, hints = open_elements[-1]
            if not aside and (text := " ".join(unescape("".join(line)).split())):
                blocks.append(Block(name, text, hints))
                for _, path, _, _ in reversed(open_elements):
                    letters[path] += len(text)
                    if hints and path == hints[-1].path:
                        break
            line.clear()

    at = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > at:
            line.append(html[at : markup.start()])
        at = markup.end()
        name = (markup[3] or "").lower()
        if not name or name in INLINE:
            continue
        if name == "br":
            line.append(" ")
            continue
        end_block()
        if markup[2] or name in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):  # the latter also end one of their kind
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
                if not markup[2] and open_elements[i][0] in ("ul", "ol", "dl", "table", "div", "article", "section"):
                    break
        if not markup[2] and name not in EMPTY:
            named = " ".join("".join(x) for x in _NAMES.findall(markup[4])) if markup[4] else ""
            _, path, aside, hints = open_elements[-1]
            path = f"{path}/{name}" + (f".{re.sub(r'[0-9]+', '0', named).replace('/', '|')}" if named else "")
            if name in CONTAINERS:  # those of one name side by side are told apart by their order
                seen[path] += 1
                path += f":{seen[path]}" if seen[path] > 1 else ""
            paths[path] += 1
            if name in FORMS or (markup[4] and _HIDDEN.search(markup[4])):
                hints += (Hint(path, False),)
            elif named and name not in UNHINTED and not ASIDE_WORDS.isdisjoint(w.lower() for w in _WORDS.findall(named)):
                classes = " ".join("".join(x) for x in _CLASSES.findall(markup[4])).lower().split()
                hints += (Hint(path, True, not FOREIGN_NAMES.isdisjoint(classes)),)
            open_elements.append((name, path, aside or name in ASIDE, hints))
    line.append(html[at:])
    end_block()
    return Page(blocks, paths, letters)


def _mark(*parts: str) -> int:
    return int.from_bytes(blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _text_marks(blocks: list[Block]) -> list[int | None]:
    """A mark for each text that can be part of a template: it has some words or is all that a container holds itself."""
    return [_mark(b.name, b.text) if b.name in CONTAINERS or b.text.count(" ") >= TEMPLATE_WORDS - 1 else None for b in blocks]


_STATISTICS = "host string, path string, text long, once long, letters long, hinted long, least long, most long"


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host, the pages that hold a path or a text once.

    Paths come with their letters and hints.  Texts come with the least and the greatest mark
    of the three longest other texts around them, which are equal if all those pages are copies.
    """
    for batch in batches:
        total: dict[tuple[str, str, int | None], list[int]] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = read_page(html)
            hinted = {h.path for b in page.blocks for h in b.hints}
            for path, n in page.paths.items():
                entry = total.setdefault((host, path, None), [0, 0, 0, 0, 0])
                entry[0] += n == 1
                entry[1] += page.letters.get(path, 0)
                entry[2] |= path in hinted
            marks = _text_marks(page.blocks)
            counts = Counter(marks)
            longest = nlargest(4, {b.text for b in page.blocks}, key=lambda t: (len(t), t))
            around: dict[str, int] = {}
            for block, mark in zip(page.blocks, marks):
                if mark is not None and counts[mark] == 1:
                    left_out = block.text if block.text in longest else ""
                    if left_out not in around:
                        around[left_out] = _mark(*[t for t in longest if t != left_out][:3])
                    entry = total.setdefault((host, "", mark), [0, 0, 0, around[left_out], around[left_out]])
                    entry[0] += 1
                    entry[3:] = min(entry[3], around[left_out]), max(entry[4], around[left_out])
        rows = [(*key, *entry) for key, entry in total.items()]
        names = [c.split()[0] for c in _STATISTICS.split(", ")]
        kinds = (pa.string(), pa.string(), *[pa.int64()] * 6)
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _encloses(path: str, other: str) -> bool:
    return other == path or other.startswith(path + "/")


_TEMPLATE = "host string, slot string, asides array<string>, texts array<long>"


def _describe_template(slot_share: float):
    def run(group: pa.Table) -> pa.Table:
        """Follow the template inwards while one element holds practically all running text; and list its asides and texts.

        It starts at the hinted element with most text, if that has more than all without hints: such an element encloses the article.
        """
        rows = group.to_pylist()
        elements = {r["path"]: r for r in rows if r["text"] is None}
        letters = lambda path: elements[path]["letters"] if path in elements else 0
        slot = max(["", *sorted(p for p in elements if elements[p]["hinted"])], key=letters)
        while True:
            parts = [p for p in elements if p.startswith(slot + "/") and "/" not in p[len(slot) + 1 :] and re.split("[.:]", p[len(slot) + 1 :])[0] in CONTAINERS | {"html"} and not elements[p]["hinted"]]
            part = max(parts, key=letters, default=None)
            if part is None or not letters(part) or letters(part) < slot_share * letters(slot):
                break
            slot = part
        several = "" in elements and elements[""]["once"] > 1
        asides = [p for p, r in elements.items() if several and r["hinted"] and not _encloses(p, slot) and r["letters"] < letters(slot)]
        texts = [r["text"] for r in rows if r["text"] is not None]
        columns = [group["host"][:1], pa.array([slot]), pa.array([asides], pa.list_(pa.string())), pa.array([texts], pa.list_(pa.int64()))]
        return pa.table(columns, ["host", "slot", "asides", "texts"])

    return run


def _main_text(html: str, slot: str, asides: list[str], texts: list[int]) -> str:
    """A page's text without its host's template texts and without hinted elements that hold a small part of it.

    Within the slot of an article, a word in a class, id or role counts only for elements of the template,
    unless a whole class names an advert or comments. Those go whatever their size.
    """
    page = read_page(html)
    blocks = page.blocks
    if texts:
        template = set(texts)
        blocks = [b for b, mark in zip(blocks, _text_marks(blocks)) if mark not in template]
    held: dict[str, int] = defaultdict(int)
    for block in blocks:
        for hint in block.hints:
            held[hint.path] += len(block.text)
    total = sum(len(b.text) for b in blocks)
    own = sum(len(b.text) for b in blocks if not any(h.foreign for h in b.hints))
    article = re.split("[.:]", slot.rpartition("/")[2])[0] not in ("", "html", "body")
    enclosed = any(re.split("[.:]", p.rpartition("/")[2])[0] == "article" for p in page.paths)
    enough = own > 0 if enclosed else own >= LEAST_OWN_SHARE * total

    def goes(hint: Hint) -> bool:
        if hint.foreign:
            return enough
        if _encloses(hint.path, slot):
            return False
        return hint.path in asides or (not (hint.by_word and article and _encloses(slot, hint.path)) and 2 * held[hint.path] < total)

    gone = {h for h in {h for b in blocks for h in b.hints} if goes(h)}
    return " ".join(b.text for b in blocks if gone.isdisjoint(b.hints))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        given = (batch.column(c).to_pylist() for c in ("html", "slot", "asides", "texts"))
        texts = [_main_text(html, slot or "", asides or [], marks or []) for html, slot, asides, marks in zip(*given)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, template_share: float = TEMPLATE_SHARE, slot_share: float = SLOT_SHARE) -> DataFrame:
    """The article of every page without menus, headers, footers, sidebars, notices, adverts, forms, comments and markup.

    Reads `page_id`, `url` and `html` (null: empty) and returns page_id, url and text, one
    row per input row.  Blocks are joined by one space in page order; a page without text
    gives an empty one.  Pages without a readable host share one template.  A text that
    most pages of a host repeat goes, unless those pages are copies of each other.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"//([^/?#]+)", 1))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("host", host)
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages")).withColumn("part", F.hash("host"))
    seen = pages.select("host", "html").mapInArrow(_statistics, _STATISTICS).groupBy("host", "path", "text")
    total = seen.agg(*(F.sum(c).alias(c) for c in ("once", "letters")), F.max("hinted").alias("hinted"), F.min("least").alias("least"), F.max("most").alias("most"))
    total = total.where(F.col("text").isNull() | ((F.col("least") < F.col("most")) & (F.col("once") >= TEMPLATE_PAGES))).withColumn("part", F.hash("host"))
    # Only what most pages hold is grouped by host.  By the second key, the join is no such grouping yet, so a large host's share can be split.
    shared = total.join(sizes, ["host", "part"]).where(F.col("once") >= template_share * F.col("pages")).select("host", "path", "text", "once", "letters", "hinted")
    templates = shared.groupBy("host").applyInArrow(_describe_template(slot_share), _TEMPLATE)
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "slot", "asides", "texts").mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page, and its length."""
    return extract_main_text(read(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
