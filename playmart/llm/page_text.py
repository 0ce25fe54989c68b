"""Main text of web pages by a tree-structured graphical model.

Every element of a page is a node that is part of the article or not.  A node
looks at its tag, its class and id names, the amount of its text and the share
of links in it; parent and child are tied by a potential, as most elements are
what their parent is.  Sum-product messages, first from the leaves up and then
from the root down, give each node's marginal probability, and text is kept
where the marginal of its block is at least one half.  All potentials are
relative frequencies counted on labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playmart.llm import textblocks
from playmart.llm.labelled_pages import labelled_pages
from playmart.sources.tables import read_table

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+")

# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page; all but the first row hold plain characters up to their end tag.
HIDDEN = frozenset("head template noscript iframe object svg select button "
                   "script style title textarea".split())
PLAIN = frozenset("script style title textarea".split())
# Elements that can stand in a head; anything else ends one whose end tag is left out.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
# Elements that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
# A start tag of the key ends an open element of the value.
ENDS = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol p pre section table ul".split())

TAG_KINDS = {**dict.fromkeys(("article", "main"), "article"), **dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), "heading"),
             **dict.fromkeys(("ul", "ol", "li", "dl", "dt", "dd"), "list"), **dict.fromkeys(("table", "tr", "td", "th"), "table"),
             **dict.fromkeys(("form", "input", "fieldset", "label"), "form"),
             **{tag: tag for tag in ("nav", "header", "footer", "aside", "p", "a", "div", "section", "body", "html", "blockquote")}}
# Parts of class and id names that sites give to an article, and to what stands around it.
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
OTHER_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer disqus footer header "
                        "login menu modal nav navbar navigation newsletter notice popup promo related replies reply search share sidebar "
                        "social sponsor sponsored subscribe toolbar widget".split())

# What an element's names speak for: an article, something else, or both, as in "content with-sidebar".
NAME_KINDS = {(False, False): "none", (True, False): "article", (False, True): "other", (True, True): "both"}


@dataclass
class Element:
    tag: str
    parent: int
    attributes: str
    chars: int = 0
    link_chars: int = 0


@dataclass
class Page:
    """Elements in page order, and text runs as (element, number of the block, text)."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, "")])
    runs: list[tuple[int, int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Read a page as browsers do where end tags are missing; text of hidden elements is left out."""
    page, open_elements, block, place = Page(), [0], 0, 0
    elements = page.elements
    hidden = 0

    def text(until: int) -> None:
        if elements[open_elements[-1]].tag == "head" and html[place:until].strip():
            close(1)
        if until > place and not hidden:
            page.runs.append((open_elements[-1], block, html[place:until]))

    def close(count: int) -> None:
        nonlocal hidden
        for number in open_elements[len(open_elements) - count:]:
            hidden -= elements[number].tag in HIDDEN
        del open_elements[len(open_elements) - count:]

    def close_to(tag: str, limit: frozenset[str]) -> bool:
        for depth, number in enumerate(reversed(open_elements[1:]), 1):
            if elements[number].tag == tag:
                close(depth)
                return True
            if elements[number].tag in limit:
                return False
        return False

    found = MARKUP.search(html)
    while found:
        text(found.start())
        place = found.end()
        tag = (found[2] or "").lower()
        if tag == "body" and not found[1]:
            close_to("head", frozenset(("template",)))
        elif tag and not found[1] and tag not in IN_HEAD and elements[open_elements[-1]].tag == "head":
            close(1)
        if tag == "br":
            page.runs.append((open_elements[-1], block, " "))
        elif tag and tag not in INLINE:
            block += 1
        if tag and found[1]:
            close_to(tag, frozenset())
        elif tag and tag not in VOID:
            if tag in ENDS_PARAGRAPH:
                close_to("p", frozenset(("table", "div", "article", "section", "body")))
            if tag in ENDS:
                close_to(ENDS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
            if tag in PLAIN:
                end = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, place)
                place = end.start() if end else len(html)
            elements.append(Element(tag, open_elements[-1], found[3]))
            open_elements.append(len(elements) - 1)
            hidden += tag in HIDDEN
        found = MARKUP.search(html, place)
    text(len(html))
    return page


def _name_kind(attributes: str) -> str:
    if "=" not in attributes:
        return "none"
    parts = {part for names in NAMES.findall(attributes) for part in NAME_PARTS.findall("".join(names).lower())}
    return NAME_KINDS[bool(parts & ARTICLE_NAMES), bool(parts & OTHER_NAMES)]


def _signs(page: Page) -> list[tuple[str, str, str]]:
    """What each element shows: tag kind, name kind, and its text and links."""
    elements = page.elements
    for number, _, run in page.runs:
        elements[number].chars += len(run)
    for element in reversed(elements):
        if element.tag == "a":
            element.link_chars = element.chars
        if element.parent >= 0:
            elements[element.parent].chars += element.chars
            elements[element.parent].link_chars += element.link_chars
    return [(TAG_KINDS.get(e.tag, "inline"), _name_kind(e.attributes),
             "links" if 2 * e.link_chars > e.chars else "long" if e.chars > 200 else "short") for e in elements]


@dataclass(frozen=True)
class PageModel:
    """Potentials: per sign the likelihood in either state, and of a child's state given its parent's."""

    signs: tuple[dict[str, tuple[float, float]], ...]
    child: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, page: Page) -> list[float]:
        """Probability of each element to belong to the article."""
        parents = [e.parent for e in page.elements]
        (p00, p01), (p10, p11) = self.child
        below, up = [], []
        for tag, name, size in _signs(page):
            a, b, c = self.signs[0].get(tag, (1.0, 1.0)), self.signs[1][name], self.signs[2][size]
            below.append([a[0] * b[0] * c[0], a[1] * b[1] * c[1]])
            up.append((1.0, 1.0))
        for i in range(len(parents) - 1, 0, -1):
            out, inside = below[i]
            total = out + inside
            out, inside = below[i] = [out / total, inside / total]
            message = up[i] = (p00 * out + p01 * inside, p10 * out + p11 * inside)
            parent = below[parents[i]]
            parent[0] *= message[0]
            parent[1] *= message[1]
            if parent[0] + parent[1] < 1e-100:
                parent[0] *= 1e100
                parent[1] *= 1e100
        # The root is no part of the article.
        found = [0.0]
        for i in range(1, len(parents)):
            parent, message = found[parents[i]], up[i]
            # The parent's belief without what this child told it.
            out, inside = (1 - parent) / message[0], parent / message[1]
            total = out + inside
            from_out, from_inside = out / total, inside / total
            no = below[i][0] * (from_out * p00 + from_inside * p10)
            yes = below[i][1] * (from_out * p01 + from_inside * p11)
            found.append(yes / (no + yes))
        return found


def learn(pages: list[str]) -> PageModel:
    """Count potentials on pages labelled with data-main and data-skip; every count starts from one half."""
    counts: tuple[dict[str, list[float]], ...] = ({}, {k: [0.5, 0.5] for k in NAME_KINDS.values()},
                                                  {k: [0.5, 0.5] for k in ("links", "long", "short")})
    child = [[0.5, 0.5], [0.5, 0.5]]
    for html in pages:
        page, states = parse(html), []
        for element, signs in zip(page.elements, _signs(page)):
            above = states[element.parent] if states else 0
            state = 1 if "data-main" in element.attributes else 0 if "data-skip" in element.attributes else above
            if states:
                child[above][state] += 1
            states.append(state)
            for table, sign in zip(counts, signs):
                table.setdefault(sign, [0.5, 0.5])[state] += 1
    totals = [[sum(v[s] for v in table.values()) for s in (0, 1)] for table in counts]
    return PageModel(tuple({k: (v[0] / t[0], v[1] / t[1]) for k, v in table.items()} for table, t in zip(counts, totals)),
                     tuple((row[0] / sum(row), row[1] / sum(row)) for row in child))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return learn(labelled_pages())


def main_text(html: str | None, model: PageModel) -> str:
    """The article's blocks, one a line, with single spaces; empty for a null page or one without article."""
    if not html:
        return ""
    page = parse(html)
    kept = model.marginals(page)
    # A link or a bold word goes with the block that it stands in.
    for number, element in enumerate(page.elements):
        if element.tag in INLINE and element.parent > 0:
            kept[number] = kept[element.parent]
    blocks: dict[int, list[str]] = {}
    for element, block, run in page.runs:
        if kept[element] >= 0.5:
            blocks.setdefault(block, []).append(run)
    lines = (" ".join(unescape("".join(runs)).split()) for runs in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars of pages (page_id, url, html), one row per input row.

    A null or empty page gives an empty text.  Other columns are ignored.
    """
    model = model or default_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textblocks.slices(batch, "html"):
                texts = [main_text(html, model) for html in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["page_id"].cast(pa.int64()), part["url"], pa.array(texts, pa.string()),
                                                  pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole pages table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
