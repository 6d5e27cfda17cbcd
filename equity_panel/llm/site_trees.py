"""Main text of web pages, found with a style tree for each site.

Pages of a site share their layout.  Merging their element trees shows which
branches hold the same few contents on all pages (menus, notices, adverts) and
which hold new text each time.  A branch's importance is the entropy of its
contents over the site's pages, from 0 (always the same) to 1 (always new);
for its presentation, the entropy of the child elements it holds.  Branches of
low importance are removed, and so are those that name themselves as something
other than the article, which also covers sites with few pages.  A name never
removes the article itself or most of a page's text, and within an article only
names of comments, adverts and the like count.  The work grows with the length of
a page, however deeply its elements are nested.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_panel.llm.common import stored
from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)>?|<[!?][^>]*>?", re.S)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = set("script style noscript template textarea title iframe svg".split())
#: Elements that run on within a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var".split())
#: Elements that hold text directly rather than parts of the page.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption caption".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that mark the article.
MAIN = {"article", "main"}
#: Elements that never belong to an article.
OTHER_ELEMENTS = set("nav footer aside form button select dialog menu head".split())
#: Of these, the ones that some sites put around the whole page.
WRAPPERS = {"form"}
#: Words that make a "header" that of the article.
ARTICLE_WORDS = {"article", "entry", "post"}
#: Words in a class, id or role that name something other than the article.
OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted related reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Of these, the ones that also name parts of an article, such as a recipe for cookies or a table of search results.
ARTICLE_TOPICS = set("banner cookie cookies consent form gdpr header login menu modal notice notices popup related reply respond "
                     "search social toolbar widget".split())
#: Words that only say what kind of part a label names.
PART_WORDS = set("area articles bar block box buttons container content inline links list posts section slot stories unit wrap wrapper".split())


def names_other_part(labels: str, inside: bool) -> bool:
    """Whether a class, id or role names something other than the article; ``inside`` tells that an article holds the element.

    There a whole label has to do so: "comment-list" and "related-posts" do,
    "related-work" and "cookie recipe" don't.
    """
    if not inside:
        names = set(re.split(r"[^a-z0-9]+", labels))
        return not OTHER_WORDS.isdisjoint(names - {"header"} if names & ARTICLE_WORDS else names)
    for label in labels.split():
        names = set(filter(None, re.split(r"[^a-z0-9]+", label)))
        if names <= OTHER_WORDS | PART_WORDS and (names & OTHER_WORDS - ARTICLE_TOPICS or len(names) > 1 and names & OTHER_WORDS):
            return True
    return False


class Element:
    """An open element of a page; inline ones count only if they aren't part of the article."""

    __slots__ = ("parent", "tag", "step", "other", "inside", "branch")

    def __init__(self, parent: Element | None, tag: str, labels: str, other: bool):
        self.parent, self.tag, self.other = parent, tag, other
        #: Whether the element is the article or lies in it.
        self.inside = tag in MAIN or parent is not None and parent.inside
        self.step = ".".join(["-" * other + tag, *labels.split()]).encode("utf-8", "replace")
        #: The place in the site's style tree: a hash of the steps from the top of the page.
        self.branch = xxhash.xxh3_64_intdigest(self.step, parent.branch if parent else 0)


def read_page(source: str | None) -> tuple[list[Element], list[tuple[Element, str | None]]]:
    """A page's elements, each after the one that holds it, and its texts in page order.

    A text comes with the innermost element that holds it; None stands for the border of a block.
    """
    source, at = source or "", 0
    path = [Element(None, "html", "", False)]
    elements, parts, begun = [path[0]], [], Counter()

    def close(i: int) -> None:
        begun.subtract(x.tag for x in path[i:])
        del path[i:]

    while at < len(source):
        token = TOKEN.search(source, at)
        if text := source[at:token.start() if token else len(source)]:
            parts.append((path[-1], html.unescape(text)))
        if not token:
            break
        at, tag = token.end(), (token[2] or "").lower()
        if not tag or tag == "html":
            continue
        if token[1]:
            # an end tag closes what is open inside its element; inline ones don't reach beyond their block
            for i in range(len(path) - 1, 0, -1) if begun[tag] else ():
                if path[i].tag == tag:
                    close(i)
                    break
                if tag in INLINE and path[i].tag not in INLINE:
                    break
            if tag not in INLINE:
                parts.append((path[-1], None))
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                parts.append((path[-1], " "))
            continue
        if tag not in INLINE:
            for i in range(len(path) - 1, 0, -1):  # a block ends an open paragraph; a list item or cell ends the last one
                name = path[i].tag
                if name == "p" or name == tag and tag in TEXT_BLOCKS - {"blockquote"}:
                    close(i)
                    break
                if name not in INLINE | HEADINGS:
                    break
        labels = " ".join(next(filter(None, x), "") for x in LABELS.findall(token[3])).lower()
        inside = path[-1].inside
        other = tag in OTHER_ELEMENTS or tag == "header" and not inside or tag not in MAIN | {"body"} and names_other_part(labels, inside)
        if tag not in INLINE or other:
            path.append(Element(path[-1], tag, labels, other))
            elements.append(path[-1])
            begun[tag] += 1
            if tag not in INLINE:
                parts.append((path[-1], None))
    return elements, parts


def in_style_tree(element: Element) -> bool:
    """Whether an element is a part of the page that can be judged; the article itself never is."""
    return element.tag not in TEXT_BLOCKS | INLINE | MAIN | {"html", "body"}


def style_nodes(source: str | None) -> list[tuple[int, int, int]]:
    """The page's branches: ``branch, content, layout`` as signed 64-bit hashes; content is 0 without text."""
    elements, parts = read_page(source)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    digest = lambda value, seed: xxhash.xxh3_64_intdigest(value, seed)
    content, layout = dict.fromkeys(elements, 0), {x: digest(x.step, 0) for x in elements}
    for element, text in parts:
        if text and (text := " ".join(text.split())):
            content[element] = digest(text.encode("utf-8", "replace"), content[element])
    nodes: dict[int, tuple[int, int]] = {}
    for x in reversed(elements):  # what an element holds is complete before the element's own turn
        if in_style_tree(x):
            held = nodes.get(x.branch, (0, 0))
            nodes[x.branch] = (digest(content[x].to_bytes(8), held[0]) if content[x] else held[0], digest(layout[x].to_bytes(8), held[1]))
        if x.parent:
            if content[x]:
                content[x.parent] = digest(content[x].to_bytes(8), content[x.parent])
            layout[x.parent] = digest(layout[x].to_bytes(8), layout[x.parent])
    return [(signed(k), signed(c), signed(p)) for k, (c, p) in nodes.items()]


def hidden_elements(elements: list[Element], parts: list[tuple[Element, str | None]], removed: set[int]) -> set[Element]:
    """Elements that aren't shown: in a ``removed`` branch, or named as something else.

    A name doesn't count where it stands for the page's one article or most of its text.
    """
    never, sizes, held = set(), dict.fromkeys(elements, 0), Counter()
    for x in elements:
        if x.parent in never or x.branch in removed and in_style_tree(x) or x.other and x.tag in OTHER_ELEMENTS - WRAPPERS | {"header"}:
            never.add(x)
    for element, text in parts:
        if text and element not in never:
            sizes[element] += len(text.strip())
    for x in reversed(elements):
        if x.other:
            held[x.branch] += sizes[x]
        if x.parent:
            sizes[x.parent] += sizes[x]
    stay = {k for k, n in held.items() if 2 * n > sizes[elements[0]]}
    articles = [x for x in elements if x.tag in MAIN and not x.parent.inside and x not in never]
    if len(articles) == 1:
        x = articles[0]
        while x := x.parent:
            stay.add(x.branch)
    hidden = set()
    for x in elements:
        if x.parent in hidden or x in never or x.other and x.branch not in stay:
            hidden.add(x)
    return hidden


def main_text(source: str | None, removed: set[int]) -> str:
    """The page's article without the ``removed`` branches: its blocks, with an empty line between them.

    A headline before an article that has none is the article's.
    """
    elements, parts = read_page(source)
    hidden = hidden_elements(elements, parts, removed)
    blocks: list[tuple[Element, list[str]]] = []
    last = None
    for element, text in parts:
        if text is None:
            last = None
        elif element not in hidden:
            if last is None or element.inside != last.inside:
                blocks.append((element, []))
            blocks[-1][1].append(text)
            last = element
    shown = [(x, text) for x, block in blocks if (text := " ".join("".join(block).split()))]
    first = next((i for i, (x, _) in enumerate(shown) if x.inside), None)
    if first is None:
        return "\n\n".join(text for _, text in shown)
    titled = any(x.inside and x.tag == "h1" for x, _ in shown)
    return "\n\n".join(text for i, (x, text) in enumerate(shown) if x.inside or i < first and x.tag == "h1" and not titled)


def unimportant_branches(pages: DataFrame, max_importance: float, min_pages: int) -> DataFrame:
    """Per site, the branches of low importance: ``site, removed``.

    ``pages`` has ``site`` and ``html``.  A branch is judged on sites where at
    least ``min_pages`` different pages have it; copies of a page count once.  An
    element marked as the article is never removed, even if a site repeats it.
    """
    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(s, k, *n) for s, k, h in zip(batch["site"], batch["page"], batch["html"]) for n in style_nodes(h)],
                               columns=["site", "page", "branch", "content", "layout"])

    seen = pages.select("site", F.xxhash64("html").alias("page"), "html").mapInPandas(
        nodes, "site string, page long, branch long, content long, layout long").distinct()
    entropy = F.try_divide(F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n"), F.log(F.sum("n")))
    kinds = seen.select("site", "branch", F.explode(F.array(
        F.struct(F.lit("content").alias("of"), F.col("content").alias("value")),
        F.struct(F.lit("layout").alias("of"), F.col("layout").alias("value")))).alias("x"))
    return (
        kinds.groupBy("site", "branch", "x.of", "x.value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("site", "branch", "of").agg(F.sum("n").alias("pages"), entropy.alias("importance"))
        .groupBy("site", "branch").agg(F.max("pages").alias("pages"), F.max("importance").alias("importance"))
        .where((F.col("pages") >= min_pages) & (F.col("importance") < max_importance))
        .groupBy("site").agg(F.collect_list("branch").alias("removed"))
    )


def extract_main_text(pages: DataFrame, max_importance: float = 0.2, min_pages: int = 5) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space within a block becomes one
    space, and blocks are put together with an empty line between them.  A null
    or empty page, or one without an article, has an empty text.  Pages without a
    url form a site of their own.
    """
    site = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    id_type = pages.schema["page_id"].dataType
    # ids travel as text, since pandas would turn a column with nulls into floating-point numbers
    pages = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", site.alias("site"), "html")
    low = stored(unimportant_branches(pages, max_importance, min_pages), "unimportant-branches")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h, {int(x) % (1 << 64) for x in r} if r is not None else set()) for h, r in zip(batch["html"], batch["removed"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    return pages.join(low, "site", "left").select("page_id", "url", "html", "removed").mapInPandas(
        extract, "page_id string, url string, text string, n_chars bigint"
    ).withColumn("page_id", F.col("page_id").cast(id_type))
