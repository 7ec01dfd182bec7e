"""Main text of web pages, with each site's templates taken out.

Pages of a site share menus, banners and boxes. Every element of a page gets a hash of its whole
subtree; Spark counts in how many different pages of the host each hash occurs, and subtrees that
recur across many pages are deleted. What names itself a menu, advert or form goes in any case.

Where an article has copies, all of its parts recur, but on fewer pages than the site's template.
So no page loses a large part of its text: only what is on more pages goes then.

Only boxes count as template. Paragraphs, headings, cells, list items and words in bold or in links
stay unless their box goes, as they recur by chance, and authors do quote themselves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm import hash_arrays as ha
from matchday.llm.storage import save_array, scratch_folder

#: A subtree is part of the site's template if this many different pages of the host have it, and this share of them.
LEAST_PAGES, LEAST_SHARE = 10, 0.01
#: The template holds at most this share of an article's text.
MOST_TEMPLATE = 1 / 3
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark math q rp rt ruby s samp script small span strike strong style sub sup svg template time tt u var wbr".split())
NO_TEXT = frozenset("audio button canvas datalist dialog embed footer head iframe input map menu meter nav noscript object progress script select style svg template textarea title video aside".split())
#: Text that doesn't tell whether a form or a named element holds the page or is a part beside it.
NOT_COUNTED = frozenset("a label legend".split())
#: Whole classes, roles and ids of reader comments, which may be longer than the article and be articles themselves.
COMMENT_NAMES = frozenset("""
    comment comments disqus replies reply comment-body comment-content comment-form comment-list comment-respond comment-thread comment-wrapper commentlist
    comments-area comments-list comments-section comments-wrapper disqus_thread
""".split())
#: Whole classes, roles and ids that tell an element isn't part of the article.
NO_TEXT_NAMES = frozenset("""
    ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary contentinfo
    consent cookie cookies footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices paywall popup
    promo promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
    ad-banner ad-container ad-slot ad-wrapper cookie-banner cookie-consent cookie-notice
    main-menu main-nav main-navigation nav-bar nav-links nav-menu newsletter-signup page-footer post-navigation related-articles related-posts search-form
    share-buttons share-links side-bar site-footer site-nav site-navigation social-icons social-links social-share widget-area
""".split())
#: Headings and sections often have an id made from their title.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
ARTICLES = frozenset(("article", "main"))
DRAWINGS = frozenset(("svg", "math"))
#: Only these go when they recur.
BOXES = frozenset("div section ul ol dl table figure header details".split())
#: A box in one of these that holds a single block is just the text of the cell or item.
ITEMS = frozenset("td th li dt dd".split())
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: An opening tag ends an open one of these, up to the element that holds them.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


class Element:
    __slots__ = ("tag", "parent", "children", "parts", "hash", "size", "total", "blocks", "noise", "noise_unless_main", "in_noise", "in_article", "in_item", "in_svg", "article_inside", "holds_article")

    def __init__(self, tag: str, parent: Element | None = None):
        self.tag, self.parent, self.children, self.parts = tag, parent, [], [tag]
        self.hash = self.size = self.total = 0
        #: Blocks side by side in it, at any depth: 0, 1, or 2 for more.
        self.blocks = 0
        self.noise = self.noise_unless_main = self.article_inside = self.holds_article = False
        if parent is None:
            self.in_noise = self.in_article = self.in_item = self.in_svg = False
        else:
            self.in_noise = parent.in_noise or parent.noise
            self.in_article = parent.in_article or parent.tag in ARTICLES
            self.in_item = parent.in_item or parent.tag in ITEMS
            self.in_svg = parent.in_svg or tag in DRAWINGS


class PageTree(HTMLParser):
    """The elements of a page; each gets its hash when it ends. Missing end tags are put in as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open, self.elements = [self.root], []
        #: For each tag, how deep its open elements lie.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.unsure, self.articles = [], []
        self.feed(html)
        self.close()
        self._end(1)
        self.hash = xxhash.xxh3_64_intdigest("\0".join(self.root.parts))
        self._find_articles()

    def _end(self, depth: int) -> None:
        """End all elements from this depth on."""
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            element.hash = xxhash.xxh3_64_intdigest("\0".join(element.parts))
            element.parts = None
            parent = self.open[-1]
            parent.parts.append(f"{element.hash:x}")
            if element.tag not in INLINE:
                parent.blocks = 2 if parent.blocks or element.blocks > 1 else 1
            if element.article_inside or element.tag in ARTICLES and not element.noise:
                parent.article_inside = True
            if not element.noise and element.tag not in NOT_COUNTED:
                parent.total += element.total
            self.elements.append(element)

    def _end_open(self, tags, within) -> None:
        """End the innermost open element of ``tags``, unless it lies outside the innermost one of ``within``."""
        deepest = 0
        for tag in tags:
            if (depths := self.depths[tag]) and depths[-1] > deepest:
                deepest = depths[-1]
        if deepest and not any((depths := self.depths[tag]) and depths[-1] > deepest for tag in within):
            self._end(deepest)

    def _find_articles(self) -> None:
        """Settle what is noise, and mark what holds an article outside of it.

        A form or an element with a telling name can be wrapped round the whole page. So it is none
        if the article is in it, with more than half of the text, or for a form, nearly all of the text.
        """
        for e in self.unsure:
            around = e.article_inside and 2 * e.total > self.root.total or e.tag == "form" and e.total and 10 * e.total >= 9 * self.root.total
            e.noise = not around
        for e in self.articles:
            path, above = [], e
            while above.parent is not None and not (above.noise or above.in_noise or above.holds_article):
                above = above.parent
                path.append(above)
            clean = not (above.noise or above.in_noise)
            for x in path:
                x.holds_article, x.in_noise = clean, not clean

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            if self.depths["p"]:
                self._end_open(("p",), ("button", "table", "td", "th", "article", "main"))
        elif tag in SIBLINGS:
            self._end_open(*SIBLINGS[tag])
        parent = self.open[-1]
        element = Element(tag, parent)
        element.noise = tag in NO_TEXT or tag == "header" and not element.in_article
        element.noise_unless_main = tag == "form"
        if attrs:
            self._read_names(element, dict(attrs))
        if element.noise_unless_main and not element.noise:
            self.unsure.append(element)
        if tag in ARTICLES and not (element.noise or element.in_noise):
            self.articles.append(element)
        parent.children.append(element)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(element)

    def _read_names(self, element: Element, given: dict[str, str | None]) -> None:
        """Take note of what an element's class, id and role say about it."""
        told = {k: (given.get(k) or "").lower() for k in ("class", "id", "role") if k in given}
        element.noise |= "hidden" in given
        if told:
            element.parts.append(" ".join(told.values()))
            if element.in_article or element.tag in TITLED:
                told.pop("id", None)
            if element.tag not in ("html", "body"):
                names = " ".join(told.values()).split()
                element.noise |= not COMMENT_NAMES.isdisjoint(names)
                element.noise_unless_main |= element.tag not in ARTICLES and not NO_TEXT_NAMES.isdisjoint(names)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas have elements that end themselves.
        if self.open[-1].in_svg and tag not in VOID:
            self._end(len(self.open) - 1)

    def handle_endtag(self, tag):
        if depths := self.depths[tag]:
            self._end(depths[-1])

    def handle_data(self, data):
        self.open[-1].children.append(data)
        if text := " ".join(data.split()):
            self.open[-1].parts.append(text)
            self.open[-1].size += len(text)
            self.open[-1].total += len(text)


def _can_be_template(e: Element) -> bool:
    return e.tag in BOXES and not e.holds_article and not (e.in_item and e.blocks < 2)


def _template_pages(roots: list[Element], pages_with: Callable[[Element], int]) -> float:
    """On how many pages a subtree must be to count as template here, so that most of the text stays.

    Links outside an article are mostly menus and don't count as text.
    """
    sizes, stack = Counter(), [(e, 0) for e in roots]
    while stack:
        e, pages = stack.pop()
        if _can_be_template(e):
            pages = max(pages, pages_with(e))
        sizes[pages] += e.size
        stack.extend((x, pages) for x in e.children if isinstance(x, Element) and not x.noise and (x.tag != "a" or x.in_article))
    least, gone, most = float("inf"), 0, MOST_TEMPLATE * sizes.total()
    for pages in sorted(sizes.keys() - {0}, reverse=True):
        gone += sizes[pages]
        if gone > most:
            break
        least = pages
    return least


def main_text(page: PageTree, pages_with: Callable[[Element], int]) -> str:
    """The blocks of the page's article, or of the whole page if it names none.

    ``pages_with``: how many pages of the site have an element, or 0 if too few for a template.
    """
    blocks, run, found = [], [], []
    roots = [page.root]
    if page.root.holds_article:
        for kind in ("article", "main"):
            stack = [page.root]
            while stack:
                e = stack.pop()
                if e.tag == kind:
                    found.append(e)
                elif e.holds_article:
                    stack.extend(x for x in reversed(e.children) if isinstance(x, Element) and not x.noise)
            if found:
                roots = found
                break

    def end_block():
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    least = _template_pages(roots, pages_with)
    stack = [*reversed(roots)]
    while stack:
        x = stack.pop()
        if x is None:
            end_block()
        elif isinstance(x, str):
            run.append(x)
        elif x.tag == "br":
            run.append(" ")
        elif not (x.noise or _can_be_template(x) and pages_with(x) >= least):
            if x.tag not in INLINE:
                end_block()
                stack.append(None)
            stack.extend(reversed(x.children))
        elif x.tag not in INLINE:
            end_block()
    end_block()
    return "\n\n".join(blocks)


def _site_keys(host: str, elements: list[Element]) -> np.ndarray:
    """A key for the host itself, which all of its pages have, and one for each element."""
    seed = xxhash.xxh3_64_intdigest(host)
    return np.array([0, *(e.hash for e in elements)], np.uint64) ^ np.uint64(seed)


def extract_text(pages: DataFrame, least_pages: int = LEAST_PAGES, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns in ``keep`` and the main ``text`` of each page; "" for null and empty HTML.

    Blocks are joined by an empty line. Copies of a page count as one page of their host. Pages
    without a valid URL share one nameless host.
    """
    host = F.lower(F.coalesce(F.try_parse_url(F.col("url"), F.lit("HOST")), F.lit("")))
    rows = pages.select(*keep, host.alias("__host"), F.coalesce(F.col("html"), F.lit("")).alias("__html"))
    folder, bits = scratch_folder(pages.sparkSession, "templates"), ha.shard_bits(rows)

    def subtrees(batches):
        for b in batches:
            keys, pages_of = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for host, html in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                tree = PageTree(html)
                keys.append(np.unique(_site_keys(host, [e for e in tree.elements if _can_be_template(e)])))
                pages_of.append(np.full(len(keys[-1]), tree.hash, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (keys, pages_of)], ["key", "page"])

    def save(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        keys = group["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        save_array(folder, f"template-{shard}", keys[order])
        save_array(folder, f"pages-{shard}", group["count"].to_numpy()[order])
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": [group.num_rows]})

    counts = rows.select("__host", "__html").mapInArrow(subtrees, "key long, page long").distinct().groupBy("key").count()
    shared = counts.where(F.col("count") >= least_pages).select("key", "count", F.shiftrightunsigned("key", 64 - bits).cast("int").alias("shard"))
    found = {r.shard: r.size for r in shared.groupBy("shard").applyInArrow(save, "shard int, size long").collect()}
    sizes = tuple(found.get(s, 0) for s in range(1 << bits))

    def texts(batches):
        for b in batches:
            out = []
            for host, html in zip(b.column(len(keep)).to_pylist(), b.column(len(keep) + 1).to_pylist()):
                tree = PageTree(html)
                elements = [e for e in tree.elements if _can_be_template(e)]
                keys = _site_keys(host, elements)
                order, pages = np.argsort(keys), np.zeros(len(keys), np.int64)
                pages[order] = ha.values_at(folder, "pages", "int64", sizes, ha.rows_of_keys(folder, "template", sizes, keys[order]))
                shared = {id(elements[i]): int(pages[i + 1]) for i in np.flatnonzero(pages[1:] >= max(least_pages, LEAST_SHARE * pages[0]))}
                out.append(main_text(tree, lambda e: shared.get(id(e), 0)))
            yield pa.RecordBatch.from_arrays([*b.columns[:-2], pa.array(out, pa.string())], [*keep, "text"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-2])
    return rows.mapInArrow(texts, f"{kept}, text string")


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
