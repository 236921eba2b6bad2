"""The main text of web pages, by wrappers learnt from the pages of each host.

A page is a stream of blocks: stretches of text with the chain of elements they stand in. A wrapper describes all
streams of a host by one regular expression without alternatives: a sequence of text slots, some of them optional,
some repeated together. It starts as the stream of one page. Other streams are aligned with it one after the other, and
each mismatch is resolved: a block that only one of the two has becomes optional, and blocks that recur or come in another order
become one repeated group. Wrappers are aligned in the same way, so that every task first aligns its own pages, and the tasks' wrappers
are then merged a few at a time.

The wrapper decides which slots are part of the article. Texts that stand on most pages of a host belong to its template,
and slots that hold little but links are menus.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from riskframe.session import cut_lineage

# Elements whose content is no text of the page.
UNSEEN = {"script", "style", "noscript", "template", "title", "iframe", "object", "svg", "math", "canvas", "audio", "video", "select", "textarea", "datalist"}
# Of these, the content is raw text up to the end tag.
RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "header"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends where one of the second begins.
CLOSED_BY = {
    "p": set("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul li dt dd td th tr".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "option": {"option"},
}
# Within these, an unclosed element of the same kind further out isn't meant.
SCOPES = {"p": {"table", "td", "th"}, "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in class names, ids and roles of what surrounds an article, and of the article itself.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:nav|navbar|navigation|menu|breadcrumbs?|sidebar|side-bar|footer|ads?|advert|adverts|advertisement|sponsor|sponsored|promo|cookies?|consent|notice|"
    r"alert|newsletter|subscribe|signup|login|search|comments?|respond|replies|comment(?:list|area|form)|disqus|related|recommended|share|sharing|social|widget|pagination|pager|popup|modal|overlay|toolbar|"
    r"complementary|contentinfo)(?![a-z])"
)
# Only outside of articles; inside, they hold its title.
HEADER_NAMES = re.compile(r"(?<![a-z])(?:header|masthead|banner)(?![a-z])")
ARTICLE_NAMES = re.compile(r"(?<![a-z])(?:article|articlebody|article-body|post-body|post-content|entry-content|story|story-body|main|content|maincontent)(?![a-z])")

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
SPACE = re.compile(r"\s+")

# A text is part of the template if at least this share of a host's pages have it, and the host has enough different ones.
TEMPLATE_SHARE = 0.8
TEMPLATE_PAGES = 10
MENU_LINKS = 0.7
# Elements further in count as their ancestor at this depth.
DEEPEST = 24
MERGED_AT_ONCE = 64


@dataclass
class Block:
    """A stretch of text between two block elements, its region (2 in an article, 1 in other main content, 0 elsewhere) and its linked characters."""

    slot: str
    region: int
    text: str
    linked: int


def _region(tag: str, attributes: str, within: int | None) -> int | None:
    """The region that an element opens: None for what surrounds articles, 2 inside an article, 1 in other main content."""
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower().replace("_", "-") if attributes else ""
    if within is None or (tag in ASIDE and not (tag == "header" and within == 2)) or (attributes and HIDDEN.search(attributes)):
        return None
    if tag not in ("html", "body", "article", "main") and (ASIDE_NAMES.search(names) or within < 2 and HEADER_NAMES.search(names)):
        return None
    if tag == "article":
        return None if names and ASIDE_NAMES.search(names) and not ARTICLE_NAMES.search(names) else 2
    return max(within, 1) if tag == "main" or names and ARTICLE_NAMES.search(names) else within


def blocks_of(page: str | None) -> list[Block]:
    """The page's blocks in order, without those in menus, forms and other surroundings that the markup names."""
    page = page or ""
    blocks: list[Block] = []
    # Open block elements: tag, chain of elements and region.
    stack: list[tuple[str, str, int | None]] = [("", "", 0)]
    parts: list[str] = []
    links, linked, at, unseen = 0, 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip() if parts else ""
        if text and stack[-1][2] is not None:
            blocks.append(Block(stack[-1][1], stack[-1][2], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    while at <= len(page):
        token = TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text and not unseen:
            parts.append(text)
            linked += len(text) if links else 0
        if not token:
            break
        at, (end, tag, attributes) = token.end(), token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW and not end:
            close = re.compile(rf"</{tag}\s*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag in UNSEEN:
            unseen = max(0, unseen + (-1 if end else 0 if attributes.endswith("/") else 1))
        elif tag in INLINE:
            if tag == "a":
                links = 0 if end else 1
            elif tag == "br":
                parts.append(" ")
        elif end:
            close_block()
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            links = 0
        else:
            close_block()
            for depth in range(len(stack) - 1, 0, -1):
                opened = stack[depth][0]
                if tag in CLOSED_BY.get(opened, ()):
                    del stack[depth:]
                    break
                if opened not in CLOSED_BY or opened in SCOPES.get(tag, ()):
                    break
            if tag not in EMPTY:
                _, chain, region = stack[-1]
                inner = chain if chain.count("/") >= DEEPEST or chain.endswith("/" + tag) else f"{chain}/{tag}"
                stack.append((tag, inner, _region(tag, attributes, region)))
    close_block()
    return blocks


@dataclass
class Slot:
    """What the pages have at one place of the wrapper."""

    chars: int = 0
    linked: int = 0
    pages: int = 0


@dataclass
class Wrapper:
    """Groups of slots in order. Those of one group repeat together; a slot is optional if it is on fewer pages than the wrapper."""

    pages: int = 0
    groups: list[tuple[list[str], bool]] = field(default_factory=list)
    slots: dict[str, Slot] = field(default_factory=dict)

    @classmethod
    def of_page(cls, stream: list[tuple[str, int, int]]) -> Wrapper:
        """The wrapper of a single page, a stream of slots with characters and linked characters."""
        wrapper = cls(pages=1)
        for name, chars, linked in stream:
            slot = wrapper.slots.setdefault(name, Slot(pages=1))
            slot.chars += chars
            slot.linked += linked
            known = next((i for i, (names, _) in enumerate(wrapper.groups) if name in names), None)
            if known is None:
                wrapper.groups.append(([name], False))
            else:  # it recurs: all from there on repeats
                wrapper.groups[known:] = [([n for names, _ in wrapper.groups[known:] for n in names], True)]
        return wrapper

    def align(self, other: Wrapper) -> None:
        """Make this the wrapper of the other's pages too."""
        self.pages += other.pages
        for name, slot in other.slots.items():
            own = self.slots.setdefault(name, Slot())
            own.chars, own.linked, own.pages = own.chars + slot.chars, own.linked + slot.linked, own.pages + slot.pages
        place = {name: i for i, (names, _) in enumerate(self.groups) for name in names}
        merged: list[tuple[list[str], bool]] = []
        taken = 0
        for names, repeated in other.groups:
            met = sorted({place[name] for name in names if name in place})
            new = [name for name in names if name not in place]
            if not met:  # only the other has it
                merged.append((new, repeated))
            elif met[0] >= taken:
                merged += self.groups[taken : met[0]]
                own = [name for group, _ in self.groups[met[0] : met[-1] + 1] for name in group]
                merged.append((own + new, repeated or len(met) > 1 or self.groups[met[0]][1]))
                taken = met[-1] + 1
            else:  # the two disagree on the order: what lies between repeats
                merged += self.groups[taken : met[-1] + 1]
                taken = max(taken, met[-1] + 1)
                first = next(i for i, (group, _) in enumerate(merged) if any(place.get(name) == met[0] for name in group))
                merged[first:] = [([name for group, _ in merged[first:] for name in group] + new, True)]
        self.groups = merged + self.groups[taken:]

    def expression(self) -> str:
        """The wrapper as a regular expression over slots."""
        shown = lambda name: name + ("?" if self.slots[name].pages < self.pages else "")
        return " ".join(f"({' '.join(map(shown, names))})+" if repeated else " ".join(map(shown, names)) for names, repeated in self.groups)

    def menus(self) -> list[str]:
        """Repeated slots that hold little but links, whatever the markup calls them."""
        repeated = {name for names, again in self.groups if again for name in names}
        return sorted(name for name, slot in self.slots.items() if name in repeated and slot.linked > MENU_LINKS * slot.chars)

    def dumps(self) -> str:
        return json.dumps([self.pages, self.groups, {name: [s.chars, s.linked, s.pages] for name, s in self.slots.items()}])

    @classmethod
    def loads(cls, text: str) -> Wrapper:
        pages, groups, slots = json.loads(text)
        return cls(pages, [(names, repeated) for names, repeated in groups], {name: Slot(*counts) for name, counts in slots.items()})


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without it."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^.*?://([^/?#]*)", 1))


def _outlines(pages: DataFrame, html_col: str, url_col: str) -> DataFrame:
    """``host`` and the blocks of every page, each with a hash in place of its text."""

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch["html"]:
                blocks = blocks_of(page)
                rows.append([(b.slot, xxhash.xxh3_64_intdigest(b.text.encode("utf-8", "surrogatepass")) - (1 << 63), len(b.text), b.linked) for b in blocks])
            yield pd.DataFrame({"host": batch["host"], "blocks": rows})

    source = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    return source.mapInPandas(outline, "host string, blocks array<struct<slot:string, text:long, chars:int, linked:int>>")


def _template_texts(outlines: DataFrame) -> DataFrame:
    """``host`` and ``texts``, the hashes of texts that stand on most of its different pages, other than headings.

    A host has few of them: at most as many as its average page has blocks, and a quarter more.
    """
    pages = outlines.select("host", F.array_distinct(F.col("blocks.text")).alias("texts"), F.expr("filter(blocks, b -> not b.slot rlike '/h[1-6]$').text").alias("plain"))
    different = pages.groupBy("host", F.xxhash64("texts").alias("page")).agg(F.any_value(F.array_distinct("plain")).alias("plain"))
    different = cut_lineage(different)
    sizes = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
    counts = different.select("host", F.explode("plain").alias("text")).groupBy("host", "text").agg(F.count(F.lit(1)).alias("n"))
    common = counts.join(sizes, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return common.groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("texts"))


def _aligned(rows: pd.DataFrame) -> str:
    first, *others = map(Wrapper.loads, rows["wrapper"].sort_values())
    for other in others:
        first.align(other)
    return first.dumps()


def infer_wrappers(outlines: DataFrame) -> DataFrame:
    """``host`` and ``wrapper``, one row for each host."""

    def align_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wrappers: dict[str, Wrapper] = {}
            for host, blocks in zip(batch["host"], batch["blocks"]):
                page = Wrapper.of_page([(b["slot"], b["chars"], b["linked"]) for b in blocks])
                if host in wrappers:
                    wrappers[host].align(page)
                else:
                    wrappers[host] = page
            yield pd.DataFrame({"host": list(wrappers), "wrapper": [w.dumps() for w in wrappers.values()]})

    wrappers = cut_lineage(outlines.mapInPandas(align_pages, "host string, wrapper string"))
    merge = lambda rows: pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [_aligned(rows)]})
    while True:
        most = wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        if most <= 1:
            return wrappers
        # Dealt out by content, so that no task gets all wrappers of a host with many pages.
        share = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // MERGED_AT_ONCE)))
        wrappers = cut_lineage(wrappers.groupBy("host", share).applyInPandas(merge, "host string, wrapper string"))


def main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", into: str = "text") -> DataFrame:
    """Add the main text of every page: its article's blocks, one to a line; a column of that name is replaced.

    Character references are decoded, and white space inside a block becomes one space. Where the page
    has an article, its text is the article's; else that of the main content; else all that isn't a menu, an advert, a comment or
    other surroundings by its markup or by the wrapper of its host. Pages without a host in their URL share a wrapper.

    Null and empty pages have an empty text. Repeated rows stay, each with its text, and an empty table gives an empty one.
    """
    outlines = cut_lineage(_outlines(pages, html_col, url_col))

    @F.pandas_udf("array<string>")
    def menus(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda text: Wrapper.loads(text).menus())

    hosts = infer_wrappers(outlines).select("host", menus("wrapper").alias("menus"))
    rules = cut_lineage(hosts.join(_template_texts(outlines), "host", "left").where("size(menus) > 0 or texts is not null").select(F.col("host").alias("rule_host"), "menus", "texts"))

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, menus, texts in batches:
            yield pd.Series([_article(blocks_of(page), m, t) for page, m, t in zip(htmls, menus, texts)], dtype=object)

    rows = pages.select(F.struct("*").alias("page"), host_of(F.col(url_col)).alias("page_host")).join(rules, F.col("page_host") == F.col("rule_host"), "left")
    text = extract(F.col("page").getField(html_col), "menus", "texts")
    kept = [F.col("page").getField(c).alias(c) for c in pages.columns if c != into]
    return rows.select(*kept, text.alias(into))


def _article(blocks: list[Block], menus: list[str] | None, texts: list[int] | None) -> str:
    """The lines of the innermost region that has any."""
    menus, texts = set(() if menus is None else menus), set(() if texts is None else texts)
    kept = [b for b in blocks if b.slot not in menus]
    if texts:
        hashed = lambda b: xxhash.xxh3_64_intdigest(b.text.encode("utf-8", "surrogatepass")) - (1 << 63)
        kept = [b for b in kept if b.slot.rsplit("/", 1)[-1] in HEADINGS or hashed(b) not in texts]
    core = max((b.region for b in kept), default=0)
    return "\n".join(b.text for b in kept if b.region == core)
