"""Extract the main text of web pages by removing each site's template.

Menus, footers and boxes are the parts of a page that its site repeats. So
every container element is hashed with all its text, the hashes are counted
per host, and a container that recurs around many different contents goes. An
article under several addresses is one content, so it is no template, and
lists and tables within an article always stay. Elements that hold no article
text by their kind (nav, footer, form) or whose whole name says so
(class="comment-list", but not id="related-work") go on hosts of any size.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.store import materialize
from panelkit.sources.tables import scan_table

#: A comment, an element whose content is not markup, a tag, or a declaration.
#: Each ends at the end of the page at the latest, so that a page is read once.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|iframe|title)\b[^>]*(?:>.*?(?:</\1\b[^>]*(?:>|\Z)|\Z)|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<(?:[!?]|/(?![a-z]))[^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
LISTS = frozenset("table ul ol dl".split())
CONTAINERS = LISTS | frozenset("article aside body dialog div footer form header main menu nav section".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption center dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li p pre summary tbody td tfoot th thead tr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A new one ends the open one.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
NEVER_TEXT = frozenset("nav aside footer form button select dialog menu head noscript template svg".split())

#: Elements that may go by their name. Headings and paragraphs never do.
NAMED_PARTS = CONTAINERS - {"body", "main"} | {"li", "figure", "span", "ins"}
#: Words in a class, id or role that name something other than the article.
NOT_ARTICLE = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments cookie "
    "cookies disqus footer menu nav navbar navigation newsletter notice notices promo promos promotion related share sharing sidebar "
    "social sponsored subscribe alert popup modal complementary contentinfo replies".split()
)
#: Words that may stand beside those in one name, and say nothing themselves.
BESIDE = frozenset(
    "area articles bar block body bottom box button buttons center consent container content div form global group inner item items js "
    "left links list main media outer page panel post posts primary reader right secondary section signup site slot thread top unit user "
    "widget wrap wrapper".split()
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Containers with at least this share of all places, and so many at least, are
#: common.
COMMON = 1e-5
COMMON_PLACES = 1000


def named_away(attributes: str) -> bool:
    """Whether a whole class, id or role names something other than the article."""
    for name in " ".join("".join(m) for m in NAMES.findall(attributes)).split():
        words = {w.lower() for w in NAME_WORDS.findall(name)}
        if words & NOT_ARTICLE and words <= NOT_ARTICLE | BESIDE:
            return True
    return False


@dataclass
class Element:
    """An open element: why its text is left out ("form", "part" or ""), the
    element that marks it as main text ("article", "main" or ""), the number
    of blocks before it, and the digests of the texts and containers in it."""

    tag: str
    hidden: str = ""
    mark: str = ""
    first_block: int = 0
    digests: list[bytes] = field(default_factory=list)

    def child(self, tag: str, attributes: str, first_block: int) -> Element:
        """The element that a start tag opens in this one."""
        hidden = self.hidden
        if tag in ("article", "main") and hidden == "form":  # some sites wrap whole pages in a form
            hidden = ""
        if tag == "form":
            hidden = hidden or "form"
        elif tag in NEVER_TEXT or tag == "header" and self.mark != "article" or attributes and tag in NAMED_PARTS and named_away(attributes):
            hidden = "part"
        mark = "article" if "article" in (tag, self.mark) else "main" if tag == "main" else self.mark
        return Element(tag, hidden, mark, first_block)


def digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=8).digest()


def page_text(page: str, template: frozenset[int] = frozenset()) -> tuple[str, set[int]]:
    """The main text of a page, one line for each block, and the hashes of
    the containers that a site may repeat. Those whose hash is in
    ``template`` are left out. If the page has an article (or else a main)
    element with text, only such elements count."""
    blocks: list[tuple[str, str]] = []  # text and mark
    inline: list[str] = []
    opened = [Element("")]
    open_tags: Counter[str] = Counter()
    hashes: set[int] = set()

    def end_block() -> None:
        text = " ".join("".join(inline).split())
        inline.clear()
        if text:
            blocks.append((text, opened[-1].mark))
            opened[-1].digests.append(digest(text.encode("utf-8", "surrogatepass")))

    def close() -> None:
        element = opened.pop()
        open_tags[element.tag] -= 1
        if not element.digests:
            return
        own = digest(element.tag.encode("utf-8", "surrogatepass"), b" ", *element.digests)
        opened[-1].digests.append(own)
        if element.tag in CONTAINERS - {"body", "article", "main"} and not (element.tag in LISTS and element.mark == "article"):
            hashes.add(key := int.from_bytes(own, "little", signed=True))
            if key in template:
                del blocks[element.first_block :]

    at = 0
    for m in MARKUP.finditer(page):
        if not opened[-1].hidden:
            inline.append(entities.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            inline.append(" ")
        if tag in BLOCKS:
            end_block()
        if not tag or tag in VOID:
            continue
        if m[2]:
            if open_tags[tag]:
                while opened[-1].tag != tag:
                    close()
                close()
            continue
        if tag in BLOCKS:
            while opened[-1].tag in CLOSES_ITSELF and (opened[-1].tag == tag or opened[-1].tag == "p"):
                close()
        element = opened[-1].child(tag, m[4], len(blocks))
        if tag in BLOCKS or element.hidden:
            opened.append(element)
            open_tags[tag] += 1
    if not opened[-1].hidden:
        inline.append(entities.unescape(page[at:]))
    end_block()
    while len(opened) > 1:
        close()
    marks = {mark for _, mark in blocks}
    best = "article" if "article" in marks else "main" if "main" in marks else ""
    return "\n".join(text for text, mark in blocks if mark == best), hashes


def extract_main_text(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """Columns of ``pages`` (page_id, url, html and any others) but the html,
    with ``text``, the page's main text (empty if it has none).

    A container belongs to the template of a host if it occurs on at least
    ``least_pages`` of its pages, however many the host has; pages with the
    same main text (by element names) count once. Paragraphs and headings are
    never counted, so a passage that articles share stays. A null html is
    empty; pages without a url form one host; repeated rows get equal texts;
    no rows give no rows.
    """
    own = [c for c in pages.columns if c not in ("html", "text")]
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[^:/?#]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    page_key = F.xxhash64("url", "html")

    def containers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for host, page_key, page in zip(batch["host"], batch["page_key"], batch["html"], strict=True):
                text, keys = page_text(page or "")
                content = int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)
                found += [(host, page_key, key, content) for key in keys]
            yield pd.DataFrame(found, columns=["host", "page_key", "container", "content"])

    held = pages.select(host.alias("host"), page_key.alias("page_key"), "html").mapInPandas(
        containers, "host string, page_key long, container long, content long"
    )
    held = materialize(held, "containers")
    counted = held.groupBy("host", "container").agg(F.countDistinct("content").alias("contents"), F.count("content").alias("places"))
    counted = materialize(counted.filter((F.col("contents") >= least_pages) | (F.col("places") >= COMMON_PLACES)), "recurring-containers")

    # Containers with many places go to every task, 1 / COMMON at most; the
    # others are joined, and no key has many rows.
    common = F.col("places") >= max(COMMON_PLACES, COMMON * held.count())
    recurs = F.col("contents") >= least_pages
    everywhere = F.broadcast(counted.filter(common).select("host", "container", recurs.alias("recurs")))
    marked = held.select("host", "page_key", "container").join(everywhere, ["host", "container"], "left")
    rarer = marked.filter("recurs is null").join(counted.filter(~common & recurs).select("host", "container"), ["host", "container"], "left_semi")
    templates = (
        marked.filter("recurs").unionByName(rarer).groupBy(F.col("page_key").alias("template_page"))
        .agg(F.collect_set("container").alias("template"))
    )

    @F.pandas_udf("string")
    def main_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, template in batches:
            texts = [
                page_text(page or "", frozenset() if keys is None else frozenset(keys.tolist()))[0]
                for page, keys in zip(html, template, strict=True)
            ]
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("page_key", page_key).join(templates, F.col("page_key") == F.col("template_page"), "left").select(
        *[pages[f"`{c}`"] for c in own], main_text("html", "template").alias("text")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = scan_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
