"""Main text of web pages, with templates deduced from the pages of each host.

A page is a row of tokens: its containers by path, and its text blocks by
container and content.  Tokens that share their occurrence vector, so many
times on this page, so many on that, form an equivalence class.  Classes that
occur once a page on most pages of a host, nested in each other in the same way, come
from its template, not from its articles.  What the template and the page's own
markup leave are the slots that hold the article.

Occurrence vectors are never built: their hashes add up over pages in a plain
aggregation, so a host may have any number of pages.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored
from ledgerloom.llm.workers import frees_memory

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")
# Elements that run inside a line of text; all others begin a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without an end tag, or whose end tag is often left out; they hold no other containers.
LOOSE = frozenset("p li dt dd br hr img input meta link base col source track wbr area embed param tr td th option".split())
# Those of them that hold text, with the tags that end them besides their own end tag and that of their container.
NEXT_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
ARTICLE = frozenset(["article", "main"])
ASIDE_TAGS = frozenset(["head", "nav", "footer", "aside", "button", "menu", "dialog"])
COMMENT_NAMES = frozenset("comment comments comment-list comments-area comments-section disqus disqus_thread replies respond".split())
# Class names, ids and roles of containers that hold no article text, unless they hold the article itself.
ASIDE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent contentinfo cookie cookies "
    "cookie-banner cookie-consent cookie-notice footer login masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted related related-articles related-posts search share share-buttons sharing sidebar "
    "site-footer site-header social social-share sponsor sponsored subscribe toolbar widget widget-area".split()
)
# Compound names: user-comments, commentlist; banner-ad, ad-slot, advert-box.
_PLACE = r"(?:[-_]?(?:area|block|body|box|container|content|feed|form|item|label|link|links|list|section|slot|space|text|thread|threads|unit|wrapper|\d+))*"
_COMMENTS = re.compile(rf"(?:(?:article|guest|page|post|reader|user|visitor)[-_]?)?(?:comments?|disqus|replies|respond){_PLACE}")
_ADVERTS = re.compile(
    rf"(?!(?:has|hide|is|no|show|with|without)[-_])(?:[^-_]+[-_])*(?:ads?|adverts?|advertisements?|advertising|sponsor|sponsored|sponsors){_PLACE}"
)


@lru_cache(1 << 14)
def _named_after(name: str) -> str:
    """What a class name, id or role tells of an element: ``comments``, ``advert``, another ``part`` of the page, or nothing."""
    if name in COMMENT_NAMES or _COMMENTS.fullmatch(name):
        return "comments"
    return "advert" if _ADVERTS.fullmatch(name) else "part" if name in ASIDE_NAMES else ""


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()


@dataclass
class _Container:
    tag: str
    path: str
    parent: _Container | None
    #: The closest article that this is or lies in.
    article: _Container | None = None
    aside: bool = False
    #: Never shown, whatever it holds.
    closed: bool = False
    #: Characters of text for which this is the closest article.
    size: int = 0


def _open(tag: str, attributes: str, parent: _Container) -> _Container:
    names = _names(attributes)
    # numbers in names often differ by page
    path = f"{parent.path}/{tag}.{_DIGITS.sub('0', names)}" if names else f"{parent.path}/{tag}"
    new = _Container(tag, path, parent)
    new.article = new if tag in ARTICLE else parent.article
    if tag not in ("html", "body"):  # themes name the whole page after its parts
        told = {_named_after(name) for name in names.split()}
        fixed = tag in ASIDE_TAGS or tag == "header" and not parent.article
        new.aside = fixed or tag == "form" or bool(told - {""})
        new.closed = fixed or tag not in ARTICLE and "comments" in told
    new.closed = new.closed or parent.closed
    return new


class _Hidden:
    """The element inside a container that is left out for its names, if there is one."""

    def __init__(self) -> None:
        self.tag = ""
        self.depth = self.containers = 0

    def follow(self, tag: str, end: bool, attributes: str) -> None:
        """Take note of the next tag: it may end the hidden element, and begin one."""
        if self.tag and tag == self.tag and tag in INLINE:
            self.depth += -1 if end else 1
            if not self.depth:
                self.tag = ""
        elif self.tag and tag not in INLINE:
            ends = self.tag in INLINE or self.tag == "p" or tag == self.tag or tag in NEXT_TAGS.get(self.tag, ())
            if tag not in LOOSE:
                if end and not self.containers or self.tag == "p":
                    self.tag = ""
                self.containers += -1 if end else 1
            elif ends and not self.containers and (tag == "p" or tag in NEXT_TAGS):
                self.tag = ""
        if not self.tag and not end and attributes and (tag in INLINE or tag == "p" or tag in NEXT_TAGS):
            told = {_named_after(name) for name in _names(attributes).split()}
            # words within a line are hardly ever a part of the page
            if told & ({"comments", "advert"} if tag in INLINE else {"comments", "advert", "part"}):
                self.tag, self.depth, self.containers = tag, 1, 0


def text_blocks(page: str) -> list[tuple[str, bool, str]]:
    """(container path, whether in an article, text) for each block outside menus, forms, adverts and the like.

    Containers without text directly in them are given with an empty text.  The
    article with the most text is never set aside for the names of the
    containers around it.
    """
    top = here = _Container("", "", None)
    blocks: list[tuple[_Container, str]] = []
    articles: list[_Container] = []
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((here, text))
            if here.article:
                here.article.size += len(text)

    at, hidden = 0, _Hidden()
    for found in _MARKUP.finditer(page):
        if found.start() > at and not here.closed and not hidden.tag:
            parts.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag:
            hidden.follow(tag, bool(found["end"]), found["attributes"] or "")
        if not tag or tag == "br" or tag in INLINE:
            continue
        end_block()
        if tag in LOOSE:
            continue
        if found["end"]:
            match = here
            while match is not top and match.tag != tag:
                match = match.parent
            here = match.parent or here
            continue
        here = _open(tag, found["attributes"] or "", here)
        if not here.closed:
            blocks.append((here, ""))
            if tag in ARTICLE:
                articles.append(here)
    if not here.closed and not hidden.tag:
        parts.append(page[at:])
    end_block()
    around = max(articles, key=lambda article: article.size, default=None)
    while around:
        around.aside, around = False, around.parent
    shown = []
    for of, text in blocks:
        # a container comes before all that it holds
        of.aside = of.aside or of.parent is not None and of.parent.aside
        if not of.aside:
            shown.append((of.path, of.article is not None, text))
    return shown


def _token(path: str, text: str) -> int:
    digest = hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _lists(values: list[list[int]], kind: pa.DataType) -> pa.Array:
    return pa.array(values, pa.list_(kind))


@frees_memory
def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct tokens of each page in page order, whether they are text (2 in an article), and their number."""
    for batch in batches:
        contents, tokens, texts, numbers = [], [], [], []
        for page in batch.column(1).to_pylist():
            counts = Counter(text_blocks(page or ""))
            tokens.append([_token(path, text) for path, _, text in counts])
            texts.append([(1 + article) if text else 0 for _, article, text in counts])
            numbers.append(list(counts.values()))
            contents.append(hash((*tokens[-1], *numbers[-1])))
        columns = [pa.array(contents, pa.int64()), _lists(tokens, pa.int64()), _lists(texts, pa.int32()), _lists(numbers, pa.int32())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["host", "content", "tokens", "texts", "numbers"])


@frees_memory
def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last place, by hash, of every class token on the pages of a batch.

    A place is the slot that a token stands in: before how many tokens of its own
    class, and after which one of a more frequent class that goes on around it.
    """
    for batch in batches:
        found: dict[tuple[str, int], tuple[int, int]] = {}
        for host, tokens, classes in zip(*(batch.column(i).to_pylist() for i in range(3))):
            rank = {token: k for k, members in enumerate(classes) for token in members}
            here = [(token, rank[token]) for token in tokens if token in rank]
            left = Counter(k for _, k in here)
            begun: dict[int, int] = {}
            for i, (token, k) in enumerate(here):
                around = max((at for other, at in begun.items() if other < k), default=-1)
                place = hash((left[k], here[around][0] if around >= 0 else 0))
                low, high = found.get((host, token), (place, place))
                found[host, token] = min(low, place), max(high, place)
                begun[k] = i
                left[k] -= 1
                if not left[k]:
                    del begun[k]
        columns = [
            pa.array([host for host, _ in found], pa.string()), pa.array([token for _, token in found], pa.int64()),
            pa.array([low for low, _ in found.values()], pa.int64()), pa.array([high for _, high in found.values()], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "token", "low", "high"])


def host_templates(pages: DataFrame, least_pages: int = 3, least_share: float = 0.5) -> DataFrame:
    """``template`` per host: the text tokens that its template repeats, from ``(host, html)``.

    A class of equal occurrence vectors has several tokens, each once a page, on
    at least ``least_pages`` pages and ``least_share`` of the host's pages.  Its
    tokens belong to the template if classes nest there: each stands in the same
    slot on all pages.  Pages with the same blocks count once.  Text in articles
    is never part of it, however many pages share a paragraph.
    """
    rows = pages.select("host", "html").mapInArrow(
        _page_tokens, "host string, content long, tokens array<long>, texts array<int>, numbers array<int>"
    )
    rows = stored(rows.dropDuplicates(["host", "content"]), "page-tokens")
    each = rows.select("host", "content", F.explode(F.arrays_zip("tokens", "texts", "numbers")).alias("at"))
    tokens = each.groupBy("host", F.col("at.tokens").alias("token")).agg(
        F.bit_xor("content").alias("occurrences"),
        F.count("*").alias("n_pages"),
        F.max("at.numbers").alias("most"),
        F.max("at.texts").alias("text"),
    )
    sizes = rows.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent = tokens.where((F.col("n_pages") >= least_pages) & (F.col("most") == 1))
    frequent = frequent.join(sizes, "host").where(F.col("n_pages") >= least_share * F.col("host_pages"))
    is_text = F.col("text") == 1
    classes = frequent.groupBy("host", "n_pages", "occurrences").agg(
        F.sort_array(F.collect_list("token")).alias("members"), F.collect_list(F.when(is_text, F.col("token"))).alias("texts")
    )
    ranked = F.sort_array(F.collect_list(F.struct("n_pages", F.size("members").alias("size"), "members", "texts")), asc=False)
    classes = classes.where(F.size("members") > 1).groupBy("host").agg(ranked.alias("classes"))
    classes = stored(
        classes.select("host", F.col("classes.members").alias("members"), F.flatten("classes.texts").alias("texts")), "classes"
    ).where(F.size("texts") > 0)
    places = rows.join(classes, "host").select("host", "tokens", "members").mapInArrow(
        _places, "host string, token long, low long, high long"
    )
    fixed = places.groupBy("host", "token").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low = high")
    texts = classes.select("host", F.explode("texts").alias("token"))
    return fixed.join(texts, ["host", "token"]).groupBy("host").agg(F.collect_list("token").alias("template"))


def _article(page: str, template: set[int]) -> str:
    """What stands in the slots of the template."""
    blocks = [b for b in text_blocks(page) if b[2]]
    marked = [text for _, article, text in blocks if article]
    if template:
        # a page without anything of its own has at least the article that it marks
        return " ".join([text for path, _, text in blocks if _token(path, text) not in template] or marked)
    texts = [text for _, _, text in blocks]
    # without a template the markup decides, if it marks most of the text
    return " ".join(marked if 2 * sum(map(len, marked)) >= sum(map(len, texts)) else texts)


@frees_memory
def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
        text = pa.array([_article(page or "", set(template or ())) for page, template in pages], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), text, pc.utf8_length(text).cast(pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """``text`` and ``n_chars`` of the article of every page of ``(page_id, url, html)``.

    Blocks are in page order, with one space between them and one for any white
    space within; character references are decoded.  A page gives all text that is
    neither set aside by its markup nor part of its host's template.  If the host
    has none, an article tag around most of the text decides.  Null and empty pages give an empty text; pages without
    a url share one template.  Repeated rows are each returned and other columns
    are ignored.
    """
    pages = pages.select("page_id", "url", "html").withColumn(
        "host", F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))
    )
    # stored, so that Spark knows their size: it broadcasts small templates and else splits large hosts
    known = pages.join(stored(host_templates(pages), "templates"), "host", "left")
    return known.select("page_id", "url", "html", "template").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )
