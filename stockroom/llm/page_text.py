"""Extract the main text of web pages by what the pages of a host agree on.

In each page, containers are scored by the running text they hold.  The best
one votes for its path, made of tags and classes without numbers.  The votes
are counted per host, and every page is then read again at the path that won
its host, so that a page with little text or much clutter is read like its
neighbours.  A page that lacks that path is read at its own best one.
"""

from __future__ import annotations

import heapq
import html
import itertools
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import join_path, stored

# Elements that begin and end a block of text; all others stand inside one.
BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup html iframe legend li main menu nav
    noscript object ol option p pre search section select summary svg table tbody td template tfoot th thead
    tr ul video audio canvas""".split())
# Elements that never belong to the main text.
LEFT_OUT = frozenset("""aside audio button canvas dialog footer head header iframe menu nav noscript object option
    search select svg template video""".split())
# Words in a class, id or role that mark the same kinds of element.
CLUTTER = frozenset("""ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist
    comments commentthread complementary consent contentinfo cookie cookiebar cookies discussion disqus footer
    googlead googleads header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    promotion related respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar""".split())
# Those of them that also name the layout of a page, as in right-sidebar.
LAYOUT = frozenset("footer header masthead menu nav navbar navigation sidebar toolbar".split())
# Those that also begin names of something else, as in share-price, unless a word for a part of a page follows.
TOPICS = frozenset("ad discussion newsletter notice promotion related responses share social sponsor".split())
WIDGETS = frozenset("""area articles bar block box boxes buttons card cards container content form icons inner label
    links list media module news panel pages posts row section slot stories this top bottom unit widget widgets
    wrap wrapper""".split())
# Words that mark comments wherever they stand in a name, unless it only tells whether there are any.
REMARKS, STATES = frozenset(("comments", "disqus")), frozenset("allowed closed count disabled enabled off on open".split())
# Words for an article that only points to another one.
TEASERS = frozenset("card preview promo related summary teaser".split())
# An opening tag ends these elements if they are still open.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",), "body": ("head",), "article": ("nav", "header"), "main": ("nav", "header")}
#: An element's own end tag can only be implied within these.
SCOPES = frozenset(("ul", "ol", "table", "dl", "select"))
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote td th dd dt figcaption".split())
# Parts of a text that are never all of it.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote dd dt figcaption ul ol dl figure hgroup".split())
#: From so many characters outside links on, a block is running text wherever it stands.
RUNNING = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)


def _words(name: str) -> list[str]:
    return [part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]


def _clutter(names: list[str]) -> set[str]:
    """Words of CLUTTER with which one of the names begins or ends, as in site-footer or adSlot."""
    out = set()
    for name in names:
        parts = _words(name)
        if not parts or parts[0] in ("has", "no", "with") or parts[-1] in STATES:
            continue
        if parts[0] not in TOPICS or parts[1:2] == [] or parts[1] in WIDGETS:
            out.add(parts[0])
        if parts[-2:-1] != ["with"]:
            out.add(parts[-1])
            out |= REMARKS.intersection(parts)
    return out & CLUTTER


#: Which element surely is the page's article.
RANK = {"main": 2, "article": 1}


class _Cover:
    """A form or an element named like clutter, and what it holds.

    ``wraps`` tells what may stand around a whole page: 2 a form, 1 an element
    whose name can be one of a page's layout, 0 no other, though an element
    named after a topic may still hold the page's main heading and its text.
    """

    __slots__ = ("above", "depth", "wraps", "inner", "own", "shows", "says", "weight", "holds", "runs", "lifted", "topic")

    def __init__(self, above: _Cover | None, wraps: int, topic: bool):
        self.above, self.wraps, self.topic, self.lifted = above, wraps, topic, False
        self.depth: int = above.depth + 1 if above else 0
        self.inner: list[_Cover] = []
        #: Of the text in no inner cover: characters outside links, RANK of the article around it, and its highest _kind.
        self.own = self.shows = self.says = 0
        #: Of all its text: characters outside links, RANK of an article in the cover, and the highest _kind.
        self.weight = self.holds = self.runs = 0


class _Element:
    """An open element.  ``path`` is a hash of the names from the body down to it."""

    __slots__ = ("tag", "name", "parent", "path", "article", "out", "cover", "chosen")

    def __init__(self, tag: str, rest: str, parent: _Element | None, wanted: int | None):
        self.tag, self.parent = tag, parent
        found = _NAMES.findall(rest) if "=" in rest else []
        names = [(kind.lower(), word) for kind, a, b, c in found for word in (a or b or c).split()]
        classes = sorted({re.sub(r"\d+", "", word) for kind, word in names if kind == "class"} - {""})
        if tag in ("article", "main") and not any(TEASERS.intersection(_words(c)) for c in classes):
            classes = []  # Articles of one page are read together, whatever their classes.
        self.name = ".".join([tag, *classes])
        top = tag in ("html", "body")
        #: The outermost article or main around it.
        self.article = (parent and parent.article) or (self if tag in ("article", "main") else None)
        self.path = 0 if top or parent is None else zlib.crc32(self.name.encode(), parent.path) or 1
        self.out = (parent is not None and parent.out) or tag in LEFT_OUT or not top and tag not in ("article", "main") and (
            bool(rest) and bool(_HIDDEN.search(rest)))
        clutter = set() if top or self.out or tag in ("article", "main") else _clutter([word for _, word in names])
        above = parent and parent.cover
        wraps = 0 if not clutter <= LAYOUT else 2 if tag == "form" else 1
        self.cover = _Cover(above, wraps, clutter <= TOPICS) if clutter or tag == "form" else above
        if self.cover and tag in RANK:
            self.cover.holds = max(self.cover.holds, RANK[tag])
        self.chosen = (parent is not None and parent.chosen) or self.path == wanted

    def where(self) -> str:
        names, at = [], self
        while at is not None and at.path:
            names.append(at.name)
            at = at.parent
        return "/".join(reversed(names))


def _all_blocks(page: str, wanted: int | None = None) -> Iterator[tuple[_Element, str, int]]:
    """Each block of text, also in covers: its element, its text and how many characters are links."""
    at = _Element("body", "", None, wanted)
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []
    linked, in_link, last = 0, False, 0

    def block() -> Iterator[tuple[_Element, str, int]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not at.out:
            yield at, text, linked
        linked = 0

    def close(tags: tuple[str, ...], scopes: frozenset[str] = frozenset()) -> None:
        nonlocal at
        up = at
        while up.parent is not None and up.tag not in tags:
            if up.tag in scopes:
                return
            up = up.parent
        if up.parent is None:
            return
        while at is not up.parent:
            open_tags[at.tag] -= 1
            at = at.parent

    for found in _MARKUP.finditer(page):
        piece = page[last:found.start()]
        last = found.end()
        if piece:
            pieces.append(piece)
            linked += in_link * len(piece)
        tag = (found["tag"] or "").lower()
        if tag in BLOCKS:
            yield from block()
            if found["end"]:
                if open_tags[tag]:
                    close((tag,))
                continue
            if open_tags["p"]:
                close(("p",))
            ended = ENDS.get(tag, ())
            if any(open_tags[t] for t in ended):
                close(ended, SCOPES)
            at = _Element(tag, found["rest"], at, wanted)
            open_tags[tag] += 1
        elif tag == "a":
            in_link = not found["end"]
        elif tag in ("br", "hr", "img", "wbr"):
            pieces.append("" if tag == "wbr" else " ")
    pieces.append(page[last:])
    yield from block()


def _kind(element: _Element, own: int) -> int:
    """3 for a main heading, 2 for running text, 1 for a short paragraph, 0 for other text or links."""
    return 0 if not own else 3 if element.tag == "h1" else 2 if own >= RUNNING else int(element.tag in PARAGRAPHS)


def _lift(covers: Iterable[_Cover], clear: int, shown: int, said: int) -> None:
    """Lift the covers that stand around the page's text.

    ``clear`` characters stand in no cover, in an article of the rank ``shown``; ``said`` is their highest _kind.
    """
    waiting: list[tuple[bool, int, int, int, _Cover]] = []

    def wait(cover: _Cover) -> None:
        if cover.weight:
            heapq.heappush(waiting, (not cover.wraps and cover.holds < 2, -cover.holds, -cover.weight, next(number), cover))

    number = itertools.count()
    for cover in sorted(covers, key=lambda c: -c.depth):
        cover.weight, cover.runs = cover.weight + cover.own, max(cover.runs, cover.says)
        if (above := cover.above) is None:
            wait(cover)
            continue
        above.inner.append(cover)
        # Comments, notices and the like don't make what is around them an article.
        if cover.wraps or cover.holds == 2 or cover.topic and cover.runs == 3:
            above.weight += cover.weight
            above.holds, above.runs = max(above.holds, cover.holds), max(above.runs, cover.runs)
    while waiting:
        cover = heapq.heappop(waiting)[-1]
        # A main shows that it is the article; an article may also be a comment or a teaser.
        around_article = cover.holds > shown and (
            cover.holds == 2 or not clear or cover.wraps > 0 and cover.weight >= clear)
        around_text = cover.weight >= 4 * clear and (
            cover.topic and cover.runs == 3 or cover.wraps == 2 and (cover.runs > 1 or cover.runs == 1 and not clear)
            or cover.wraps == 1 and (cover.holds > 0 or not shown and cover.runs > 1 and (cover.runs == 3 or said < 2)))
        if around_article or around_text:
            cover.lifted = True
            clear, shown, said = clear + cover.own, max(shown, cover.shows), max(said, cover.says)
            for inner in cover.inner:
                wait(inner)


def blocks(page: str, wanted: int | None = None) -> list[tuple[_Element, str, int]]:
    """Each block of text outside clutter: its element, its text and how many characters are links.

    A form or an element named like clutter is none if it stands around the
    page's main or article, or around nearly all of its running text.
    """
    found = list(_all_blocks(page, wanted))
    clear = shown = said = 0
    covers: dict[_Cover, None] = {}
    for element, text, linked in found:
        own, cover = max(0, len(text) - 2 * linked), element.cover
        rank = RANK[element.article.tag] if element.article else 0
        if cover is None:
            clear, shown, said = clear + own, max(shown, rank), max(said, _kind(element, own))
            continue
        cover.own, cover.shows = cover.own + own, max(cover.shows, rank)
        cover.says = max(cover.says, _kind(element, own))
        while cover is not None and cover not in covers:
            covers[cover] = None
            cover = cover.above
    if not covers:
        return found
    _lift(covers, clear, shown, said)
    return [block for block in found if block[0].cover is None or block[0].cover.lifted]


def _holder(element: _Element) -> _Element:
    """The container that a block of text belongs to."""
    if element.tag in ("td", "th") and element.parent:
        return element.parent
    while element.tag in PARTS and element.parent:
        element = element.parent
    return element


def _with_text_beside(best: _Element, found: list[tuple[_Element, str, int]]) -> _Element:
    """The smallest element that holds ``best`` and the text that belongs to it.

    That is what stands directly in an element around it, a main heading, and,
    short of the whole body, running text in containers of its own.
    """
    around: list[_Element] = []
    while best.path and (at := around[-1].parent if around else best.parent) is not None:
        around.append(at)
    #: For each element seen, how far up it meets the elements around the best one; -1 within that.
    meets = {best: -1, **{at: level for level, at in enumerate(around)}}
    top = -1
    for element, text, linked in found if around else ():
        own, holder, passed = len(text) - 2 * linked, _holder(element), []
        at = holder
        while at not in meets and at.path != best.path:
            passed.append(at)
            at = at.parent
        level = meets.get(at, -1)
        meets.update(dict.fromkeys(passed, level))
        if level > top and own > 0 and (
                holder is around[level] or element.tag == "h1" or own >= RUNNING and around[level].path):
            top = level
    return around[top] if top >= 0 else best


def best_container(page: str) -> _Element | None:
    """The container with the most running text, and with it what belongs to the same text.

    Text in an article or main counts for the outermost one alone.  Other text
    counts half for the container around its own.
    """
    scores: dict[int, float] = defaultdict(float)
    seen: dict[int, _Element] = {}
    found = blocks(page)
    for element, text, linked in found:
        worth = max(0, len(text) - 2 * linked) + 1.0
        holder = element.article or _holder(element)
        for share in (1.5,) if element.article else (1.0, 0.5):
            if holder is None:
                break
            scores[holder.path] += worth * share
            seen.setdefault(holder.path, holder)
            holder = holder.parent
    if not scores:
        return None
    best = seen[max(scores, key=lambda path: (scores[path], path))]
    return best if best.article else _with_text_beside(best, found)


def main_text(page: str, path: int | None = None) -> str:
    """The text at ``path``, one block a line; at the page's own best container if nothing is there.

    A main heading right before it belongs to it if it has none of its own.
    """
    for at in (path, None):
        if at is None and (best := best_container(page)):
            at = best.path
        found = blocks(page, at) if at is not None else []
        chosen = [i for i, (element, _, _) in enumerate(found) if element.chosen]
        if chosen:
            heading = chosen[0] - 1
            if heading >= 0 and found[heading][0].tag == "h1" and not any(found[i][0].tag == "h1" for i in chosen):
                chosen.insert(0, heading)
            return "\n".join(found[i][1] for i in chosen)
    return ""


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(host.as_py(), best.path, best.where()) for host, page in zip(batch["host"], batch["html"])
                if (best := best_container(page.as_py() or ""))]
        host, path, where = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(host, pa.string()), pa.array(path, pa.int64()),
                                          pa.array(where, pa.string())], ["host", "path", "place"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "", path.as_py()) for page, path in zip(batch["html"], batch["path"])]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])


def _host() -> F.Column:
    return F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(host, path, place, votes)``: per host the path with the most votes and, readably, its place."""
    read = pages.select(F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    votes = (read.select(_host().alias("host"), "html").filter("host != ''")
             .mapInArrow(_votes, "host string, path long, place string")
             .groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"), F.min("place").alias("place")))
    return (votes.groupBy("host").agg(F.max(F.struct("votes", "path", "place")).alias("best"))
            .select("host", "best.path", "best.place", "best.votes"))


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html") -> DataFrame:
    """``(id, url, text)``, one row for each row of ``pages``.

    ``text`` has the blocks of the main text in the page's order, one a line.
    It is empty for a page that is NULL or empty or has no text outside
    menus, headers, footers and other clutter.  A page without a host in its
    URL, or without a URL, is read at its own best container.  Repeated rows
    vote and are returned each time.
    """
    paths = stored(host_paths(pages, url_column, html_column).select("host", "path"), "page_text")
    read = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    schema = read.select("id", "url", F.lit("").alias("text")).schema
    return read.withColumn("host", _host()).join(paths, "host", "left").mapInArrow(_texts, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page and its length."""
    found = extract_pages(spark.read.parquet(join_path(folder, "pages.parquet")))
    return found.withColumnRenamed("id", "page_id").withColumn("n_chars", F.length("text").cast("long"))
