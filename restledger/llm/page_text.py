"""The main text of web pages, found by scoring the page's tree.

Paragraphs earn points for their length and commas, less the share of their
text that is linked. An element passes its points on to its parent at a
discount, so the element that holds most of the running text wins. It is kept
with those of its siblings that belong to the text, and every block inside is
returned but for page furniture: menus, adverts, forms, notices and the like.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A comment, declaration or tag; attribute values may hold '>' inside quotes.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"([a-zA-Z][\w:-]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Elements that start a block of their own. All others stand inside a line.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Blocks that hold text but are no containers of it: their points go to their parent.
LINES = set("p pre blockquote li dd dt td th h1 h2 h3 h4 h5 h6 figcaption address summary".split())

# An element of the first kind ends an open one of the second.
ENDS = {tag: ("p",) for tag in BLOCKS - {"html", "body"}}
ENDS |= {"li": ("p", "li"), "dd": ("p", "dd", "dt"), "dt": ("p", "dd", "dt"), "tr": ("p", "tr", "td", "th")}
ENDS |= {"td": ("p", "td", "th"), "th": ("p", "td", "th"), "option": ("option",)}
# An open element is only ended from inside the innermost one of these.
SCOPES = set("article aside body div footer form header html main nav section table ul ol dl".split())

# Text that a browser does not show as text, taken as it stands up to its end tag.
RAW = set("script style textarea title noscript template iframe object svg math canvas audio video select".split())

# Page furniture by element, by role, and by words in class and id names.
FURNITURE = set("aside button dialog footer head menu nav".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
COMMENTS = set("comment comments commentlist disqus reply replies respond".split())
NAMES = set(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo "
    "promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Elements nested deeper than this are read as if they stood side by side.
DEEPEST = 512

PASSED_ON = 0.6
SIBLING_SHARE = 0.2


class _Page:
    """The tree of a page's elements and the blocks of text in it."""

    def __init__(self, source: str):
        self.tag, self.parent, self.attributes = ["#page"], [-1], [""]
        self.blocks: list[tuple[int, str, float]] = []  # element, text, linked share
        self._open = [0]
        self._text: list[str] = []
        self._owner = 0
        self._linked = 0
        self._links = 0  # open links
        self._read(source)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._owner, text, min(1.0, self._linked / len(text))))
        self._text, self._linked = [], 0

    def _add(self, raw: str) -> None:
        text = html.unescape(raw)
        if not self._text:
            # The innermost element that is a block holds the text.
            self._owner = next((n for n in reversed(self._open) if self.tag[n] in BLOCKS), 0)
        self._text.append(text)
        if self._links:
            self._linked += len(text.strip())

    def _close(self, tags: tuple[str, ...], scopes: set[str]) -> None:
        """End the innermost open element of ``tags``, with all inside it."""
        for i in range(len(self._open) - 1, 0, -1):
            name = self.tag[self._open[i]]
            if name in tags:
                self._links -= sum(self.tag[n] == "a" for n in self._open[i:])
                del self._open[i:]
                return
            if name in scopes:
                return

    def _read(self, source: str) -> None:
        at = 0
        while found := _TAG.search(source, at):
            if found.start() > at:
                self._add(source[at : found.start()])
            at = found.end()
            if not found[2]:
                continue
            closing, name = found[1], found[2].lower()
            if name in BLOCKS:
                self._end_block()
            if closing:
                self._close((name,), SCOPES - {name} if name not in SCOPES else set())
            elif name in RAW:
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
            elif name in VOID:
                if name == "br":
                    self._text.append(" ")
            else:
                for _ in ENDS.get(name, ()):
                    self._close(ENDS[name], SCOPES)
                self.tag.append(name)
                self.parent.append(self._open[-1])
                self.attributes.append(found[3])
                if len(self._open) < DEEPEST:
                    self._open.append(len(self.tag) - 1)
                    self._links += name == "a"
        self._add(source[at:])
        self._end_block()


def _names(attributes: str) -> tuple[set[str], bool]:
    """Lower-case words of class and id names, and whether the element is hidden or has a furniture role."""
    words, off = set(), False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id"):
            words.update(w.lower() for w in _NAME_WORD.findall(value))
        off |= name == "hidden" or (name == "role" and value.lower() in ROLES) or (name == "aria-hidden" and value.lower() == "true")
        off |= name == "style" and "display:none" in value.replace(" ", "").lower()
    return words, off


def _furniture(page: _Page) -> list[bool]:
    """Whether each element is page furniture or lies in some.

    An element that holds the article is none for its name alone, nor is one
    that holds most of the unlinked text of a page without a marked article or
    inside it: such names also describe a page's layout.
    """
    count = len(page.tag)
    inside, sure, named = [False] * count, [False] * count, [False] * count
    for n in range(1, count):
        up, tag = page.parent[n], page.tag[n]
        inside[n] = inside[up] or page.tag[up] in ("article", "main")
        words, off = _names(page.attributes[n]) if page.attributes[n] else (set(), False)
        if tag in ("html", "body", "main"):
            continue
        sure[n] = sure[up] or tag in FURNITURE or bool(words & COMMENTS) or (tag == "header" and not inside[n])
        named[n] = off or tag == "form" or bool(words & (NAMES - {"header"} if inside[n] else NAMES))
    mass, article = [0.0] * count, [t in ("article", "main") for t in page.tag]
    for n, text, linked in page.blocks:
        mass[n] += 0 if sure[n] else len(text) * (1 - linked)
    for n in range(count - 1, 0, -1):
        mass[page.parent[n]] += mass[n]
        article[page.parent[n]] |= article[n] and not sure[n]
    out = [False] * count
    for n in range(1, count):
        whole = article[n] or (mass[n] > mass[0] / 2 and (inside[n] or not article[0]))
        out[n] = out[page.parent[n]] or sure[n] or (named[n] and not whole)
    return out


def main_text(source: str) -> str:
    """The main text of a page: its blocks in order, one a line, with white space
    inside each turned into single spaces. Empty where the page has none."""
    page = _Page(source)
    furniture = _furniture(page)
    blocks = [b for b in page.blocks if not furniture[b[0]]]
    if not blocks:
        return ""
    count = len(page.tag)
    points, size, linked = [0.0] * count, [0.0] * count, [0.0] * count
    for n, text, share in blocks:
        holder = page.parent[n] if page.tag[n] in LINES else n
        points[holder] += (1 + text.count(",") + len(text) / 100) * (1 - share)
        size[n] += len(text)
        linked[n] += len(text) * share
    for n in range(count - 1, 0, -1):
        up = page.parent[n]
        points[up] += PASSED_ON * points[n]
        size[up] += size[n]
        linked[up] += linked[n]
    score = [p * (1 - k / s) if s else 0.0 for p, s, k in zip(points, size, linked)]
    best = max(range(count), key=score.__getitem__)
    up = best
    while up > 0 and page.tag[up] not in ("article", "main"):
        up = page.parent[up]
    if up > 0:
        best = up  # the page says itself where its text begins and ends

    def belongs(n: int) -> bool:
        """Whether a sibling of the best container is part of the text."""
        if score[n] >= SIBLING_SHARE * score[best]:
            return True
        return page.tag[n] in LINES and size[n] > 0 and linked[n] < size[n] / 2

    kept = [False] * count
    for n in range(count):
        beside = n > 0 and best > 0 and page.parent[n] == page.parent[best] and belongs(n)
        kept[n] = n == best or beside or (n > 0 and kept[page.parent[n]])
    return "\n".join(text for n, text, _ in blocks if kept[n])


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Adds text, the page's main text, in place of its html column, and n_chars,
    its length in characters.

    Null and empty pages, and pages of nothing but furniture, give an empty
    text. Every row is kept, repeated ones too, with its other columns; existing
    columns named text or n_chars are replaced.
    """

    def read(batches):
        for batch in batches:
            texts = [main_text(s) if s else "" for s in batch.column("_source").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["_row", "text", "n_chars"]
            )

    others = [c for c in pages.columns if c not in (source, "text", "n_chars")]
    rows = pages.select(F.struct(*others).alias("_row"), F.col(source).alias("_source"))
    schema = rows.select("_row").schema.add("text", "string").add("n_chars", "long")
    return rows.mapInArrow(read, schema).select("_row.*", "text", "n_chars")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
