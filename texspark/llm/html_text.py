"""The main text of web pages, by rules over their text blocks in two passes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.session import read_table, ship_package

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about all also an and are as at be been but by can do for from had has have he her his if in is it its more no not of on one
or our she so that the their there they this to up was we were what when which who will with would you
aber als am an auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im in ist kann mit
nach nicht noch nur oder sein sich sie sind so über um und von vor war werden wie wir wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que qui
sa se ses son sont sur un une vous été être
al como con de del el ella en entre era es esta este ha hay la las le lo los más me no o para pero por que se si sin sobre su
sus también un una y ya
""".split())

#: Tags that begin a new block.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table
tbody td tfoot th thead title tr ul""".split())
#: Tags that hold other blocks; what they are says something about all text inside.
HOLDERS = frozenset("""article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table
ul""".split())
#: Tags whose text is never read. The head is not among them, as its end tag may be missing; only its title has text.
SILENT = frozenset("audio canvas iframe math noscript object script style svg template textarea title video".split())
#: Blocks that may carry a notice themselves, and the tags whose start ends them if their end tag is missing.
LEAVES = {"li": frozenset(["li"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
          "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"])} | dict.fromkeys(["p", "h1", "h2", "h3", "h4", "h5", "h6", "pre"], BLOCK_TAGS)
#: Tags inside a block that may hold a notice.
INLINE = frozenset("em ins small span strong".split())
SILENT_END = re.compile(f"</({'|'.join(sorted(SILENT))})\\b", re.I)
OPEN_TAG = re.compile("<[a-zA-Z/!?]")
CHROME_TAGS = frozenset("aside button dialog footer form label menu nav select".split())
CHROME_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Names of reader comments; a post may also carry them as a topic or say whether it can be commented on.
COMMENT_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\btag-)(?<!\bcategory-)(?:comments?(?!-(?:open|closed|on|off)\b)|disqus|repl(?:y|ies)|respond)(?:$|[\s_-])", re.I)
#: Names of page parts that a wrapper around the whole page may carry as well, as in "page has-sidebar".
LAYOUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:banner|sidebar|side|widget\w*|menu\w*|nav\w*|breadcrumbs?|footer|masthead|toolbar|social|search)(?:$|[\s_-])", re.I)
NOTICE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|share|sharing|"
    r"related|recommend\w*|newsletter|subscribe|signup|login|pagination|pager|skip)(?:$|[\s_-])", re.I)
#: What an element's tag, role and names say: nothing; page furniture unless it holds most of the page's text, or most of
#: the text in its articles and main part; the same for articles and main part only; furniture in any case.
PLAIN, LAYOUT, NOTICE, CHROME = range(4)
WHITE = re.compile(r"\s+")
WORD = re.compile(r"\w+")


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    holder: int  # number of the innermost element that holds it
    chrome: bool  # inside navigation, adverts, forms and the like
    article: bool  # inside an article or the main part
    heading: bool


def _mark(tag: str, attrs: dict, in_article: bool) -> int:
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
    role = (attrs.get("role") or "").lower()
    if tag in ("body", "main"):
        return PLAIN
    if tag == "article":  # reader comments are often articles of their own
        return CHROME if COMMENT_NAMES.search(names) else PLAIN
    if (tag in CHROME_TAGS and tag != "form" or tag == "header" and not in_article or role in CHROME_ROLES and role != "form"
            or COMMENT_NAMES.search(names)):
        return CHROME
    if NOTICE_NAMES.search(names):
        return NOTICE
    return LAYOUT if tag == "form" or role == "form" or LAYOUT_NAMES.search(names) else PLAIN


def furniture(blocks: list[Block], elements: list[tuple[int, int]]) -> list[bool]:
    """Which elements are page furniture, by their own mark or one around them.

    A form or a named wrapper may enclose the whole page, so such marks only
    count on elements that hold the smaller part of the text outside links.
    """
    fixed = []
    for around, mark in elements:
        fixed.append(mark == CHROME or bool(fixed) and fixed[around])
    text, core = [0] * len(elements), [0] * len(elements)
    for b in blocks:
        if not fixed[b.holder]:
            size = max(0, len(b.text) - b.linked)
            text[b.holder] += size
            core[b.holder] += size * b.article
    for k in range(len(elements) - 1, 0, -1):  # elements are numbered after those around them
        text[elements[k][0]] += text[k]
        core[elements[k][0]] += core[k]
    found = []
    for k, (around, mark) in enumerate(elements):
        most = 2 * core[k] > core[0] or mark == LAYOUT and 2 * text[k] > text[0]
        found.append(fixed[k] or mark != PLAIN and not most or bool(found) and found[around])
    return found


class _Blocks(HTMLParser):
    """Cuts a page into blocks.

    Unclosed and misplaced tags are tolerated: an end tag closes the nearest
    open one, tags whose text is not read count only if their end tag follows,
    and declarations of any kind are skipped.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.silent_ends = Counter(tag.lower() for tag in SILENT_END.findall(html))
        self.depth: Counter[str] = Counter()
        self.muted: str | None = None  # an inline notice, and how many tags of its name are open in it
        self.muted_depth = 0
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.elements: list[tuple[int, int]] = [(0, PLAIN)]  # number of the element around it, and its mark
        self.links = self.linked = 0
        self.silent: str | None = None
        self.text: list[str] = []
        self.heading = False

    def flush(self) -> None:
        text = WHITE.sub(" ", "".join(self.text)).strip()
        if text:
            _, number, article = self.open[-1]
            self.blocks.append(Block(text, self.linked, number, False, article, self.heading))
        self.text, self.linked = [], 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, 0)

    def enter(self, tag: str, mark: int) -> None:
        _, around, article = self.open[-1]
        self.elements.append((around, mark))
        self.open.append((tag, len(self.elements) - 1, article or tag in ("article", "main")))
        self.depth[tag] += 1

    def leave(self) -> str:
        tag = self.open.pop()[0]
        self.depth[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent == "title" and tag == "body":
            self.silent = None
        if self.silent:
            return
        if tag in SILENT:
            if self.silent_ends[tag] > 0 or tag == "title":
                self.flush()
                self.silent = tag
            return
        if tag in BLOCK_TAGS:
            self.muted = None
        elif self.muted:
            self.muted_depth += tag == self.muted
        elif tag in INLINE and attrs and _mark(tag, dict(attrs), True) in (NOTICE, CHROME):
            self.muted, self.muted_depth = tag, 1
        if tag in BLOCK_TAGS:
            self.flush()
            self.heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links = 1
        while tag in LEAVES.get(self.open[-1][0], ()):
            self.leave()
        if tag in HOLDERS or tag in CHROME_TAGS:
            if tag not in BLOCK_TAGS:
                self.flush()
            self.enter(tag, _mark(tag, dict(attrs), self.open[-1][2]))
        elif tag in LEAVES and attrs and (mark := _mark(tag, dict(attrs), True)) in (NOTICE, CHROME):
            self.enter(tag, mark)

    def handle_endtag(self, tag: str) -> None:
        self.silent_ends[tag] -= 1
        if tag == self.muted:
            self.muted_depth -= 1
            if not self.muted_depth:
                self.muted = None
        if self.silent:
            if tag == self.silent or self.silent == "title" and tag == "head":
                self.silent = None
            return
        if tag in BLOCK_TAGS or tag in CHROME_TAGS:
            self.flush()
            self.heading = False
        elif tag == "a":
            self.links = 0
        if self.depth[tag]:
            while self.leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.silent and not self.muted:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in page order."""
    whole = html.rfind(">") + 1
    unfinished = OPEN_TAG.search(html, whole)  # a tag that the page ends in has no text
    parser = _Blocks(html)
    parser.feed(html[:unfinished.start()] if unfinished else html)
    parser.close()
    parser.flush()
    chrome = furniture(parser.blocks, parser.elements)
    for block in parser.blocks:
        block.chrome = chrome[block.holder]
    return parser.blocks


def first_label(block: Block) -> bool | None:
    """First pass: main text (True), page furniture (False) or undecided (None), by place, links, length and stop words."""
    if block.chrome:
        return False
    links = block.linked / len(block.text)
    if links > 0.5 and not block.article:
        return False
    words = WORD.findall(block.text.lower())
    stop = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if links <= 0.3 and len(block.text) >= 60 and (stop >= 0.15 or block.article or len(block.text) >= 200):
        return True
    return None


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block.

    Blocks that the first pass leaves open, mostly short ones, take the label
    of their nearest decided neighbours: first of those in the same holder,
    then of any others outside page furniture.  If the neighbours differ or
    there are none, a block is main text.  Null and empty pages give an empty
    text.
    """
    blocks = blocks_of(html or "")
    labels = [first_label(b) for b in blocks]
    for group in (lambda b: b.holder, lambda b: "article" if b.article else "page"):
        keys = [None if b.chrome else group(b) for b in blocks]
        around = zip(_last_decided(keys, labels), _last_decided(keys[::-1], labels[::-1])[::-1])
        labels = [next((x for x in (True, False) if x in pair), None) if label is None else label
                  for label, pair in zip(labels, around)]
    return "\n".join(b.text for b, label in zip(blocks, labels) if label is not False)


def _last_decided(keys: list, labels: list[bool | None]) -> list[bool | None]:
    """For each block the label of the nearest decided block before it with the same key."""
    found, last = [], {}
    for key, label in zip(keys, labels):
        found.append(last.get(key))
        if label is not None:
            last[key] = label
    return found


def extracted_text(html: Column) -> Column:
    """The main text of a page column."""
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page, without menus, adverts, forms and reader comments."""
    ship_package(spark)
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
