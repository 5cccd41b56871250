"""Main text of web pages: the article without what surrounds it.

Markup sorts the blocks of a page into those of the article, those labelled
as something else (menus, adverts, footers, comments, ...), and unlabelled
ones outside any article.  For the last kind, repetition decides.  The text
outside the articles forms one token stream for each page, and the streams
of a host one suffix array: a substring of ``LONG`` words or more, or a whole
block of ``WHOLE`` words or more, is boilerplate if a good share of the
host's pages have it.  Unlabelled blocks that boilerplate covers are removed;
those with a word of their own stay.

Pages of a host with the same content count once, and a few pages prove
nothing, so a story found at several addresses keeps its text.

The suffix array is sorted only as deep as it has to be.  Suffixes that share
their first ``LONG`` words lie side by side in it, so grouping by those words
gives its intervals, and the union of the shared beginnings is the union of
all longer repeats.  Groups are summed up in every input partition first, so
neither a host with a third of all pages nor a footer on all of them gathers
in one task.

Defined results: null or empty html has an empty text; markup that is never
closed ends with its container; character references follow HTML 5; a
host without a name is a host of its own.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from emporia.llm.words import small_batches
from emporia.sources.staging import stage

#: Words from which on a repeated substring, and a repeated whole block, can be boilerplate.
LONG, WHOLE = 12, 5
#: The share of a host's pages that must have it, and how many pages at least.
SHARE, FEWEST_PAGES = 0.05, 3

SKIPPED = "script|style|noscript|template|svg|math|iframe|object|select|textarea|title|button"
#: The rest of a tag: a quote opens a value only after an equals sign.
ATTRIBUTES = r"""(?>=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
#: Comments, elements that are skipped with all they hold (drawings may be closed at once), and tags.
TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/]){ATTRIBUTES}>(?<=/>)|<({SKIPPED})(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9-]*)({ATTRIBUTES})>|<[!?][^>]*>""", re.I | re.S)
LABELS = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose text goes on in the line around them.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no content of their own.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
OTHER_ELEMENTS = set("nav header footer aside form menu dialog".split())
#: Words in a class, id or role that name something other than the article.
OTHER_LABELS = set("""
ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner
nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside complementary header masthead footer contentinfo
cookie cookies consent gdpr notice alert disclaimer popup modal overlay newsletter subscribe signup login search
share sharing social related recommended comment comments disqus respond reply replies form widget toolbar
""".split())
#: Those of them whose containers often hold articles that are not the page's own, such as comments and teasers.
OWN_ARTICLES = set("""
ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion
related recommended comment comments disqus respond reply replies widget
""".split())
#: Beginnings of classes that tell what a layout has or lacks (``has-sidebar``), not what the element is.
LAYOUT = re.compile(r"(?:has|no|with|without)[_-]")
#: Elements whose labels speak of the layout of the whole page.
UNLABELLED = ARTICLE | {"html", "body"}
#: Elements of running text.
TEXT = set("p h1 h2 h3 h4 h5 h6".split())
#: Containers that are followed to their end; others never hide or show text.
CONTAINERS = ARTICLE | OTHER_ELEMENTS | set("div section ul ol dl table td tr li p span body details fieldset figure blockquote h1 h2 h3 h4 h5 h6".split())
UNCLOSED = {"p", "li", "td", "tr"}  # often left open: a sibling or the parent's end closes them


@dataclass
class Block:
    """One block of text, whether it lies in an article, and whether it is labelled as something else."""

    text: str
    article: bool
    other: bool


#: What a container is labelled as: nothing else, something else by a class or id that may only describe the layout, or something else with all it holds.
OPEN, AROUND, CLOSED = range(3)


def label_of(name: str, attributes: str, article: bool) -> int:
    """How far an element is labelled as something other than the article.

    Inside an article, labels of headings and paragraphs speak of their subject,
    and so do those of sections unless every word names something else.
    """
    if name in UNLABELLED or article and name in TEXT:
        return OPEN
    if name in OTHER_ELEMENTS:
        return CLOSED
    found = OPEN
    for attribute, a, b, c in LABELS.findall(attributes):
        labels = [set(re.split("[_-]+", label)) for label in (a or b or c).lower().split() if not LAYOUT.match(label)]
        words = {w for label in labels if not (article and name == "section") or label <= OTHER_LABELS for w in label}
        if words & OTHER_LABELS:
            found = max(found, AROUND if attribute.lower() in ("class", "id") and not words & OWN_ARTICLES else CLOSED)
    return found


def blocks_of(page: str | None) -> list[Block]:
    """The blocks of a page in order, white space within each reduced to single spaces."""
    out: list[Block] = []
    held: list[str] = []
    stack: list[tuple[str, bool, int]] = [("", False, OPEN)]

    def end_block() -> None:
        text = " ".join(markup.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append(Block(text, stack[-1][1], stack[-1][2] != OPEN))

    def close(name: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == name:
                del stack[depth:]
                return
            if name in UNCLOSED and stack[depth][0] not in UNCLOSED:
                return  # an end without a beginning in this container

    at = 0
    page = page or ""
    for tag in TAG.finditer(page):
        held.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        labelled = OPEN if tag[2] else label_of(name, tag[4], stack[-1][1])
        if name in INLINE and not labelled and (name != "span" or not tag[2] or not any(s[0] == "span" for s in stack)):
            if name == "br":
                held.append(" ")
            continue
        end_block()
        if tag[2]:
            close(name)
        elif name not in EMPTY and (name in CONTAINERS or labelled):
            if name in UNCLOSED:
                close(name)
            _, article, other = stack[-1]
            if name in ARTICLE and other == AROUND:
                other = OPEN  # the label was that of a wrapper
            stack.append((name, article or name in ARTICLE, max(other, labelled)))
    held.append(page[at:])
    end_block()
    return out


def host_of(url: str | None) -> str:
    found = re.match(r".*?://([^/?#]*)", url or "", re.S)
    return found[1].lower() if found else ""


def surroundings(page: str | None) -> tuple[list[Block], list[str]]:
    """All blocks, and the words of those outside articles as one stream."""
    blocks = blocks_of(page)
    return blocks, [w for b in blocks if not b.article or b.other for w in b.text.split()]


def _hash(*parts: str) -> int:
    return xxh64_intdigest("\n".join(parts)) - (1 << 63)


def is_undecided(blocks: list[Block]) -> bool:
    """Whether a page has unlabelled text outside an article."""
    return any(not b.article and not b.other for b in blocks)


def substrings(host: str, blocks: list[Block], words: list[str]) -> Iterator[tuple[int, int, int]]:
    """What can be boilerplate in a page's stream: the hash with the host, where it begins, and its words."""
    for i in range(len(words) - LONG + 1):
        yield _hash(host, *words[i:i + LONG]), i, LONG
    at = 0
    for b in blocks:
        if not b.article or b.other:
            size = len(b.text.split())
            if WHOLE <= size < LONG:  # a longer block consists of substrings
                yield _hash(host, b.text), at, size
            at += size


def _boilerplate(pages: DataFrame, url: str, page: str) -> DataFrame:
    """The hashes ``words`` of the substrings that a good share of their host's pages have."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, page):
            hosts, hashes, contents = [], [], []
            for u, p in zip(*(batch.column(c).to_pylist() for c in (url, page))):
                blocks, words = surroundings(p)
                host = host_of(u)
                own = {_hash(host), *(h for h, _, _ in substrings(host, blocks, words))}  # the host's own hash counts its pages
                hashes += own
                hosts += [_hash(host)] * len(own)
                contents += [_hash(*(b.text for b in blocks if not b.other))] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (hosts, hashes, contents)], ["host", "words", "content"])

    seen = pages.select(url, page).mapInArrow(run, "host long, words long, content long").distinct()
    repeated = stage(seen.groupBy("host", "words").agg(F.count("*").alias("pages")).filter(F.col("pages") >= FEWEST_PAGES), "page-repeats")
    hosts = repeated.filter("words = host").select("host", F.col("pages").alias("all_pages"))
    return repeated.filter("words != host").join(hosts, "host").filter(F.col("pages") >= SHARE * F.col("all_pages")).select("words")


def _places(pages: DataFrame, key: str, url: str, page: str) -> DataFrame:
    """Where the substrings lie in the pages that repetition has to decide on."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, page):
            rows = []
            for k, u, p in zip(*(batch.column(c).to_pylist() for c in (key, url, page))):
                blocks, words = surroundings(p)
                if is_undecided(blocks):
                    rows += [(k, *found) for found in substrings(host_of(u), blocks, words)]
            columns = list(zip(*rows)) or [()] * 4
            types = [batch.schema.field(key).type, pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [key, "words", "place", "size"])
    return pages.select(key, url, page).mapInArrow(run, f"`{key}` {pages.schema[key].dataType.simpleString()}, words long, place int, size int")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page: its key, url, and ``text``, the blocks of its article joined by line feeds."""
    schema = f"`{key}` {pages.schema[key].dataType.simpleString()}, `{url}` string, text string"

    def extract(undecided: bool):
        """Texts of the pages that have, or have not, unlabelled text outside an article."""
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, page):
                rows = []
                covered = batch.column("covered").to_pylist() if undecided else [None] * batch.num_rows
                for k, u, p, places in zip(*(batch.column(c).to_pylist() for c in (key, url, page)), covered):
                    blocks, words = surroundings(p)
                    if is_undecided(blocks) != undecided:
                        continue
                    repeated = {i for found in places or () for i in range(found["place"], found["place"] + found["size"])}
                    kept, at = [], 0
                    for b in blocks:
                        if b.article and not b.other:
                            kept.append(b.text)
                            continue
                        size = len(b.text.split())
                        if not b.other and not repeated.issuperset(range(at, at + size)):
                            kept.append(b.text)
                        at += size
                    rows.append((k, u, "\n".join(kept)))
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field(key).type), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())], [key, url, "text"])
        return run

    # Places belong to what a page holds, so rows that share a key don't mix.
    marked = pages.select(key, url, page, F.md5(F.concat_ws("\n", url, page)).alias("page_digest"))
    covered = (_places(marked, "page_digest", url, page).join(_boilerplate(pages, url, page), "words", "left_semi")
               .groupBy("page_digest").agg(F.collect_set(F.struct("place", "size")).alias("covered")))
    decided = pages.select(key, url, page).mapInArrow(extract(False), schema)
    others = marked.join(covered, "page_digest", "left").drop("page_digest").mapInArrow(extract(True), schema)
    return decided.unionByName(others)
