"""Main text of web pages, by wrappers inferred from the pages of a host.

A host fills templates, so its pages share a structure. Their streams of tags are aligned one after the other into
a regular expression without alternatives: what only some pages have becomes optional, what follows itself becomes
a repeated group, and text becomes a slot. Every slot remembers how much text it held. The wrapper's main part is the
article, or else the innermost element around all of the text that is not navigation, advertising, comments or the
like; from every page of the host the text of that part is taken.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import in_small_batches, kept, read_table

#: A quotation mark opens a value only behind an equals sign. Every branch matches up to the next ``>``, so no tag is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)(?![\w:-]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>?|<[!?/][^>]*>?", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are part of the running text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr br img".split())
#: Elements that hold text rather than structure.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr table ul ol dl figcaption address".split())
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = (BLOCKS | set("div article section main nav aside header footer form hr figure details".split())) - {"td", "th", "tr"}
#: An element in the key ends an open one of the same list, if its own parent list is not opened in between.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table"}
ARTICLES = {"article", "main"}
ASIDE_ELEMENTS = set("nav aside footer form button select dialog menu head".split())
#: Words in a class, id or role that mark what is not the article.
ASIDE_WORDS = frozenset((
    "ad ads advert advertisement advertising banner promo promotion sponsor sponsored cookie cookies consent notice notices alert popup modal "
    "sidebar side widget menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments reply replies "
    "disqus share sharing social related recommended newsletter subscribe subscription login signup search pagination toolbar").split())
#: Words that may stand beside one of those without changing what the element is, as in ``share-buttons``.
PLAIN_WORDS = frozenset((
    "area articles bar block body bottom box btn button buttons col column container content footer form group header icons inner item items "
    "left link links list main message outer panel posts right section slot stories text title top unit wrap wrapper").split())
#: Of these, the words that also tell in an id inside the article, where most ids are anchors of its sections.
ASIDE_IDS = frozenset("ad ads advertisement comment comments disqus newsletter recommended related replies sidebar".split())
#: The part of all eligible text that an article must hold to be the main part.
MAJORITY = 0.8


def names_of(attributes: str) -> tuple[list[str], list[str]]:
    """The names in an element's class and role, and in its id, in lower case."""
    found: dict[str, list[str]] = {}
    if "=" in attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            found.setdefault(name.lower(), "".join(values).lower().split())  # of repeated attributes the first counts
    return found.get("class", []) + found.get("role", []), found.get("id", [])


def words_of(names: list[str]) -> list[str]:
    return re.findall(r"[a-z]+", " ".join(names))


@lru_cache(maxsize=100_000)
def names_aside(name: str, listed: frozenset[str]) -> bool:
    """Whether a class or id consists of listed words and plain ones only: ``share-buttons`` does, ``share-price`` doesn't."""
    words = set(words_of([name]))
    return not words.isdisjoint(listed) and words <= ASIDE_WORDS | PLAIN_WORDS


def aside_mark(name: str, classes: list[str], ids: list[str], path: list[str]) -> str:
    """``-`` for an element that is something other than the article, ``~`` if only its class or id says so, or nothing.

    An article may have a header of its own, and ids of its text blocks are anchors.
    """
    inside = any(key.split(".")[0] in ARTICLES for key in path)
    if name == "header":
        return "" if inside else "-"
    if name in ASIDE_ELEMENTS:
        return "-"
    if name in ("html", "body"):
        return ""
    marked = any(names_aside(c, ASIDE_WORDS) for c in classes)
    if name not in BLOCKS or name in LISTS:
        marked = marked or any(names_aside(i, ASIDE_IDS if inside else ASIDE_WORDS) for i in ids)
    return "~" * marked


@lru_cache(maxsize=100_000)
def common(one: str, other: str) -> str | None:
    """The key that covers both elements: their name and the class words that they share; None if they differ.

    Articles are alike whatever their class.
    """
    if one == other:
        return one
    (name, *words), (other_name, *others) = one.split("."), other.split(".")
    shared = [word for word in words if word in others]
    return ".".join([name, *shared]) if name == other_name and (shared or name in ARTICLES) else None


def covers(keys: list[str], path: list[str]) -> bool:
    """Whether ``path`` leads through elements with these keys; it may have more class words, and go on."""
    return len(keys) <= len(path) and all(common(key, own) == key for key, own in zip(keys, path))


def eligible(path: list[str], layout: list[list[str]]) -> bool:
    """Whether text at ``path`` may be the article's. ``layout`` has the paths of elements marked ``~`` that hold it."""
    return not any(key[0] == "-" or key[0] == "~" and not any(len(keys) == i and covers(keys, path) for keys in layout) for i, key in enumerate(path, 1))


def stream(page: str, shared: frozenset[str] | None = None) -> Iterator[tuple[str, list[str], str]]:
    """Yield ``open``, ``close`` or ``text`` with the keys of all open structural elements, and the data.

    A key is an element's name and the words of its class and id that are ``shared`` by the host's pages (None: all of
    them). Keys of what is not the article start with ``-`` or ``~``.
    Elements left open are closed where their parent ends or a sibling begins.
    """
    names: list[str] = []
    path: list[str] = []
    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            yield "text", path, page[at:token.start()]
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE or name in VOID:
            if name in ("br", "img"):
                yield "text", path, " "
            elif name == "hr":
                yield "open", path, name
            continue
        if token[2]:
            if name in names:
                while names.pop() != name:
                    path.pop()
                path.pop()
                yield "close", path, name
            continue
        if name in ENDS_PARAGRAPH and "p" in names:
            while names.pop() != "p":
                path.pop()
            path.pop()
        for i in range(len(names) - 1, -1, -1):
            if names[i] in SIBLINGS.get(name, ()):
                del names[i:], path[i:]
            elif names[i] in LISTS:
                break
        classes, ids = names_of(token[4])
        words = dict.fromkeys(word for word in words_of(classes + ids) if shared is None or word in shared)
        mark = aside_mark(name, classes, ids, path)
        names.append(name)
        path.append(mark + ".".join([name, *words]))
        yield "open", path, name
    if at < len(page):
        yield "text", path, page[at:]


@dataclass
class Part:
    """An element of a wrapper, or, with an empty key, a group of elements."""

    key: str
    many: bool = False
    maybe: bool = False
    chars: int = 0  # text inside that may be the article's, over all pages
    parts: list[Part] = field(default_factory=list)

    def align(self, other: Part) -> None:
        """Generalise this element so that it also covers ``other``."""
        self.many |= other.many
        self.maybe |= other.maybe
        self.chars += other.chars
        at = 0
        for part in other.parts:
            found = next((i for i in range(at, len(self.parts)) if common(self.parts[i].key, part.key) is not None), None)
            if found is None:
                part.maybe = True
                self.parts.insert(at, part)
                found = at
            else:
                for skipped in self.parts[at:found]:
                    skipped.maybe = True
                self.parts[found].key = common(self.parts[found].key, part.key)
                self.parts[found].align(part)
            at = found + 1
        for missing in self.parts[at:]:
            missing.maybe = True
        self.fold()

    def fold(self) -> None:
        """Turn neighbours that are alike, one by one or in pairs, into repeated groups."""
        folded: list[Part] = []
        for part in self.parts:
            if folded and folded[-1].key == part.key:
                maybe = folded[-1].maybe and part.maybe
                folded[-1].align(part)
                folded[-1].many, folded[-1].maybe = True, maybe
            else:
                folded.append(part)
            if len(folded) > 3 and folded[-4].key == folded[-2].key and folded[-3].key == folded[-1].key:
                folded[-4].align(folded[-2])
                folded[-3].align(folded[-1])
                pair = Part("", many=True, chars=folded[-4].chars + folded[-3].chars, parts=folded[-4:-2])
                folded[-4:] = [pair]
            elif len(folded) > 2 and not folded[-3].key and [p.key for p in folded[-3].parts] == [p.key for p in folded[-2:]]:
                for own, new in zip(folded[-3].parts, folded[-2:]):
                    own.align(new)
                folded[-3].chars += folded[-2].chars + folded[-1].chars
                folded[-2:] = []
        self.parts = folded

    def expression(self) -> str:
        """The wrapper as a regular expression over tags, with ``#`` for text."""
        inside = "".join(p.expression() for p in self.parts) + "#" * (self.chars > 0 and not self.parts and self.key[:1] != "~")
        name = self.key.lstrip("-~")
        whole = f"<{name}>{inside}</{name.split('.')[0]}>" if name else inside
        return f"({whole})" + ("*" if self.many and self.maybe else "+" if self.many else "?") if self.many or self.maybe else whole

    def has_article(self) -> bool:
        """Whether this is or contains an article or main element that its class does not mark as something else."""
        return self.key.split(".")[0] in ARTICLES or any(p.has_article() for p in self.parts)

    def layout(self) -> list[list[str]]:
        """Paths of elements that surround the article though their class names something else; the others lose their text.

        Such an element contains an article or, where the host has none, most of its text.
        """
        found, most = [], float("inf") if self.has_article() else self.chars / 2

        def settle(part: Part, path: list[str]) -> int:
            """Returns how much text the part has lost."""
            own = path + [part.key] if part.key else path
            if part.key[:1] == "~":
                if part.chars <= most and not part.has_article():
                    lost, part.chars, part.parts = part.chars, 0, []
                    return lost
                found.append(own)
            lost = sum(settle(inner, own) for inner in part.parts)
            part.chars -= lost
            return lost

        settle(self, [])
        return found

    def main(self) -> list[str]:
        """Keys from here down to the innermost element around all of the text, or of the article's if there is one."""
        self.layout()  # leaves only text that may be the article's
        here, path = self, []
        while True:
            inner = [p for part in here.parts for p in ([part] if part.key else part.parts)]
            best = max(inner, key=lambda p: p.chars, default=None)
            if best is None or not best.chars or best.key.split(".")[0] in BLOCKS:
                return path
            outside = best.has_article() and not any(key.split(".")[0] in ARTICLES for key in path)
            # Of repeated elements, only the way to an article inside them tells its text from the others'.
            if best.many and (not outside or best.key.split(".")[0] in ARTICLES):
                return path
            if best.chars < (MAJORITY * here.chars if outside else here.chars):
                return path
            here = best
            path.append(best.key)

    def dump(self) -> list:
        return [self.key, self.many, self.maybe, self.chars, [p.dump() for p in self.parts]]

    @classmethod
    def load(cls, found: list) -> Part:
        return cls(*found[:4], [cls.load(p) for p in found[4]])


def structure(page: str, shared: frozenset[str] | None = None) -> Part:
    """The wrapper of a single page; see ``stream`` for ``shared``."""
    root = Part("")
    stack = [root]
    for kind, path, data in stream(page, shared):
        del stack[len(path) + (kind != "open"):]
        if kind == "open" and len(stack) <= len(path):
            stack[-1].parts.append(Part(path[-1]))
            stack.append(stack[-1].parts[-1])
        elif kind == "text" and not any(key[0] == "-" for key in path):  # layout() judges the other mark
            size = len(data.strip())
            for part in stack:
                part.chars += size

    def fold(part: Part) -> None:
        for inner in part.parts:
            fold(inner)
        part.fold()

    fold(root)
    return root


def main_text(page: str | None, main: list[str], layout: list[list[str]] = [], shared: list[str] | None = None) -> str:
    """Blocks of text inside the path ``main``, or in the whole page if it has no such part; see ``eligible`` and ``stream``."""
    blocks, inside, everything = [[]], [], []
    for kind, path, data in stream(page or "", None if shared is None else frozenset(shared)):
        if kind != "text":
            blocks.append([])
        elif eligible(path, layout):
            if not blocks[-1]:
                (inside if covers(main, path) else everything).append(blocks[-1])
            blocks[-1].append(html.unescape(data))
    joined = lambda found: "\n".join(filter(None, (" ".join("".join(block).split()) for block in found)))
    return joined(inside) or joined(everything)


def shared_words(pages: DataFrame) -> DataFrame:
    """``host, shared`` for every host of ``pages`` (``host, html``): class and id words that most of its pages have.

    Words of single pages, such as their topics, would keep alike elements apart and make wrappers grow with every page.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                names = {token[4] for token in TOKEN.finditer(page) if token[4] and not token[2]}
                found.update((host, word) for word in {"", *words_of([name for a in names for part in names_of(a) for name in part])})
            if len(found) > 500_000:
                yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["host", "word", "pages"])
                found.clear()
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["host", "word", "pages"])

    counted = pages.where("html is not null").mapInPandas(count, "host string, word string, pages long")
    counted = kept(counted.groupBy("host", "word").agg(F.sum("pages").alias("pages")), "class-words")
    whole = counted.where("word = ''").select("host", F.col("pages").alias("all"))  # the empty word is on every page
    most = counted.join(whole, "host").where("2 * pages > all")
    return most.groupBy("host").agg(F.collect_list("word").alias("shared"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, main, wrapper`` for every host of ``pages`` (``host, html, shared``); ``main`` has the last arguments of ``main_text``.

    Each task aligns the pages that it reads, so a host of very many pages sends one row for each task.
    """

    def rows(found: dict[str, Part]) -> pd.DataFrame:
        return pd.DataFrame({"host": list(found), "part": [json.dumps(p.dump()) for p in found.values()]}, dtype=object)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Part] = {}
        for batch in batches:
            for host, page, shared in zip(batch["host"], batch["html"], batch["shared"]):
                own = structure(page, frozenset(shared))
                if host in found:
                    found[host].align(own)
                else:
                    found[host] = own
            if len(found) > 50_000:
                yield rows(found)
                found = {}
        yield rows(found)

    def join(host: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Part.load(json.loads(p)) for p in sorted(parts["part"]))
        for other in others:
            first.align(other)
        expression, layout = first.expression(), first.layout()
        return pd.DataFrame({"host": [host[0]], "main": [json.dumps([first.main(), layout])], "wrapper": [expression]})

    aligned = pages.where("html is not null").mapInPandas(align, "host string, part string")
    return aligned.groupBy("host").applyInPandas(join, "host string, main string, wrapper string")


def page_texts(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Blocks are joined by a line break, white space inside a block is one space. Null pages have an empty text; pages
    without a host share a wrapper. An empty table gives an empty result; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    hosted = in_small_batches(pages).select("page_id", "url", "html", host.alias("host"))
    shared = kept(shared_words(hosted.select("host", "html")), "shared-words")
    wrappers = kept(infer_wrappers(hosted.select("host", "html").join(shared, "host")), "wrappers").select("host", "main")

    @F.pandas_udf("string")
    def extract(found: pd.Series, mains: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, *json.loads(main or "[[], []]"), own) for page, main, own in zip(found, mains, words)], dtype=object)

    wrappers = kept(wrappers.join(shared, "host"), "hosts")
    texts = hosted.join(wrappers, "host", "left").select("page_id", "url", extract("html", "main", "shared").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def web_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all pages."""
    return page_texts(read_table(spark, folder, "pages"))
