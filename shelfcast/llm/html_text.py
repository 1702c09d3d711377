"""Extract the main text of web pages by the container paths that pages of a host agree on.

Each page scores its containers by how much of the page's plain text they hold and how little of
theirs is links. Its best container votes for the path that leads there, generalised to tags and
classes without digits. The votes are counted per host in Spark; every page is then read again
from the containers on its host's winning paths. A short page, whose own scores would mislead,
thus follows the others of its host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from shelfcast.llm.arrow_text import slices, with_column
from shelfcast.session import fresh_folder

LEAST_VOTES = 0.1
LANDMARK_BONUS = 1.2
ROOT = "body"

_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)"""
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?:(script|style|template|textarea|title|iframe|noscript|noframes|noembed|xmp)(?=[\s/>])" + _ATTRIBUTES +
    r">.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    r"|(/?)([a-z][^\s/>]*+)" + _ATTRIBUTES + r"(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))", re.S | re.I)
NAMING = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that begin a block of text.
BLOCKS = frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody tfoot
    thead tr ul caption""".split())
CELLS = frozenset(["td", "th"])
# Elements that an opening tag ends, and the ones beyond which it ends nothing.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article aside blockquote center div fieldset form main section table td".split())
LANDMARKS = frozenset(["article", "main"])

# Elements, and words in a class, id or role, that mark what is not part of an article.
APART_TAGS = frozenset("nav footer aside form search dialog button select svg object audio video canvas".split())
APART_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination footer contentinfo sidebar aside complementary rail widget
    notice cookie cookies consent gdpr banner alert popup modal overlay newsletter subscribe subscription signup paywall
    ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion promoted
    form search login comment comments commentlist disqus respond reply replies discussion
    related recommended share sharing social""".split())
HEADER_WORDS = frozenset(["header", "masthead", "topbar"])  # part of an article only inside one
LAYOUT_WORDS = frozenset(["has", "no", "with", "without", "layout", "enabled"])
MAIN_WORDS = frozenset(["article", "content", "entry", "main", "post", "story"])


@lru_cache(maxsize=1 << 16)
def _label(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """The generalised name of an element, and whether it is apart, a header or a landmark by it."""
    found = {name.lower(): a or b or c for name, a, b, c in reversed(NAMING.findall(attributes))}
    classes = sorted({re.sub(r"\d+", "#", part) for part in (found.get("class") or found.get("id") or "").split()})
    words = {part.lower() for value in found.values() for part in NAME_PART.findall(value)}
    if words & LAYOUT_WORDS:
        words = set()
    return (".".join([tag, *(name.replace("/", "") for name in classes)]), tag in APART_TAGS or bool(words & APART_WORDS),
            tag == "header" or bool(words & HEADER_WORDS), tag in LANDMARKS or bool(words & MAIN_WORDS))


def _key(parent: int, label: str) -> int:
    return xxh64_intdigest(label, parent)


def path_key(path: str) -> int:
    """The key of the containers on a path such as ``body/div.page/article``."""
    key = 0
    for label in path.split("/"):
        key = _key(key, label)
    return key


class Page:
    """The containers of a page and its pieces of text, in page order."""

    def __init__(self, html: str):
        self.parent, self.labels, self.keys = [-1], [ROOT], [_key(0, ROOT)]
        self.container, self.landmark, self.apart = [True], [False], [False]
        self.pieces: list[tuple[int, int, bool, str]] = []  # block, element, whether in a link, text
        self.block = 0
        self.open: list[tuple[str, int]] = []
        self.count: dict[str, int] = {}
        at = 0
        for found in MARKUP.finditer(html):
            if found.start() > at:
                self._text(html[at:found.start()])
            at = found.end()
            tag = found[4]
            if tag is None:
                continue
            if found[3]:
                self._end(tag.lower())
            else:
                self._start(tag.lower(), found[5])
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.block, self.open[-1][1] if self.open else 0, self.count.get("a", 0) > 0,
                                unescape(text) if "&" in text else text))

    def _pop(self, depth: int) -> None:
        for name, _ in self.open[depth:]:
            self.count[name] -= 1
            self.block += name in BLOCKS
        del self.open[depth:]

    def _close(self, names: set[str] | frozenset[str], borders: set[str] | frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these names, unless a border lies between."""
        if any(self.count.get(name) for name in names):
            for depth in reversed(range(len(self.open))):
                if self.open[depth][0] in names:
                    return self._pop(depth)
                if self.open[depth][0] in borders:
                    return None

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        self._close({tag})

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._close({"p"})
            self.block += 1
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag == "a":
            self._close({"a"})
        if tag == "br" or tag in CELLS:
            self.pieces.append((self.block, 0, False, " "))
        if tag in VOID or tag in ("html", "head", "body"):
            return
        label, apart, header, landmark = _label(tag, attributes if "=" in attributes else "")
        element = self.open[-1][1] if self.open else 0
        if tag in CONTAINERS or apart or header:
            self.parent.append(element)
            self.labels.append(label)
            self.keys.append(_key(self.keys[element], label))
            self.container.append(tag in CONTAINERS)
            self.landmark.append(landmark)
            if tag in LANDMARKS and not apart:
                self._hold(element, tag)
            self.apart.append(apart or header and not any(self.count.get(name) for name in LANDMARKS))
            element = len(self.parent) - 1
        elif tag not in BLOCKS and tag != "a":
            return
        self.open.append((tag, element))
        self.count[tag] = self.count.get(tag, 0) + 1

    def _hold(self, element: int, tag: str) -> None:
        """A form around an article, and anything around the main part, belong to the page's frame."""
        while element > 0 and (tag == "main" or self.count.get("form")):
            if tag == "main" or self.labels[element].split(".")[0] == "form":
                self.apart[element] = False
            element = self.parent[element]

    def _inside(self, keys: set[int]) -> list[bool]:
        """Which elements lie in a container with one of the keys and in nothing that is apart."""
        inside, apart = [], []
        for number, parent in enumerate(self.parent):
            apart.append(self.apart[number] or parent >= 0 and apart[parent])
            inside.append(self.keys[number] in keys or parent >= 0 and inside[parent])
        return [a and not b for a, b in zip(inside, apart)]

    def best_container(self) -> int | None:
        """The container with most of the plain text and fewest links; None for a page without text."""
        usable = self._inside({self.keys[0]})
        plain, linked = [0] * len(usable), [0] * len(usable)
        for _, element, link, text in self.pieces:
            if usable[element]:
                (linked if link else plain)[element] += len(text.strip())
        for number in range(len(usable) - 1, 0, -1):
            plain[self.parent[number]] += plain[number]
            linked[self.parent[number]] += linked[number]
        if not plain[0]:
            return None

        def score(n: int) -> float:
            return plain[n] * (plain[n] / (plain[n] + linked[n])) ** 2 * (LANDMARK_BONUS if self.landmark[n] else 1)

        return max((n for n in range(len(usable)) if usable[n] and self.container[n] and plain[n]),
                   key=lambda n: (score(n), n))

    def path(self, element: int) -> str:
        labels = []
        while element >= 0:
            labels.append(self.labels[element])
            element = self.parent[element]
        return "/".join(reversed(labels))

    def text(self, paths: list[int]) -> str:
        """The text in the containers of the first key that the page has, or in its own best one."""
        own = set(self.keys)
        key = next((key for key in paths if key in own), None)
        if key is None:
            best = self.best_container()
            if best is None:
                return ""
            key = self.keys[best]
        inside = self._inside({key})
        blocks: dict[int, list[str]] = {}
        for block, element, _, text in self.pieces:
            if inside[element] or text == " ":
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def host_of(url: str) -> Column:
    """The lower-case host name of a URL column, null if there is none."""
    found = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", found)


def host_paths(pages: DataFrame, least_votes: float = LEAST_VOTES) -> DataFrame:
    """(host, paths): the container paths that pages of (host, html) vote for, most votes first.

    Only paths with a share of ``least_votes`` or more of the host's votes count, which bounds
    their number. Votes are added up before the shuffle, so a very large host stays a few rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                votes = []
                for html in part.column("html"):
                    page = Page(html.as_py() or "")
                    best = page.best_container()
                    votes.append(None if best is None else page.path(best))
                yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(votes, pa.string())], ["host", "path"])

    votes = (pages.where("host is not null").select("host", "html").mapInArrow(run, "host string, path string")
             .where("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes")))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    return votes.withColumn("share", share).where(F.col("share") >= least_votes).groupBy("host").agg(
        ranked["path"].alias("paths"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in a column ``text``; the column ``html`` is left out.

    The text is that of the article: menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments are gone. Each block is one line, with white space turned into
    single spaces. A null or empty page and one without text give an empty string. Pages without
    a host in their URL follow their own best container. A column already named like ``text`` is
    replaced, all others travel along.

    Winning paths are stored first. Spark then joins them by broadcast if they are small, and by
    sorting otherwise.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "host-paths")
    host_paths(pages.select(host_of(url).alias("host"), F.col(html).alias("html"))).write.parquet(folder)
    paths = spark.read.parquet(folder)
    others = [F.col(f"`{name}`") for name in pages.columns if name not in (html, text)]
    rows = pages.select(F.struct(*others).alias("others"), F.col(html).alias("html"), host_of(url).alias("host"))
    joined = rows.join(paths, "host", "left").select("others", "html", "paths")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = lru_cache(maxsize=1 << 16)(path_key)
        for batch in batches:
            for part in slices(batch, "html"):
                made = [Page(html.as_py() or "").text([key(path) for path in paths.as_py() or ()])
                        for html, paths in zip(part.column("html"), part.column("paths"))]
                yield with_column(part.select(["others"]), "text", pa.array(made, pa.string()))

    done = joined.mapInArrow(run, T.StructType([joined.schema["others"], T.StructField("text", T.StringType())]))
    return done.select("others.*", F.col("text").alias(text))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
