"""Main text of web pages, with the help of a style tree for each site.

The pages of a host share templates.  Merged into one tree, their elements
show which branches matter: where pages differ in what a branch holds, its
entropy is high and it carries content; where nearly all pages hold the same,
it is decoration.  Copies of a page count once, so they don't make its story
look like decoration.  Branches of low importance are cut from each page that
doesn't mark its article, as are from all pages elements that declare
themselves menus, adverts, forms and the like, whose texts may well differ from
page to page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import work

#: A branch is cut if its entropy is below this share of what it would be if all pages differed,
LEAST_IMPORTANCE = 0.3
#: and if this many different pages have it.
LEAST_PAGES = 10
#: Rows of cut branches that may be sent to every task; more are joined by host.
BROADCAST_ROWS = 50_000

#: Elements without main text.
SKIPPED = frozenset("head title nav header footer aside form button select dialog menu template noscript svg iframe object "
                    "canvas audio video map".split())
#: Names in class, id or role that mark such elements, alone or at the end of a compound name ("top-nav"),
SKIPPED_NAMES = frozenset("ad ads advert adverts advertisement sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
                          "header footer masthead sidebar aside complementary contentinfo banner cookie cookies consent notice alert "
                          "popup modal newsletter subscribe share social related comment comments replies respond disqus search "
                          "form".split())
#: also before words for a part or a holder of them ("nav-link"),
PARTS = frozenset("link links item items list button buttons btn bar box slot unit block widget widgets icon icons posts container "
                  "wrapper wrap".split())
#: but not after words that tell how an element relates to them ("no-ads", "has-sidebar").
RELATIONS = frozenset("no non not without with has have hide hides hidden show shows above below before after beside".split())
#: Elements that hold the page's text whatever their names say.
NEVER_SKIPPED = frozenset("html body main article".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
#: Branches within the element that a page marks as its article.
MARKED = re.compile(r"/(?:article|main)(?:[./]|$)")
#: Elements that the start of another block ends.
ENDED = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
         "th": {"td", "th", "tr"}, "option": {"option"}}
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(script|style|textarea|xmp)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*(?:>|$)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|$)", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@lru_cache(1 << 14)
def names_skip(names: str) -> bool:
    """Whether one of an element's names, in lower case, says that it has no main text."""
    for name in names.split():
        words = re.findall("[a-z]+", name)
        while len(words) > 1 and words[-1] in PARTS:
            words.pop()
        if words and words[-1] in SKIPPED_NAMES and RELATIONS.isdisjoint(words):
            return True
    return False


def text_blocks(page: str) -> list[tuple[str, str]]:
    """(branch, text) of each block in page order, without skipped elements.

    A branch is the path of block elements with their classes.  White space
    within a block, line breaks included, is one space.  Inline elements are
    followed only from a skipped one to its end.
    """
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, branch, skipped
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((stack[-1][1], text))
            parts.clear()

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at and not stack[-1][2]:
            parts.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag or (tag in INLINE and not (m[4] or m[7] or stack[-1][2])):
            continue
        closing, attributes = bool(m[2] or m[5]), m[4] or m[7] or ""
        if tag in VOID:
            parts.append(" ") if not stack[-1][2] else None
            continue
        names = " ".join(a[2] or a[3] or a[4] or "" for a in ATTRIBUTE.finditer(attributes)).lower() if "=" in attributes else ""
        skipped = tag in SKIPPED or (tag not in NEVER_SKIPPED and names_skip(names))
        if tag in INLINE and not (skipped or stack[-1][2]):
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                if tag not in INLINE:
                    end_block()
                del stack[depth:]
            continue
        if tag in INLINE:
            stack.append((tag, stack[-1][1], True))
            continue
        end_block()
        ended = ENDED.get(stack[-1][0], frozenset())
        if ended is None or tag in ended:
            stack.pop()
        name = f"{tag}.{names}" if names else tag
        stack.append((tag, f"{stack[-1][1]}/{name}", skipped or stack[-1][2]))
    if at < len(page) and not stack[-1][2]:
        parts.append(page[at:])
    end_block()
    return blocks


def main_text(page: str, cut: frozenset[str] = frozenset()) -> str:
    """The blocks of a page's article, whole.

    Where the page marks no article or main element, all its blocks count but
    those of the branches in ``cut``.
    """
    blocks = text_blocks(page)
    marked = [text for branch, text in blocks if MARKED.search(branch)]
    return " ".join(marked or [text for branch, text in blocks if branch not in cut])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: (host, page, branch, content) for each branch of the batch's different pages.

    Page and content are hashes of the text blocks, so pages that differ only
    in markup or skipped elements are copies.
    """
    for batch in batches:
        pages: dict[tuple[str, int], dict[str, xxhash.xxh3_64]] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks = text_blocks(page)
            key = host, xxhash.xxh3_64_intdigest(repr(blocks)) - (1 << 63)
            if key not in pages:
                held = pages[key] = {}
                for branch, text in blocks:
                    held.setdefault(branch, xxhash.xxh3_64()).update(text)
        rows = [(*key, branch, content.intdigest() - (1 << 63)) for key, held in pages.items() for branch, content in held.items()]
        host, page, branch, content = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_pydict({"host": pa.array(host, pa.string()), "page": pa.array(page, pa.int64()),
                                          "branch": pa.array(branch, pa.string()), "content": pa.array(content, pa.int64())})


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every branch of every site: host, branch, pages, importance.

    ``pages`` has host and html; copies of a page count once per host.
    Importance is the entropy of the branch's contents over the host's pages,
    as a share of the most that many pages can have.  Copies are dropped and
    contents counted before each shuffle, so one large host is spread over its
    pages, branches and contents.
    """
    counts = pages.mapInArrow(_contents, "host string, page long, branch string, content long").distinct()
    counts = counts.groupBy("host", "branch", "content").agg(F.count("*").alias("n"))
    totals = counts.groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"))
    entropy = F.log("pages") - F.col("same") / F.col("pages")
    return totals.select("host", "branch", "pages", F.when(F.col("pages") > 1, entropy / F.log("pages")).otherwise(1.0).alias("importance"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, its url and ``text``, empty if there is none.

    Null counts as an empty page, and pages without a url share the host "".
    """
    url = F.col(work.quoted(url_col)).cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    rows = pages.select(F.col(work.quoted(id_col)).alias("id"), url.alias("url"), host.alias("host"),
                        work.whole_text(work.quoted(html_col)).alias("html"))
    tree = style_tree(rows.select("host", "html"))
    cut = tree.where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE)
                     & ~F.col("branch").rlike(MARKED.pattern))
    cut = work.stored(cut.select("host", "branch"), work.new_folder(pages.sparkSession, "cut-branches"))
    few = cut.count() <= BROADCAST_ROWS
    cut = cut.groupBy("host").agg(F.collect_list("branch").alias("cut"))
    rows = rows.join(F.broadcast(cut) if few else cut, "host", "left")
    kind, id_type = pages.schema[id_col].dataType.simpleString(), work.arrow_type(pages, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, frozenset(branches or ())) for page, branches in
                     zip(batch.column("html").to_pylist(), batch.column("cut").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(id_type), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])

    found = rows.select("id", "url", "html", "cut").mapInArrow(run, f"id {kind}, url string, text string")
    return found.toDF(id_col, url_col, "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
