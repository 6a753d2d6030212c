"""Main text of web pages by markup and by differencing against the page with the nearest URL.

Pages are sorted by host and URL path. Each page is aligned, line by line, with
the neighbour that shares more of its path, by longest common subsequence;
shared lines are template text. Markup settles two cases that differencing
can't: text inside an article or main element stays even where a copy of the
article has the nearest URL, and menus, adverts and the like go even where they
differ from page to page. A page without an article or main element keeps the
remaining lines that its neighbour lacks.

Defined results: a null or empty page has an empty text; pages without a URL
share one host; rows that repeat a page are neighbours like any others.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import chain
from math import isqrt
from zlib import compress, decompress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tallyframe.llm import tables
from tallyframe.operators.ordered import range_bucket

#: Comments, elements whose content is no text, and tags; an unclosed one reaches to the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">]++)*+)(?:>|\Z)", re.S | re.I)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that never hold content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a line of text.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table "
             "tbody td tfoot th thead tr ul".split())
CONTENT = {"article", "main"}
#: Elements that hold no article text; a header does inside an article, where it holds the title.
CHROME = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
#: Words in class, id and role attributes that mark such text, too.
CHROME_LABELS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                    "footer login menu modal nav navbar navigation newsletter notice popup promo related search share sidebar "
                    "social sponsor sponsored subscribe toolbar widget".split())
#: A whole page can carry such a label as well (a body of class "has-sidebar").
NEVER_CHROME = {"html", "body", *CONTENT}


def _is_chrome(name: str, attributes: str, in_content: bool) -> bool:
    if name in NEVER_CHROME:
        return False
    if name in CHROME or name == "header" and not in_content:
        return True
    return bool(attributes) and any(word in CHROME_LABELS for found in LABELS.findall(attributes)
                                    for word in re.split(r"[\s_-]+", "".join(found).lower()))


def page_lines(html: str) -> list[tuple[str, str]]:
    """Text lines of a page in order, each with its kind: ``content``, ``chrome`` or ``open``."""
    lines, piece, stack, at = [], [], [], 0

    def end_line() -> None:
        if piece and (text := " ".join(unescape("".join(piece)).split())):
            lines.append((text, stack[-1][1] if stack else "open"))
        piece.clear()

    for tag in MARKUP.finditer(html):
        piece.append(html[at:tag.start()])
        at, name = tag.end(), (tag[3] or "").lower()
        if name in BLOCKS:
            end_line()
        elif name == "br":
            piece.append(" ")
        if not name or name in VOID:
            continue
        if tag[2]:
            place = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if place is not None:
                if any(kind != stack[place - 1][1] if place else kind != "open" for _, kind in stack[place:]):
                    end_line()
                del stack[place:]
            continue
        if name in BLOCKS:  # a new block ends an open paragraph and whatever was left open in it
            place = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] in BLOCKS), None)
            if place is not None and (stack[place][0] == "p" or stack[place][0] == name == "li"):
                del stack[place:]
        kind = stack[-1][1] if stack else "open"
        if kind != "chrome":
            new = "chrome" if _is_chrome(name, tag[4], kind == "content") else "content" if name in CONTENT else kind
            if new != kind:
                end_line()
            kind = new
        if tag[4].endswith("/") and name not in BLOCKS:
            continue
        stack.append((name, kind))
    piece.append(html[at:])
    end_line()
    return lines


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """Places in ``a`` of a longest common subsequence.

    A row of the alignment is one long integer with a bit for each line of
    ``b``: 0 where the subsequence grows. Rows follow from each other by a few
    operations on whole integers, so repeated lines cost nothing extra. Only
    some rows are kept; those between them are worked out again on the way back.
    """
    places: dict[int, int] = defaultdict(int)
    for j, line in enumerate(b):
        places[line] |= 1 << j
    every, step = (1 << len(b)) - 1, max(1, isqrt(len(a)))

    def rows(row: int, low: int) -> Iterator[int]:
        yield row
        for line in a[low: low + step]:
            grown = row & places.get(line, 0)
            row = (row + grown | row - grown) & every
            yield row

    kept = [every]
    for low in range(0, len(a), step):
        *_, last = rows(kept[-1], low)
        kept.append(last)
    found, i, j = set(), len(a), len(b)
    for low in reversed(range(0, len(a), step)):
        between = list(rows(kept[low // step], low))
        while i > low and j:
            if between[i - low] >> (j - 1) & 1:
                j -= 1
            else:
                i -= 1
                if between[i - low] >> (j - 1) & 1:
                    found.add(i)
                    j -= 1
    return found


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each line of every page, its text as far as markup tells, and the places of lines that it leaves open."""
    for batch in batches:
        rows = []
        for html in batch["html"]:
            lines = page_lines(html.as_py() or "")
            keep = "content" if any(kind == "content" for _, kind in lines) else "open"
            hashes = [int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True) for text, _ in lines]
            kept = [(i, text) for i, (text, kind) in enumerate(lines) if kind == keep]
            # Packed, since the texts are most of what the sort moves.
            rows.append((hashes, compress("\n".join(text for _, text in kept).encode(), 1),
                         [i for i, _ in kept] if keep == "open" else []))
        hashes, kept, places = zip(*rows) if rows else ((),) * 3
        yield pa.RecordBatch.from_arrays(
            [batch["page"], batch["host"], batch["path"], pa.array(hashes, pa.list_(pa.int64())),
             pa.array(kept, pa.binary()), pa.array(places, pa.list_(pa.int32()))],
            ["page", "host", "path", "lines", "kept", "open"])


def _shared_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _without_template(before: dict | None, page: dict, after: dict | None) -> tuple[str, int]:
    """Text of a page, and how many lines it shares with the neighbour that has more of its path."""
    near = [(-_shared_start(page["path"], other["path"]), k, other["lines"])
            for k, other in enumerate((before, after)) if other and other["host"] == page["host"]]
    template = common_lines(page["lines"], min(near)[2]) if near else set()
    text = decompress(page["kept"]).decode()
    if page["open"]:
        text = "\n".join(line for i, line in zip(page["open"], text.split("\n")) if i not in template)
    return text, len(template)


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages that come sorted by URL; only a page and its two neighbours are held.

    Rows with a ``copy`` number above 0 serve as neighbours only.
    """
    first = next(batches, None)
    if first is None:
        return
    kind = first.schema.field("page").type.field("id").type
    pages = (row for batch in chain([first], batches) for low in range(0, len(batch), 200)
             for row in batch.slice(low, 200).to_pylist())
    before, page, done = None, next(pages, None), []

    def batch_of(rows: list) -> pa.RecordBatch:
        ids, urls, texts, n = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(urls, pa.string()), pa.array(texts, pa.string()),
                                           pa.array(n, pa.int32())], ["id", "url", "text", "n_template"])

    while page:
        after = next(pages, None)
        if not page["copy"]:
            done.append((page["page"]["id"], page["page"]["url"], *_without_template(before, page, after)))
        before, page = page, after
        if len(done) == 500 or done and not page:
            yield batch_of(done)
            done = []


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: the id and URL columns, ``text`` and ``n_template``, the lines shared with the nearest page."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    # What follows the scheme, up to the first slash, question mark or hash, is the host; the path leaves query and fragment out.
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    page = F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    source = pages.select(page.alias("page"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    lines = source.mapInArrow(
        _read_pages, f"page {source.schema['page'].dataType.simpleString()}, host string, path string, lines array<long>, "
                     "kept binary, open array<int>")
    # Range boundaries come from the URLs alone, so that no page is parsed twice.
    known = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    order = [F.col("host"), F.col("path"), known("page.url"), known("page.id")]
    urls = source.select("page", "host", "path")
    key, bucket = range_bucket(urls, order)
    # The first and last page of each bucket also go to the bucket beside it, as neighbours of the pages there.
    ends = urls.groupBy(bucket.alias("bucket")).agg(F.min(key).alias("first"), F.max(key).alias("last"))
    ranges, beside = sorted(ends.collect(), key=lambda e: e["bucket"]), {}
    for left, right in zip(ranges, ranges[1:]):
        beside.setdefault(left["last"], []).append(right["bucket"])
        beside.setdefault(right["first"], []).append(left["bucket"])
    edges = pages.sparkSession.createDataFrame(
        list(beside.items()), StructType([StructField("edge", ends.schema["first"].dataType), StructField("beside", ArrayType(IntegerType()))]))
    places = F.concat(F.array(bucket.cast("int")), F.coalesce("beside", F.array().cast("array<int>")))
    spread = lines.join(F.broadcast(edges), key == F.col("edge"), "left").select(
        "page", "host", "path", "lines", "kept", "open", F.posexplode(places).alias("copy", "bucket")).withColumn(
        "kept", F.when(F.col("copy") == 0, F.col("kept")))
    kind = pages.schema[id_col].dataType.simpleString()
    return spread.repartition("bucket").sortWithinPartitions("bucket", *order).drop("bucket").mapInArrow(
        _difference, f"id {kind}, url string, text string, n_template int").withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_text(tables.read(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
