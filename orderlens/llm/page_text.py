"""The main text of web pages, by markup and by comparison with the nearest page.

Pages of one host share their frame. Each page is paired with the one whose URL path
comes next to its own, the lines of both are aligned by longest common subsequence, and
lines that both have are deleted. Markup decides first where it is plain: menus, forms and
the like never count. Inside an article whole boxes are deleted, such as a ``div`` whose every
line the other page has too. Its running text stays, because writers repeat themselves, and
so does everything on pages that are mostly alike, because nearby pages may be copies.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import stored

# Elements whose content is no text of the page.
DROPPED = frozenset("""head script style noscript template iframe object svg canvas nav footer aside form button select
textarea dialog menu audio video""".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be missing, and the elements whose start then ends them; any block ends a paragraph.
OPEN_ENDED = {"p": frozenset(), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
              "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}}
# Words in class, id and role that mark something other than the article.
FRAME_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner cookie
cookies consent gdpr notice alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar
footer masthead comment comments disqus respond newsletter subscribe signup share sharing social related
recommended complementary contentinfo search login toolbar""".split())
# Of these, words that no section of an article has its id from, and words that only say what form a frame has.
FRAME_IDS = frozenset("""ad ads advert adverts advertisement advertising sponsored cookie cookies consent gdpr popup modal navbar
breadcrumb breadcrumbs sidebar comment comments disqus respond newsletter""".split())
FORM_WORDS = frozenset("area widget widgets list section box container wrapper wrap block bar form thread inner outer links buttons posts".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a site's template puts into an article as a whole; paragraphs, headings and quotations are running text.
BOXES = frozenset("div section ul ol dl table".split())
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*+>""", re.S | re.I | re.X)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACE = re.compile(r"\s+")


def names_frame(mark: str, telling: frozenset[str]) -> bool:
    """Whether a whole name, such as ``comments-area``, stands for a frame: a telling word, and no word that means something else."""
    words = re.findall("[a-z]+", mark)
    return not telling.isdisjoint(words) and all(w in FRAME_WORDS or w in FORM_WORDS for w in words)


def is_frame(name: str, rest: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article.

    Inside an article only whole names tell, and few ids, because its headings often give their words to ids.
    """
    if name in DROPPED or name == "header" and not in_article:
        return True
    if "=" not in rest or name in ("html", "body"):
        return False
    marks = [(kind.lower(), "".join(value).lower()) for kind, *value in MARKS.findall(rest)]
    if in_article and name not in ("article", "main"):
        return any(names_frame(mark, FRAME_IDS if kind == "id" else FRAME_WORDS)
                   for kind, value in marks if kind != "id" or name not in HEADINGS for mark in value.split())
    words = {w for _, value in marks for w in (value.split() if in_article else re.split(r"[^a-z]+", value))}
    return bool(words & (FRAME_WORDS if name not in ("article", "main") else {"comment", "comments"}))


def ends_dropped(dropped: str, within: list[str], name: str, close: bool) -> bool:
    """Whether a tag ends a dropped element that may lack its end tag. ``within`` holds the elements open inside it."""
    if name in INLINE or name in VOID:
        return False
    if close:
        if name not in within:
            return True
        while within.pop() != name:
            pass
        return False
    if all(w in OPEN_ENDED for w in within) and (name in OPEN_ENDED[dropped] or dropped == "p" and name not in DROPPED):
        return True
    within.append(name)
    return False


def page_lines(html: str, boxes: list[tuple[int, int]] | None = None) -> tuple[list[str], list[str]]:
    """The lines inside the page's article and those outside it, without what markup rules out.

    ``boxes`` receives the first line and the end of every box inside the article.
    """
    lines: tuple[list[str], list[str]] = ([], [])
    opened: list[tuple[str, int]] = []
    text: list[str] = []
    at = inside = depth = 0
    dropped = ""
    within: list[str] = []

    def end_line() -> None:
        if text and (line := SPACE.sub(" ", unescape("".join(text))).strip()):
            lines[0 if inside else 1].append(line)
        text.clear()

    def end_box(name: str) -> None:
        if any(name == box for box, _ in opened):
            box = ""
            while box != name:
                box, start = opened.pop()
                if boxes is not None and start < len(lines[0]):
                    boxes.append((start, len(lines[0])))

    for tag in TAG.finditer(html):
        if not dropped:
            text.append(html[at:tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name, close = tag["name"].lower(), bool(tag["close"])
        if dropped in OPEN_ENDED:
            if not ends_dropped(dropped, within, name, close):
                continue
            own, dropped = close and name == dropped, ""
            if own:
                continue
        elif dropped:
            if name == dropped:
                depth += -1 if close else 1
                if depth == 0:
                    dropped = ""
            continue
        if name not in INLINE:
            end_line()
        if close:
            if name in BOXES:
                end_box(name)
            inside = max(inside - (name in ("article", "main")), 0)
        elif name not in VOID and is_frame(name, tag["rest"], inside > 0):
            dropped, depth, within = name, 1, []
        else:
            inside += name in ("article", "main")
            if inside and name in BOXES:
                opened.append((name, len(lines[0])))
    if not dropped:
        text.append(html[at:])
    end_line()
    return lines


def without_shared(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without those that a longest common subsequence with ``other`` has.

    The n-th occurrence of a line is aligned with the n-th in the other page only, which
    keeps the work near linear. Pages with the same lines are copies and show no frame: nothing goes.
    """
    def numbered(found: list[str]) -> list[tuple[str, int]]:
        seen: Counter[str] = Counter()
        return [(line, seen.update([line]) or seen[line]) for line in found]

    if lines == other:
        return lines
    place = {line: i for i, line in enumerate(numbered(other))}
    ends: list[int] = []
    chain: list[tuple[int, int]] = []
    heads: list[int] = []
    for i, line in enumerate(numbered(lines)):
        if line in place:
            k = bisect_left(ends, place[line])
            chain.append((i, heads[k - 1] if k else -1))
            ends[k:k + 1], heads[k:k + 1] = [place[line]], [len(chain) - 1]
    shared, link = set(), heads[-1] if heads else -1
    while link >= 0:
        i, link = chain[link]
        shared.add(i)
    return [line for i, line in enumerate(lines) if i not in shared]


def line_marks(lines: list[str]) -> list[int]:
    """A hash for each line, other than those of equal lines before it."""
    seen: Counter[str] = Counter()
    return [xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace"), seen.update([line]) or seen[line]) >> 1 for line in lines]


def shared_boxes(marks: list[int], other: list[int], sizes: list[int], boxes: list[tuple[int, int]]) -> list[int]:
    """Places of the article lines in boxes that the article ``other`` has too.

    None if half the text or more is shared: then the pages are copies, and what they share is no frame.
    """
    left = set(without_shared(marks, other))
    if 2 * sum(n for n, mark in zip(sizes, marks, strict=True) if mark not in left) >= sum(sizes):
        return []
    own = [0, *accumulate(mark in left for mark in marks)]
    turns = [0] * (len(marks) + 1)
    for start, end in boxes:
        if own[start] == own[end]:
            turns[start] += 1
            turns[end] -= 1
    return [i for i, depth in enumerate(accumulate(turns)) if depth]


def main_text(pages: DataFrame, rows_per_range: int | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    ``text`` is the article: character references decoded, white space inside a block turned
    into one blank, blocks joined by one blank. Boxes inside it that the article of the nearest page of the
    host has too are left out. A page without an article element gives all lines that markup does not rule out
    and that the nearest page does not share. The only page of a host, and pages without a host,
    keep them all. Null or empty html gives empty text. Rows that repeat give repeated rows.

    Pages are put in order of host and path in ranges, of about ``rows_per_range`` pages if given, and
    each range borrows the pages next to it. So every page meets its neighbour, however large its host is.
    Only hashes of the lines take part in this; the texts are read again for the result.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {name: [] for name in ("article", "sizes", "starts", "ends", "around")}
            for html in batch["html"].to_pylist():
                boxes: list[tuple[int, int]] = []
                article, around = page_lines(html or "", boxes)
                for name, value in zip(out, (line_marks(article), [len(line) for line in article], [a for a, _ in boxes],
                                             [b for _, b in boxes], line_marks(around)), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in place), *(pa.array(v, pa.list_(pa.int64() if k in ("article", "around") else pa.int32()))
                                                     for k, v in out.items())], [*place, *out])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(html or "") for html in batch["html"].to_pylist()]
            yield pa.record_batch({"row": batch["row"], "page_id": batch["page_id"], "url": batch["url"],
                                   "lines": pa.array([article or around for article, around in found], pa.list_(pa.string()))})

    place = ("host", "path", "page_id", "row")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    path = F.regexp_extract(F.coalesce("url", F.lit("")), "://[^/?#]*(.*)", 1)
    kind = pages.schema["page_id"].dataType.simpleString()
    # Rows that are equal in all three columns have one ``row``, and one place in the order.
    known = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html", F.isnull("page_id"), F.isnull("url")).alias("row"))
    marks = stored(known.select(host.alias("host"), path.alias("path"), "page_id", "row", "html").mapInArrow(
        mark, f"host string, path string, page_id {kind}, row long, article array<long>, sizes array<int>, starts array<int>, "
              "ends array<int>, around array<long>"), "page_marks")
    ranges = [marks.count() // rows_per_range + 1] if rows_per_range else []
    ordered = stored(marks.dropDuplicates(["row"]).repartitionByRange(*ranges, *place).withColumn("range", F.spark_partition_id()), "page_order")

    page = F.struct(*marks.columns)
    edges = ordered.groupBy("range").agg(F.min_by(page, F.struct(*place)).alias("first"), F.max_by(page, F.struct(*place)).alias("last"))
    along = Window.orderBy("range")
    borrowed = (edges.select("last.*", F.lead("range").over(along).alias("range"))
                .unionByName(edges.select("first.*", F.lag("range").over(along).alias("range"))).where("range IS NOT NULL"))
    near = Window.partitionBy("range").orderBy(*place)
    beside = [F.when(step("host").over(near) == F.col("host"), F.struct(step("article").over(near).alias("article"),
                                                                         step("around").over(near).alias("around"))) for step in (F.lag, F.lead)]
    paired = (ordered.withColumn("own", F.lit(True)).unionByName(borrowed.withColumn("own", F.lit(False)))
              .withColumn("other", F.coalesce(*beside)).where("own AND host != '' AND other IS NOT NULL"))

    @F.pandas_udf("array<int>")
    def shared(article: pd.Series, sizes: pd.Series, starts: pd.Series, ends: pd.Series, around: pd.Series,
               other_article: pd.Series, other_around: pd.Series) -> pd.Series:
        found = []
        for a, n, start, end, b, other_a, other_b in zip(article, sizes, starts, ends, around, other_article, other_around, strict=True):
            if len(a):
                found.append(shared_boxes(a.tolist(), other_a.tolist(), n.tolist(), list(zip(start.tolist(), end.tolist(), strict=True))))
            else:
                left = set(without_shared(b.tolist(), other_b.tolist()))
                found.append([i for i, line in enumerate(b.tolist()) if line not in left])
        return pd.Series(found)

    frames = stored(paired.select("row", shared("article", "sizes", "starts", "ends", "around", "other.article", "other.around").alias("frame"))
                    .where(F.size("frame") > 0), "page_frames")
    own = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "frame"), lambda i: F.get("lines", i))
    return (known.mapInArrow(read, f"row long, page_id {kind}, url string, lines array<string>").join(frames, "row", "left")
            .select("page_id", "url", F.array_join(F.when(F.col("frame").isNull(), F.col("lines")).otherwise(own), " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
