"""Extract the main text of web pages by wrapper induction.

Pages of one host share a template.  Aligning their DOM trees by simple tree
matching shows which nodes stay constant and which vary; the deepest container
that holds most of the varying text is where the host keeps its articles.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.names import free_name, quoted
from quarry.sources.tables import read_table
from quarry.workspace import durable

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>[^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements and names in class, id or role that mark what isn't part of an article.
ASIDE_TAGS = set("aside button dialog footer form head menu nav select svg object audio video canvas".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies"
    " disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related replies share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that are never asides, whatever their names.
FRAMES = set("html body main article".split())
#: An element with a larger share of a page's text is no aside, whatever its names.
WRAPS = 0.9
#: Elements nested deeper count as part of the one at this depth, as in browsers.
DEEPEST = 500
#: Text inside a host's articles is only taken as template if so many other pages have it.
LEAST_COPIES = 5
HEADING = re.compile(r"/h[1-6](?:[.][^/]*)?$")
Leaf = tuple[str, int, tuple[str, ...], str]


def leaves(page: str) -> list[Leaf]:
    """(path of its element, number of its block, paths of the elements around it that
    are named like asides, text) of each piece of text outside of aside elements."""
    found: list[Leaf] = []
    stack: list[tuple[str, str, tuple[str, ...] | None]] = [("", "", ())]
    block = at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            found.append((stack[-1][1], block, stack[-1][2], html.unescape(page[at : token.start()])))
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in VOID:
            if tag in ("br", "hr") and found:
                found.append((stack[-1][1], block, stack[-1][2], " "))
            block += tag == "hr"
            continue
        block += tag in BLOCKS
        closed = tag if token["end"] or tag in ("li", "td", "th", "tr", "dt", "dd", "option") else "p" if tag in BLOCKS else None
        if closed:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == closed:
                    del stack[i:]
                    break
                if not token["end"] and stack[i][0] in BLOCKS:
                    break
        if not token["end"]:
            names = " ".join(x or y or z for x, y, z in NAMES.findall(token["attributes"])).lower().replace("/", "-").split()
            above, named = stack[-1][1:]
            path = f"{above}/{'.'.join([tag, *names])}" if len(stack) <= DEEPEST else above
            if tag in ASIDE_TAGS or (tag == "header" and "/article" not in above):
                named = None
            elif named is not None and tag not in FRAMES and not ASIDE_NAMES.isdisjoint(names):
                named = (*named, path)
            stack.append((tag, path, named))
    if at < len(page):
        found.append((stack[-1][1], block, stack[-1][2], html.unescape(page[at:])))
    return [x for x in found if x[2] is not None]


def without_asides(pieces: list[Leaf], root: str = "", slots: set[str] | None = None) -> list[Leaf]:
    """Leave out elements named like asides, given ``slots`` only those at these paths;
    never one that holds ``root`` or nearly all text."""
    sizes: dict[str, int] = {}
    for _, _, named, text in pieces:
        for path in named:
            sizes[path] = sizes.get(path, 0) + len(text)
    most = WRAPS * sum(len(x[3]) for x in pieces)
    asides = {p for p, n in sizes.items() if n <= most and (slots is None or p in slots) and not f"{root}/".startswith(f"{p}/")}
    return [x for x in pieces if asides.isdisjoint(x[2])]


def blocks_of(pieces: list[Leaf]) -> list[tuple[str, str]]:
    """(path of its first piece, text with single spaces) of each block that has text."""
    blocks: dict[int, tuple[str, list[str]]] = {}
    for path, block, _, text in pieces:
        blocks.setdefault(block, (path, []))[1].append(text)
    lines = ((path, " ".join("".join(own).split())) for path, own in blocks.values())
    return [x for x in lines if x[1]]


def block_key(block: tuple[str, str]) -> str:
    return hashlib.md5("\n".join(block).encode(errors="replace")).hexdigest()


Tree = dict[str, tuple[list[str], dict[str, int]]]


def tree(pieces: list[Leaf]) -> Tree:
    """Elements by their path: own text, and the paths of the children with their order.
    Equal siblings are merged; parents come before their children."""
    found: Tree = {"": ([], {})}
    for path, _, _, text in pieces:
        if text.strip():
            new = []
            at = path
            while at not in found:
                new.append(at)
                at = at.rpartition("/")[0]
            for below in reversed(new):
                siblings = found[below.rpartition("/")[0]][1]
                siblings[below] = len(siblings)
                found[below] = ([], {})
            found[path][0].append(text)
    return found


def heaviest_rising(items: list[tuple[int, int]]) -> tuple[int, list[int]]:
    """(weight, positions in ``items``) of the heaviest choice of (place, weight) whose
    places rise; all places differ."""
    places: list[int] = []  # where the best choices end, with ever larger totals
    totals: list[int] = []
    ends: list[int] = []
    before = []
    for i, (place, weight) in enumerate(items):
        at = bisect_left(places, place)
        before.append(ends[at - 1] if at else -1)
        total = weight + (totals[at - 1] if at else 0)
        worse = at
        while worse < len(places) and totals[worse] <= total:
            worse += 1
        places[at:worse], totals[at:worse], ends[at:worse] = [place], [total], [i]
    chosen, i = [], ends[-1] if ends else -1
    while i >= 0:
        chosen.append(i)
        i = before[i]
    return (totals[-1] if totals else 0), chosen[::-1]


def align(a: Tree, b: Tree) -> tuple[int, set[str]]:
    """Simple tree matching: size and paths of the largest match that keeps the order of
    siblings.  As siblings have different labels, nodes can only match at equal paths."""
    sizes: dict[str, int] = {}
    partners: dict[str, list[str]] = {}
    for path in reversed(a):  # children before their parents
        if path in b:
            places = b[path][1]
            shared = [child for child in a[path][1] if child in places]
            weight, chosen = heaviest_rising([(places[child], sizes[child]) for child in shared])
            sizes[path], partners[path] = weight + 1, [shared[i] for i in chosen]
    matched, later = set(), [""]
    while later:
        path = later.pop()
        matched.add(path)
        later += partners[path]
    return sizes[""], matched


def varying(a: Tree, b: Tree) -> dict[str, int]:
    """How many characters at and below each path of ``a`` differ from ``b``."""
    _, matched = align(a, b)
    sums: dict[str, int] = {}
    for path in reversed(a):
        text = a[path][0]
        own = sums.get(path, 0) + (0 if path in matched and text == b[path][0] else sum(map(len, text)))
        sums[path] = own
        if path:
            above = path.rpartition("/")[0]
            sums[above] = sums.get(above, 0) + own
    return sums


def compare_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, kind, key, n) from pages beside the reference page of their host:
    ``varying`` characters by path, pages by ``constant`` block and by ``slot``, the
    path of an element named like an aside, and all ``pages`` that aren't the reference."""
    known: dict[str, tuple[Tree, set[tuple[str, str]]]] = {}
    for batch in batches:
        sums: dict[str, Counter[str]] = {}
        counts: Counter[tuple[str, str, str]] = Counter()
        for host, page, reference in zip(*(batch[c].to_pylist() for c in ("host", "html", "reference"))):
            pieces = leaves(page)
            counts.update((host, "slot", path) for path in {p for x in pieces for p in x[2]})
            if page == reference:
                continue
            if host not in known:
                if len(known) > 200:
                    known.clear()
                own = leaves(reference)
                known[host] = tree(without_asides(own)), set(blocks_of(own))
            other, blocks = known[host]
            sums.setdefault(host, Counter()).update(varying(tree(without_asides(pieces)), other))
            counts.update((host, "constant", block_key(b)) for b in blocks.intersection(blocks_of(pieces)))
            counts[host, "pages", ""] += 1
        rows = [(host, "varying", path, n) for host, own in sums.items() for path, n in own.items() if n]
        rows += [(*key, n) for key, n in counts.items()]
        kinds = {"host": pa.string(), "kind": pa.string(), "key": pa.string(), "n": pa.int64()}
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def article_text(page: str | None, root: str | None, template: set[str] = frozenset(), slots: set[str] | None = None) -> str:
    """Text below ``root``, else of the article or main element, else of the page,
    without asides and without the blocks whose keys are in ``template``."""
    pieces = without_asides(leaves(page or ""), root or "", slots)
    inside = lambda test: [x for x in pieces if test(x[0])]
    chosen = (
        (root and inside(lambda p: f"{p}/".startswith(f"{root}/")))
        or inside(lambda p: re.search(r"/(article|main)\b", p))
        or pieces
    )
    blocks = blocks_of(chosen)
    own = [b for b in blocks if HEADING.search(b[0]) or block_key(b) not in template] if template else blocks
    # a page that is template for the most part is a copy of the reference page
    if 2 * sum(len(t) for _, t in own) < sum(len(t) for _, t in blocks):
        own = blocks
    return "\n".join(text for _, text in own)


def extract_texts(pages: pa.Array, roots: pa.Array, templates: pa.Array, slots: pa.Array) -> pa.Array:
    columns = (pages, roots, templates, slots)
    rows = ([x.as_py() for x in row] for row in zip(*columns))
    return pa.array([article_text(p, r, set(t or ()), None if s is None else set(s)) for p, r, t, s in rows], pa.string())


def reference_pages(pages: DataFrame) -> DataFrame:
    """One page of each host, the one with the smallest hash, from (``host``, ``html``)."""
    least = durable(pages.groupBy("host").agg(F.min(F.xxhash64("html")).alias("least")))
    chosen = pages.join(least.withColumnRenamed("host", "h"), (F.col("host") == F.col("h")) & (F.xxhash64("html") == F.col("least")))
    return durable(chosen.select("host", F.col("html").alias("reference")).dropDuplicates(["host"]))


def extract_articles(pages: DataFrame, most: float = 0.5, least_slots: float = 0.05) -> DataFrame:
    """Add ``text``, the main text of ``html``, to ``pages`` (``url``, ``html``).

    Every page is aligned with one reference page of its host.  A host's articles
    lie in the article or main element, else the deepest container, that holds more
    than ``most`` of its varying text.  All outside of it is template.  Inside, blocks that
    more than ``most`` of the pages share with the reference are template too, but only
    where that is at least ``LEAST_COPIES`` pages, and never headings: two articles may
    well have a sentence in common.
    Menus, forms and the like are left out as well, and elements named as adverts,
    comments and such where two pages and ``least_slots`` of all have them at that place.
    Where a page lacks that container, or a host has no two different pages, the
    article or main element serves, else the whole page, and names alone tell
    asides.  Blocks become lines with single spaces; null or empty html gives an
    empty text.  The result doesn't depend on how the rows are partitioned.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    filled = pages.where("html is not null").select(host.alias("host"), "html")
    found = durable(
        filled.join(reference_pages(filled), "host")
        .mapInArrow(compare_pages, "host string, kind string, key string, n long")
        .groupBy("host", "kind", "key")
        .agg(F.sum("n").alias("n"))
    )
    sums = found.where("kind = 'varying'").select("host", F.col("key").alias("path"), "n")
    totals = sums.where("path = ''").select("host", F.col("n").alias("total"))
    container = r"^.*/(?:article|main)\b[^/]*|^.*/(?:body|div|section|td)\b[^/]*"
    roots = (
        sums.withColumn("path", F.regexp_extract("path", container, 0))
        .where("path != ''")
        .groupBy("host", "path")
        .agg(F.max("n").alias("n"))
        .join(totals, "host")
        .where(F.col("n") > most * F.col("total"))
        .groupBy("host")
        .agg(F.max_by("path", F.struct(F.size(F.split("path", "/")), "path")).alias("wrapper_root"))
    )
    constant = (F.col("kind") == "constant") & (F.col("n") > most * F.col("others")) & (F.col("n") >= LEAST_COPIES)
    slot = (F.col("kind") == "slot") & (F.col("n") >= F.greatest(F.lit(2), least_slots * F.col("others")))
    shared = (
        found.where("kind in ('constant', 'slot')")
        .join(found.where("kind = 'pages'").select("host", F.col("n").alias("others")), "host", "right")
        .groupBy("host")
        .agg(F.collect_list(F.when(constant, F.col("key"))).alias("template"), F.collect_list(F.when(slot, F.col("key"))).alias("slots"))
    )
    wrapper = free_name("wrapper", pages.columns)
    wrappers = durable(shared.join(roots, "host", "left").select(F.struct("host", "wrapper_root", "template", "slots").alias(wrapper)))
    text = F.arrow_udf(extract_texts, "string")("html", *[f"{wrapper}.{c}" for c in ("wrapper_root", "template", "slots")])
    own = [F.col(quoted(c)) for c in pages.columns if c != "text"]
    return pages.drop("text").join(wrappers, host == F.col(f"{wrapper}.host"), "left").select(*own, text.alias("text"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    found = extract_articles(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
