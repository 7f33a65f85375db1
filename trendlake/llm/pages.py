"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Their trees, without menus, adverts and other side parts, are
aligned by simple tree matching; nodes whose text stays the same belong to the template, and nodes
whose text varies are filled slots.  The innermost container that holds nearly all varying text shows
where the content is.  The host's content slot is the innermost container around it that holds all
varying text of the main or article element, or of the page if there is none; everything inside the
slot is a page's main text.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm.storage import read_table, stored

#: Comments and declarations, elements whose content isn't markup, then tags.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^<>"']|"[^"<]*"|'[^'<]*'|["'])*+)>?""", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin a block of text; all others are part of the block around them.
BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td
    tfoot th thead tr ul""".split())
#: A start tag ends an open element of these kinds, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SIDE_TAGS = frozenset("nav header footer aside form button select dialog menu head".split())
#: Words in the class, id or role of an element beside the main text.
SIDE_NAMES = frozenset("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo
    complementary cookie cookies consent disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice overlay
    pagination popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that may stand beside those in one name, as in ``comment-list``; with any other word, as in ``related-work``, it names something else.
PLACE_NAMES = frozenset("""area bar block bottom box button buttons container content form inner item items left links list main outer page panel post
    posts right section site slot text top unit wrap wrapper""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: The page itself and its main parts are never side parts, whatever their class says.
MAIN_TAGS = frozenset("html body main article".split())
#: The content is where at least this share of a host's varying text, or of a page's text, is.
SLOT_SHARE = 0.9
#: Pages aligned with one another at a time.
ALIGNED = 1000
#: Children matched with one another at a time.
PIECE = 32
#: Paths of tags are numbered by a polynomial modulo a prime.
PATH_FACTOR, PATH_NUMBERS = 0x9E3779B97F4A7C15, (1 << 61) - 1


class Node:
    """An element with its text and child elements in page order."""

    __slots__ = ("tag", "parts", "side", "size", "mains")

    def __init__(self, tag: str, side: bool = False):
        self.tag, self.parts, self.side = tag, [], side


def is_side_name(tag: str, attributes: str) -> bool:
    """Whether a class, id or role names a side part; the id of a heading comes from its title and doesn't count."""
    names = [name for kind, *values in NAMES.findall(attributes) if tag not in HEADINGS or kind.lower() != "id" for name in "".join(values).lower().split()]
    words = [set(re.findall(r"[^\W_]+", name)) for name in names]
    return any(not SIDE_NAMES.isdisjoint(w) and w <= SIDE_NAMES | PLACE_NAMES for w in words)


def weigh(nodes: list[Node]) -> None:
    """Set the length of the text in each node, and the number of its outermost articles, or of main elements without any.

    ``nodes`` hold every parent before its children.
    """
    for node in reversed(nodes):
        inner = [p for p in node.parts if isinstance(p, Node)]
        node.size = sum(c.size for c in inner) + sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.mains = sum(c.mains for c in inner)
        if node.tag == "article" or node.tag == "main" and not node.mains:
            node.mains = 1


def drop_side_parts(root: Node) -> None:
    """Remove elements with the name of a side part, but not one around all articles, or nearly all text where there are none."""
    waiting = [(root, root.size, root.mains)]
    while waiting:
        node, size, mains = waiting.pop()
        if node.tag == "article":  # articles inside it are comments and the like
            size, mains = node.size, 0
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.side or (p.mains == mains if mains else p.size >= SLOT_SHARE * size)]
        waiting.extend((p, size, mains) for p in node.parts if isinstance(p, Node))


def parse(source: str) -> Node:
    """The page's tree of blocks, without side parts; their elements and inline markup leave no node.

    The header of an article holds its headline and stays; other headers are side parts.
    """
    root = Node("")
    nodes = [root]
    # Open elements: their node, their tag, the place of the nearest block, and whether an article is around.
    # An inline element shares the node around it; inside a side part there is none.
    stack: list[tuple[Node | None, str, int, bool]] = [(root, "", 0, False)]
    opened: Counter[str] = Counter()

    def close(upto: int) -> None:
        opened.subtract(entry[1] for entry in stack[upto:])
        del stack[upto:]

    at = 0
    for token in TOKEN.finditer(source):
        node = stack[-1][0]
        if token.start() > at and node is not None:
            node.parts.append(source[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if token["end"]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == tag))
            continue
        if tag in VOID:
            if node is not None:
                node.parts.append(" " if tag != "hr" else Node("hr"))
                nodes.extend(node.parts[-1:] if tag == "hr" else [])
            continue
        # A new block ends an open paragraph, or a sibling that may lack its end tag.
        block = stack[-1][2]
        if tag in BLOCKS and block and stack[block][1] in {"p"} | ENDS.get(tag, set()):
            close(block)
        parent, _, block, in_article = stack[-1]
        here = len(stack) if tag in BLOCKS else block
        opened[tag] += 1
        headline = tag == "header" and in_article
        if parent is None or tag in SIDE_TAGS and not headline:
            stack.append((None, tag, here, in_article))
            continue
        side = "=" in token["rest"] and tag not in MAIN_TAGS and not headline and is_side_name(tag, token["rest"])
        if side or tag in BLOCKS:
            nodes.append(Node(tag, side))
            parent.parts.append(nodes[-1])
            parent = nodes[-1]
        stack.append((parent, tag, here, in_article or tag == "article"))
    if at < len(source) and stack[-1][0] is not None:
        stack[-1][0].parts.append(source[at:])
    weigh(nodes)
    drop_side_parts(root)
    return root


def blocks(node: Node) -> Iterator[str]:
    """The texts of the node's blocks in page order, each with single spaces."""
    run: list[str] = []
    waiting = [iter(node.parts)]
    while waiting:
        part = next(waiting[-1], None)
        if isinstance(part, str):
            run.append(part)
            continue
        if run and (text := " ".join(html.unescape("".join(run)).split())):
            yield text
        run = []
        if part is None:
            waiting.pop()
        else:
            waiting.append(iter(part.parts))


def outline(root: Node) -> list[list]:
    """``[parent's place, tag, checksum of the own text, its length]`` of each node, parents first.

    Neighbours of one kind without containers in them are one node.
    """
    found: list[list] = []
    waiting = [(root, -1)]
    while waiting:
        node, parent = waiting.pop()
        own = "".join(p for p in node.parts if isinstance(p, str)).strip()
        inner = [p for p in node.parts if isinstance(p, Node)]
        if not inner and found and found[-1][:2] == [parent, node.tag]:  # the node before is a sibling without children
            found[-1][2] = crc32(b"%d" % crc32(own.encode()), found[-1][2])
            found[-1][3] += len(own)
        else:
            waiting.extend((c, len(found)) for c in reversed(inner))
            found.append([parent, node.tag, crc32(own.encode()), len(own)])
    return found


class Outline:
    """An outline with the children of each node, and the size and checksum of the tree below it."""

    def __init__(self, nodes: list[list]):
        self.nodes = nodes
        self.children: list[list[int]] = [[] for _ in nodes]
        self.sizes, self.sums = [1] * len(nodes), [0] * len(nodes)
        for i in range(len(nodes) - 1, -1, -1):
            parent, tag, text, _ = nodes[i]
            self.children[i].reverse()
            self.sums[i] = hash((tag, text, self.sums[i]))
            if parent >= 0:
                self.children[parent].append(i)
                self.sizes[parent] += self.sizes[i]
                self.sums[parent] = hash((self.sums[parent], self.sums[i]))


def align_children(a: Outline, b: Outline, rows: list[int], columns: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs of children in order, of one tag each, that can hold the largest match; equal trees count twice."""
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]

    def gain(i: int, j: int) -> int:
        x, y = rows[i], columns[j]
        if a.nodes[x][1] != b.nodes[y][1]:
            return 0
        return min(a.sizes[x], b.sizes[y]) * (2 if a.sums[x] == b.sums[y] else 1)

    for i in reversed(range(len(rows))):
        for j in reversed(range(len(columns))):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + gain(i, j))
    i = j = 0
    while i < len(rows) and j < len(columns):
        if best[i][j] == best[i + 1][j]:
            i += 1
        elif best[i][j] == best[i][j + 1]:
            j += 1
        else:
            yield rows[i], columns[j]
            i, j = i + 1, j + 1


def constant_nodes(a: Outline, b: Outline) -> set[int]:
    """Nodes of ``a`` whose own text is the same in their partner, by simple tree matching from the roots down.

    Long lists of children are matched piece by piece, so the work grows with the length of the page.
    """
    same, waiting = set(), [(0, 0)]
    while waiting:
        x, y = waiting.pop()
        if a.nodes[x][2] == b.nodes[y][2]:
            same.add(x)
        rows, columns = a.children[x], b.children[y]
        pieces = -(-max(len(rows), len(columns)) // PIECE)
        for n in range(pieces):
            cut = [slice(n * len(c) // pieces, (n + 1) * len(c) // pieces) for c in (rows, columns)]
            waiting.extend(align_children(a, b, rows[cut[0]], columns[cut[1]]))
    return same


def outside_main(page: Outline) -> set[int]:
    """Nodes outside the page's main or article elements, if it has any: the best guess for a page without others to align."""
    inside: list[bool] = []
    for parent, tag, *_ in page.nodes:
        inside.append(tag in ("article", "main") or parent >= 0 and inside[parent])
    return {i for i, within in enumerate(inside) if not within} if any(inside) else set()


def evidence(outlines: list[list[list]]) -> dict[int, list]:
    """What the containers at each path hold over aligned pages: ``[depth, tag, varying text, all text]``, with all containers inside them.

    Paths of tags go by a number, so that deep pages need no long names.
    """
    found: dict[int, list] = {}
    pages = [Outline(o) for o in outlines]
    for i, page in enumerate(pages):
        constant = constant_nodes(page, pages[i - 1]) if len(pages) > 1 else outside_main(page)
        paths, depths = [], []
        sums = [[0 if n in constant else node[3], node[3]] for n, node in enumerate(page.nodes)]
        for parent, tag, *_ in page.nodes:
            paths.append((paths[parent] * PATH_FACTOR + crc32(tag.encode()) + 1) % PATH_NUMBERS if parent >= 0 else 0)
            depths.append(depths[parent] + 1 if parent >= 0 else 0)
        for n in range(len(page.nodes) - 1, -1, -1):
            parent, tag, *_ = page.nodes[n]
            if parent >= 0:
                sums[parent][0] += sums[n][0]
                sums[parent][1] += sums[n][1]
            if page.children[n] or parent < 0:  # text of a leaf counts for its container
                at = found.setdefault(paths[n], [depths[n], tag, 0, 0])
                at[2] += sums[n][0]
                at[3] += sums[n][1]
    return found


def host_of(url):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)), F.lit(""))


def content_slots(pages: DataFrame) -> DataFrame:
    """The content slot of every host: ``host`` and ``slot``, the tags from below the page's root down to it."""

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [json.dumps(outline(parse(h or "")), separators=(",", ":")) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(trees, pa.string())], ["host", "place", "tree"])

    trees = stored(pages.select(host_of(F.col("url")).alias("host"), F.xxhash64("url", "html").alias("place"), "html")
                   .mapInArrow(outlined, "host string, place long, tree string"), "trees")
    # A large host is aligned in several groups, whose findings add up.
    groups = trees.groupBy("host").agg(F.ceil(F.count("*") / ALIGNED).alias("groups"))

    def align(table: pa.Table) -> pa.Table:
        found = evidence([json.loads(t) for t in table.sort_by("place")["tree"].to_pylist()])
        columns = [list(c) for c in zip(*found.values(), strict=True)]
        return pa.table({"host": pa.array([table["host"][0].as_py()] * len(found), pa.string()), "path": pa.array(found.keys(), pa.int64()),
                         "depth": pa.array(columns[0], pa.int64()), "tag": pa.array(columns[1], pa.string()),
                         "varying": pa.array(columns[2], pa.int64()), "total": pa.array(columns[3], pa.int64())})

    # Without the shuffle by both columns, Spark would keep all groups of a host in the task that joined them.
    found = (trees.join(groups, "host").withColumn("part", F.pmod("place", F.col("groups"))).repartition("host", "part")
             .groupBy("host", "part").applyInArrow(align, "host string, path long, depth long, tag string, varying long, total long"))
    sums = found.groupBy("host", "path", "depth", "tag").agg(F.sum("varying").alias("varying"), F.sum("total").alias("total"))
    most = sums.groupBy("host").agg(F.max("varying").alias("most_varying"), F.max("total").alias("most_total"))
    varies = F.col("most_varying") > 0
    weighed = (sums.join(most, "host").withColumn("weight", F.when(varies, F.col("varying")).otherwise(F.col("total")))
               .withColumn("most", F.when(varies, F.col("most_varying")).otherwise(F.col("most_total"))))
    # Containers with nearly all text lie inside one another, so there is one at each depth.
    heavy = (weighed.where((F.col("most") > 0) & (F.col("weight") >= SLOT_SHARE * F.col("most")))
             .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("depth", "tag", "weight"))).alias("chain")))
    # The slot holds all text of the outermost main or article element among them, or of the page.
    main = F.filter("chain", lambda c: c["tag"].isin("article", "main"))
    whole = F.coalesce(F.get(main, F.lit(0))["weight"], F.get("chain", F.lit(0))["weight"])
    slot = F.filter("chain", lambda c: (c["depth"] > 0) & (c["weight"] >= F.col("whole")))
    return heavy.withColumn("whole", whole).select("host", F.transform(slot, lambda c: c["tag"]).alias("slot"))


def slot_nodes(root: Node, slot: list[str]) -> list[Node]:
    """The nodes at ``slot``, or at the longest part of it that the page has."""
    level = [root]
    for tag in slot:
        inner = [p for n in level for p in n.parts if isinstance(p, Node) and p.tag == tag]
        if not inner:
            break
        level = inner
    return level


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``.

    Blocks come in page order, one on each line.  Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments are left out, and so is text outside the host's
    content slot.  A null or empty page has an empty text.  Pages without a url form one host.  Pages may
    be of any length and depth; repeated rows give equal rows, and other columns are ignored.
    """
    slots = stored(content_slots(pages), "slots")
    page_type, url_type = (pages.schema[c].dataType.simpleString() for c in ("page_id", "url"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ["\n".join(b for n in slot_nodes(parse(h or ""), slot or []) for b in blocks(n))
                     for h, slot in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["page_id", "url", "text"])

    return (pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(slots, "host", "left")
            .select("page_id", "url", "html", "slot").mapInArrow(texts, f"page_id {page_type}, url {url_type}, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages`` with its length in code points."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
