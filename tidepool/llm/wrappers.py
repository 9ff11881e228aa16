"""The main text of web pages, by aligning the pages of one host.

Pages of a host come from one template. Their block trees are aligned by simple tree
matching: of two elements with one label, the children are matched in order so that the most
nodes find a partner. A text that stands in the same place on most pages belongs to the
template, and a place whose text varies is a slot that holds content. What markup itself
marks as menu, advert, comment and so on never enters the trees (see ``dom``), since it
often varies as well.

A template is aligned in steps: over the pages of a host within one task, then over those
results, dealt to many tasks, and then over what they return. So a host may hold any share
of all pages.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh64_intdigest

from tidepool.llm.dom import parse
from tidepool.session import new_work_dir
from tidepool.sources.tables import read_table

PAGES_AT_ONCE = 200
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def shape(tree: list | str) -> list:
    """A tree of [label, pages, children]; the label of a text is its hash."""
    return [xxh64_intdigest(tree), 1, []] if isinstance(tree, str) else [tree[0], 1, [shape(child) for child in tree[1:]]]


def align(a: list, b: list) -> tuple[int, list]:
    """Size of the best match of two trees whose roots have one label, and the pairs of nodes in it."""
    pairs, left, right = [(a, b)], a[2], b[2]
    if not left or not right:
        return 1, pairs
    cells = [[align(x, y) if x[0] == y[0] else None for y in right] for x in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, row in enumerate(cells):
        above, here = best[i], best[i + 1]
        for j, cell in enumerate(row):
            here[j + 1] = max(above[j + 1], here[j], above[j] + cell[0] if cell else 0)
    i, j = len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += cells[i][j][1]
    return 1 + best[-1][-1], pairs


def _paths(node: list, above: tuple = ()) -> Iterator[tuple]:
    if isinstance(node[0], str):
        yield (*above, node[0])
        for child in node[2]:
            yield from _paths(child, (*above, node[0]))


def _trim(node: list, least: float) -> bool:
    """Removes texts on fewer than ``least`` pages and elements without text; tells whether any text is left."""
    node[2] = [child for child in node[2] if (child[1] >= least if isinstance(child[0], int) else _trim(child, least))]
    return bool(node[2])


def merge(trees: list[list]) -> list:
    """One tree for all, with the number of pages on which each node has its place.

    All are aligned with a tree of middle size among those of the commonest layout. From four
    pages on, texts on less than a quarter of them go.
    """
    layouts = [frozenset(_paths(tree)) for tree in trees]
    pages = Counter()
    for layout, tree in zip(layouts, trees):
        pages[layout] += tree[1]
    order = [(-pages[layout], len(text := json.dumps(tree)), text, i) for i, (layout, tree) in enumerate(zip(layouts, trees))]
    common = sorted(o for o in order if o[0] == min(order)[0])
    first = common[len(common) // 2][3]
    found = trees[first]
    for i, tree in enumerate(trees):
        if i != first:
            for ours, other in align(found, tree)[1]:
                ours[1] += other[1]
    if found[1] > 3:
        _trim(found, found[1] / 4)
    return found


def _local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, tree) for the pages of each host in a task, from (host, html)."""
    def merged() -> pa.RecordBatch:
        return pa.record_batch({"host": pa.array(list(trees), pa.string()),
                                "tree": pa.array([json.dumps(merge(t)) for t in trees.values()], pa.string())})

    trees, held = defaultdict(list), 0
    for batch in batches:
        for host, html in zip(batch[0].to_pylist(), batch[1]):
            trees[host].append(shape(parse(html.as_py())))
            held += 1
            if len(trees[host]) == PAGES_AT_ONCE:
                trees[host] = [merge(trees[host])]
            if held == 50 * PAGES_AT_ONCE:
                yield merged()
                trees, held = defaultdict(list), 0
    yield merged()


@F.pandas_udf(StringType())
def _merged(trees: pd.Series) -> pd.Series:
    return trees.map(lambda found: json.dumps(merge([json.loads(tree) for tree in sorted(found)])))


def templates(pages: DataFrame) -> DataFrame:
    """(host, tree) for every host in ``pages`` (host, html)."""
    found = pages.where("html IS NOT NULL").select("host", "html").mapInArrow(_local, "host string, tree string")
    part = F.pmod(F.xxhash64("tree"), F.lit(1024))
    found = found.groupBy("host", part).agg(F.collect_list("tree").alias("trees")).select("host", _merged("trees").alias("tree"))
    return found.groupBy("host").agg(F.collect_list("tree").alias("trees")).select("host", _merged("trees").alias("tree"))


@lru_cache(maxsize=64)
def _template(tree: str) -> list:
    return json.loads(tree)


def content(html: str | None, template: list | None, share: float = 0.6) -> str:
    """The blocks of a page that are not in the template, joined by line breaks.

    A text is in the template if it has its place on three pages or more and on ``share`` of
    those that have the element around it. If that took nearly everything, the page is one
    of many copies of one article, and keeps all.
    """
    tree = parse(html or "")
    blocks, fixed = list(_texts(tree)), set()
    if template and template[2] and blocks:
        page = shape(tree)
        for ours, other in align(template, page)[1]:
            constant = {text[0] for text in ours[2] if isinstance(text[0], int) and text[1] >= max(3, share * ours[1])}
            fixed |= {id(text) for text in other[2] if text[0] in constant}
        kept = [text for text, node in zip(blocks, _nodes(page)) if id(node) not in fixed]
        if 5 * sum(map(len, kept)) >= sum(map(len, blocks)):
            blocks = kept
    return "\n".join(blocks)


def _texts(tree: list) -> Iterator[str]:
    for child in tree[1:]:
        if isinstance(child, str):
            yield child
        else:
            yield from _texts(child)


def _nodes(node: list) -> Iterator[list]:
    for child in node[2]:
        if isinstance(child[0], int):
            yield child
        else:
            yield from _nodes(child)


@F.pandas_udf(StringType())
def _content(html: pd.Series, tree: pd.Series) -> pd.Series:
    return pd.Series([content(page, _template(found) if found else None) for page, found in zip(html, tree)], dtype=object)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``main_text``, the article of each page, to ``pages`` (url, html).

    White space within a block becomes one space, and blocks are joined by a line break. It is
    empty for a null page or one without an article. Pages without a host in their url are
    taken for one host. A column ``main_text`` of the input is replaced; repeated rows stay.
    """
    path = new_work_dir(pages.sparkSession, "templates")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1))
    templates(pages.select(host.alias("host"), "html")).write.parquet(path + "/trees")
    found = pages.sparkSession.read.parquet(path + "/trees").select("host", "tree", F.get_json_object("tree", "$[1]").cast("long").alias("pages"))
    # at most a thousand hosts have over a thousandth of all pages; theirs are dealt to many tasks
    total = found.agg(F.sum("pages")).first()[0] or 0
    large = found.where(F.col("pages") * 1000 > total).select("host", F.lit(True).alias("large"))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host")).join(F.broadcast(large), "host", "left")
    rows = rows.withColumn("part", F.when(F.col("large"), F.pmod(F.xxhash64("row.html"), F.lit(256))).otherwise(F.lit(0)))
    found = found.join(F.broadcast(large), "host", "left").select(
        "host", "tree", F.explode(F.when(F.col("large"), F.sequence(F.lit(0), F.lit(255))).otherwise(F.array(F.lit(0)))).alias("part"))
    rows = rows.join(found.hint("merge"), ["host", "part"], "left").select("row", _content("row.html", "tree").alias("main_text"))
    return rows.select(*[F.col("row")[c].alias(c) for c in pages.columns if c != "main_text"], "main_text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
