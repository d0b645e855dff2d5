"""Main text extraction from web pages using site style trees (based on Yi, Liu and Li 2003).

The block elements of all pages on a host are merged into one tree. Layout and text that repeat across pages get a low
entropy-based importance score and are treated as boilerplate. Each page is then mapped onto the tree, and its
low-importance branches are pruned.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.llm.columns import annotate, sanitize_utf8
from landloom.llm.kernels.dom import Page
from landloom.llm.kernels.pruning import Node, extract_article_text
from landloom.operators.relational import join_lookup, summarize
from landloom.sources import scratch

# Maximum number of nodes to collect and broadcast, at roughly 250 bytes each.
MAX_BROADCAST_NODES = 300_000

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
_PAGE_KEY = ["host", "html_hash"]


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add or replace a ``text`` column holding each page's article blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles and hidden elements
    are always excluded. Link text and elements marked up as a menu, header, footer, sidebar, notice, advert, form or
    comment get zero importance. These heuristics are the only signal when a page is the only one on its host, or when
    its URL is null or has no host.

    If the trees total at most ``max_broadcast_nodes`` nodes, they are broadcast and the pages are never shuffled.
    Otherwise each page is joined to its own nodes only. A host's pages or tree are never grouped into a single task.

    Null or empty HTML and pages without an article yield an empty string. Malformed or truncated markup is parsed on a
    best-effort basis, with no length or depth limit. All rows are preserved, and exact duplicates of a page count once
    in the site's tree.
    """
    html_col = F.coalesce(
        F.make_valid_utf8(F.col("page")[html].cast("string")), F.lit("")
    )
    host = F.coalesce(
        F.lower(F.regexp_extract(sanitize_utf8(url), _HOST, 1)), F.lit("")
    )
    packed = pages.select(F.struct("*").alias("page"), host.alias("host")).withColumn(
        "html_hash", F.xxhash64(html_col)
    )
    outlines = _extract_page_nodes(packed.select(*_PAGE_KEY, html_col.alias("html")))
    trees, metrics = scratch.materialize_measured(
        _build_style_trees(outlines), size="count(*)"
    )

    broadcast_nodes, nodes_col = {}, F.lit(None).cast("int")
    if metrics["size"] <= max_broadcast_nodes:
        broadcast_nodes = {
            node: Node(*values)
            for node, *values in zip(*trees.toArrow().to_pydict().values())
        }
        scratch.release(trees)
    else:
        page_nodes = outlines.filter("chars = 0").join(trees, "node")
        nodes_by_page = summarize(
            page_nodes, _PAGE_KEY, nodes=F.collect_list(F.struct(*trees.columns))
        )
        packed = join_lookup(packed, nodes_by_page, _PAGE_KEY, "left")
        nodes_col = F.col("nodes")

    def extract_texts(*columns: pa.Array) -> list[list[str]]:
        texts = []
        for page_html, page_host, nodes in zip(
            *(values.to_pylist() for values in columns)
        ):
            tree = (
                {node.pop("node"): Node(**node) for node in nodes}
                if nodes
                else broadcast_nodes
            )
            texts.append(extract_article_text(Page(page_html, page_host), tree))
        return [texts]

    page_cols = (
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() != "text"
    )
    return annotate(
        packed, "text string", extract_texts, html_col, F.col("host"), nodes_col
    ).select(*page_cols, "text")


def _extract_page_nodes(pages: DataFrame) -> DataFrame:
    """For each distinct page, return one row per node with its style and one per text block with its length."""

    def build_outlines(html_docs: pa.Array, hosts: pa.Array) -> list[list]:
        return [
            [
                Page(html, host).outline()
                for html, host in zip(html_docs.to_pylist(), hosts.to_pylist())
            ]
        ]

    schema = "outline array<struct<node: bigint, feature: bigint, chars: int>>"
    outlines = annotate(
        pages.filter("host != ''"), schema, build_outlines, F.col("html"), F.col("host")
    )
    return (
        outlines.drop("html")
        .dropDuplicates(_PAGE_KEY)
        .select(*_PAGE_KEY, F.inline("outline"))
    )


def _build_style_trees(outlines: DataFrame) -> DataFrame:
    """Compute the :class:`Node` fields for each node that appears on more than one page.

    For a node on m pages, ``presentation`` is the base-m entropy of its styles. ``content`` is one minus the mean
    base-m entropy of each text block's distribution across those pages.
    """
    feature_counts = summarize(outlines, ["node", "feature", "chars"], pages="count(*)")
    node_stats = summarize(
        feature_counts,
        ["node"],
        m="sum(IF(chars = 0, pages, 0))",
        styles="count_if(chars = 0)",
        style_logs="sum(IF(chars = 0, pages * ln(pages), 0))",
        total="sum(chars * pages)",
        text_logs="sum(chars * pages * ln(pages))",
    )
    return node_stats.filter("m > 1").selectExpr(
        "node",
        "styles",
        "round(1 - style_logs / m / ln(m), 9) AS presentation",
        "round(1 - coalesce(try_divide(text_logs, total), 0) / ln(m), 9) AS content",
        "total / m AS chars_per_page",
    )
