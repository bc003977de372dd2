"""Main-text extraction with site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (KDD 2003).
The pages of a host are merged into one tree. A subtree whose layout and text barely vary across
pages carries little information and is treated as part of the site's template.

The tree is a table with one row per node, built by aggregation, so no task loads an entire host.
"""

from collections import defaultdict
from collections.abc import Mapping

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)

from renalflow.llm.batches import make_row_udf, sanitize_text
from renalflow.llm.markup import Node, Page, digest
from renalflow.llm.tables import salted_join, stored
from renalflow.operators.joins import skew_join

MIN_IMPORTANCE = 0.4

# Nodes on a smaller fraction of a host's pages belong to a few similar articles, not the template.
MIN_TEMPLATE_SHARE = 0.1

# The children's weight in a node's importance decays by this factor with each additional style.
ATTENUATION = 0.9

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_FEATURES_SCHEMA = "array<struct<text_key:long, node:long, is_style:boolean, feature:long, weight:long>>"
_SINGLETON_NODE_STATS = {"n_rows": 1, "styles": 1, "presentation": 1.0, "content": 1.0}


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return each row's `page_id`, `url` and the main `text` extracted from its `html`.

    A subtree is pruned if its root and all descendants score below `min_importance`. Entropy cannot
    detect noise that differs on every page, such as comments and rotating ads, or any noise on a
    single-page host. Subtrees marked up as boilerplate, link text and content outside a declared
    article therefore get zero importance.

    Character references are decoded, and block boundaries and whitespace collapse to single spaces.
    Null or empty HTML gives empty text, and nothing is truncated. A page with no host, or whose
    entire content is duplicated across its host, is filtered on markup alone. Rows with null or
    duplicate ids are preserved, empty input gives empty output, and other columns are ignored.
    """
    pages = pages.select(
        "page_id",
        "url",
        xxhash64("page_id", "url", "html").alias("page"),
        lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host"),
        sanitize_text("html").alias("html"),
    )
    features_col = make_row_udf(_features, _FEATURES_SCHEMA)("html", "host")
    features = pages.filter("host != ''").select("page", features_col.alias("features"))
    features = stored(features.select("page", inline("features")), "page-features")
    tree = stored(site_style_tree(features), "style-tree")

    page_nodes = features.filter("is_style").select("page", "node")
    node_stats = collect_set(struct("node", *_SINGLETON_NODE_STATS))
    page_stats = salted_join(page_nodes, tree, ["node"], "page").groupBy("page")
    # Use a sort-merge join: these rows compress so well that file size cannot justify a broadcast.
    page_stats = stored(
        page_stats.agg(node_stats.alias("measures")), "page-branches"
    ).hint("merge")

    def extract_page_text(
        compressed_html: bytes, host: str, node_stats: list[dict] | None
    ) -> str:
        page = Page(zstandard.decompress(compressed_html).decode(), host)
        content_nodes = select_content_nodes(
            page, {row["node"]: row for row in node_stats or ()}, min_importance
        )
        return page.text_of(content_nodes)

    # The HTML is shuffled once, to join with its node stats. Compressing it first gives half the
    # shuffle size of Spark's own codec.
    compressed_pages = pages.withColumn("html", make_row_udf(_packed, "binary")("html"))
    text = make_row_udf(extract_page_text, "string")("html", "host", "measures").alias(
        "text"
    )
    return skew_join(compressed_pages, page_stats, ["page"], "left").select(
        "page_id", "url", text
    )


def site_style_tree(features: DataFrame) -> DataFrame:
    """Return one row per node shared by multiple pages, with the page count in `n_rows`.

    `presentation` is the entropy of the node's `styles`, the sequences of its children. `content`
    is one minus the length-weighted mean entropy of its text runs across pages. Both use log base
    `n_rows`, so they are 0 if all pages match and 1 if all differ. Pages are deduplicated by
    `text_key`; otherwise an article with many copies would look like a template.
    """
    distinct_features = features.drop("page").distinct()
    feature_stats = distinct_features.groupBy("node", "is_style", "feature").agg(
        count("*").alias("pages"), F.sum("weight").alias("weight")
    )
    is_style = col("is_style")
    n_rows = F.sum(when(is_style, col("pages")))

    def compute_importance(condition: Column) -> Column:
        weight = when(condition, col("weight"))
        mean_entropy = try_divide(
            F.sum(weight * log("pages")), F.sum(weight) * log(n_rows)
        )
        return F.round(1 - coalesce(mean_entropy, lit(0)), 6)

    nodes = feature_stats.groupBy("node").agg(
        n_rows.alias("n_rows"),
        count_if(is_style).alias("styles"),
        compute_importance(is_style).alias("presentation"),
        compute_importance(~is_style).alias("content"),
    )
    return nodes.filter("n_rows > 1")


def select_content_nodes(
    page: Page, tree: Mapping[int, Mapping], min_importance: float
) -> set[Node]:
    """Return the nodes of a page that remain after pruning low-importance subtrees."""
    noisy = _find_noisy_nodes(page, tree, min_importance)
    root = page.nodes[0]
    content_nodes = {root}
    for node in page.nodes[1:]:
        # If everything repeats, the pages are duplicates and repetition cannot identify a template.
        is_template = (
            node in noisy and not node.plain and (node.article or root) not in noisy
        )
        if node.parent in content_nodes and not node.furniture and not is_template:
            content_nodes.add(node)
    char_counts = {node: sum(map(len, node.runs)) for node in content_nodes}
    article_nodes = {node for node in content_nodes if node.article}
    article_chars = sum(char_counts[node] for node in article_nodes)
    has_main_article = page.main in content_nodes or 2 * article_chars >= sum(
        char_counts.values()
    )
    return article_nodes if article_chars and has_main_article else content_nodes


def _find_noisy_nodes(
    page: Page, tree: Mapping[int, Mapping], min_importance: float
) -> set[Node]:
    """Find noisy nodes by computing composite importance bottom-up over this page's own styles."""
    child_scores: defaultdict[Node | None, list[float]] = defaultdict(list)
    meaningful, noisy = set(), set()
    min_pages = (
        MIN_TEMPLATE_SHARE
        * tree.get(page.nodes[0].key, _SINGLETON_NODE_STATS)["n_rows"]
    )
    tree = {key: stats for key, stats in tree.items() if stats["n_rows"] >= min_pages}
    for node in reversed(page.nodes):
        stats, scores = tree.get(node.key, _SINGLETON_NODE_STATS), child_scores[node]
        if node.runs:
            scores.append(
                stats["content"] * (1 - node.link_chars / sum(map(len, node.runs)))
            )
        if not scores:
            continue
        weight = ATTENUATION ** stats["styles"] if node.layout else 1
        importance = (1 - weight) * stats["presentation"] + weight * sum(scores) / len(
            scores
        )
        child_scores[node.parent].append(0.0 if node.furniture else importance)
        if (
            node.furniture
            or node not in meaningful
            and max(importance, *scores) < min_importance
        ):
            noisy.add(node)
        if not node.furniture and (node not in noisy or node.article is node):
            meaningful.add(node.parent)
    return noisy


def _features(html: str, host: str) -> list[tuple[int, int, bool, int, int]]:
    """Return a page's style tree features: each node's style and its distinct text runs."""
    page, features = Page(html, host), []
    text_key = digest(page.text_of(select_content_nodes(page, {}, MIN_IMPORTANCE)))
    for node in page.nodes:
        features.append((text_key, node.key, True, digest(",".join(node.layout)), 1))
        features += [
            (text_key, node.key, False, digest(run), len(run)) for run in set(node.runs)
        ]
    return features


def _packed(html: str) -> bytes:
    return zstandard.compress(html.encode())
