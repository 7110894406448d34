"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, in which each node is a path of layout elements. A node is important
if its text varies across pages (content entropy) or the layout of its children does (presentation entropy).
Subtrees with low importance are treated as boilerplate and removed from every page.

Entropy requires several pages and cannot detect adverts that change on each one, so semantic markup is used as a
prior: menus and footers start with zero importance, and an article body with maximum importance.

The tree is a DataFrame built by aggregations, so even large hosts are distributed across the cluster. Pages are
parsed twice, which is cheaper than storing their text between passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    get,
    inline,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from ballotlens.llm.frames import valid_utf8_text, materialize
from ballotlens.llm.page_outline import ARTICLE, FURNITURE, HEADLINE, MAIN, Outline
from ballotlens.llm.words import text_slices

# The more styles a node has, the more weight its own entropy gets relative to that of its descendants.
ATTENUATION = 0.9
# Smooth entropies by assuming this many extra, distinct pages. Text must therefore occur three times to be boilerplate.
UNSEEN_PAGES = 2
# A content landmark with less than this share of a page's non-boilerplate text is treated as a teaser and not trusted.
MIN_LANDMARK_SHARE = 0.2
MAX_BROADCAST_NODES = 1_000_000

_HOST = r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE = (
    "digest long, layout long, nodes array<struct<node: long, parent: int, role: int, style: long>>, "
    "blocks array<struct<node: long, content: long, chars: long, linked: long>>"
)

Batches = Iterable[pa.RecordBatch]


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL and ``text``, excluding nodes with importance below ``threshold``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in page order. Null or empty HTML gives empty text; malformed markup is parsed on a best-effort basis. Pages
    without a host are treated as one site. Duplicate pages count once in the tree, but every row gets a result
    regardless of its id. Other columns are ignored, and empty input gives empty output.
    """
    host = lower(regexp_extract(valid_utf8_text(url_col), _HOST, 1))
    page = struct(id_col, url_col).alias("page")
    html_df = pages.select(
        page, host.alias("host"), valid_utf8_text(html_col).alias("text")
    )
    outlines = materialize(
        _map_rows(html_df.drop("page"), _describe, _OUTLINE).dropDuplicates(["digest"])
    )
    layout_masks = _classify_layouts(outlines, _style_tree(outlines), threshold)

    blocks = _map_rows(
        html_df,
        _extract_text_blocks,
        "layout long, blocks array<struct<element: int, text: string>>",
    )
    main_blocks = F.filter("blocks", lambda block: get("kept", block["element"]))
    return blocks.join(layout_masks, "layout").select(
        "page.*", array_join(main_blocks["text"], "\n").alias("text")
    )


def _style_tree(outlines: DataFrame) -> DataFrame:
    """Compute each node's mean direct text length (``chars``) and its ``content`` and ``presentation`` importance."""
    count = col("count")
    style_counts = outlines.select(inline("nodes")).groupBy("node", "style").count()
    node_stats = style_counts.groupBy("node").agg(
        F.sum(count).alias("pages"),
        F.count("*").alias("styles"),
        F.sum(count * log(count)).alias("style_order"),
    )
    text_stats = outlines.select(inline("blocks")).groupBy("node", "content")
    text_stats = text_stats.agg(
        F.count("*").alias("count"),
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
    )
    content_stats = text_stats.groupBy("node").agg(
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
        F.sum(col("chars") * log(count)).alias("text_order"),
    )
    max_entropy = log(col("pages") + UNSEEN_PAGES)
    presentation_entropy = (
        log("pages") - col("style_order") / col("pages")
    ) / max_entropy
    content_entropy = 1 - col("text_order") / col("chars") / max_entropy
    tree = node_stats.join(content_stats, "node", "left").select(
        "node",
        "styles",
        zeroifnull(col("chars") / col("pages")).alias("chars"),
        zeroifnull(
            F.round(content_entropy * (1 - col("linked") / col("chars")), 9)
        ).alias("content"),
        presentation_entropy.alias("presentation"),
    )
    return materialize(tree)


def _classify_layouts(
    outlines: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Return a ``kept`` mask for each distinct page layout, marking the elements whose text is retained."""

    def classify_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [
                _important_elements(nodes.as_py(), threshold)
                for nodes in batch["nodes"]
            ]
            yield pa.record_batch(
                {
                    "layout": batch["layout"],
                    "kept": pa.array(masks, pa.list_(pa.bool_())),
                }
            )

    elements = outlines.dropDuplicates(["layout"]).select(
        "layout", posexplode("nodes").alias("position", "element")
    )
    scored_df = elements.select("layout", "position", "element.*").join(tree, "node")
    node = struct(
        "position", "parent", "role", "styles", "chars", "content", "presentation"
    )
    layouts = scored_df.groupBy("layout").agg(
        sort_array(collect_list(node)).alias("nodes")
    )
    layout_masks = materialize(
        layouts.mapInArrow(classify_batches, "layout long, kept array<boolean>")
    )
    (n_nodes,) = layout_masks.agg(zeroifnull(F.sum(F.size("kept")))).first()
    return broadcast(layout_masks) if n_nodes <= MAX_BROADCAST_NODES else layout_masks


def _important_elements(nodes: list[dict], threshold: float) -> list[bool]:
    """Return a mask of the elements whose own text meets ``threshold`` and that are not in a pruned subtree."""
    scores = _content_importance(nodes, threshold)
    chars = [node["chars"] for node in nodes]
    weighted_scores = [score * size for score, size in zip(scores, chars)]
    # Never prune the path to the highest-scoring text, however much boilerplate surrounds it.
    main_path = set()
    idx = max(
        range(len(nodes)), key=lambda i: (scores[i] >= threshold, weighted_scores[i])
    )
    while idx >= 0:
        main_path.add(idx)
        idx = nodes[idx]["parent"]

    keep_mask = [True] * len(nodes)
    for node in reversed(nodes[1:]):
        idx = node["position"]
        child_weight = ATTENUATION ** node["styles"]
        composite = (1 - child_weight) * node[
            "presentation"
        ] + child_weight * weighted_scores[idx] / (chars[idx] or 1)
        keep_mask[idx] = idx in main_path or composite >= threshold
        weighted_scores[node["parent"]] += composite * chars[idx]
        chars[node["parent"]] += chars[idx]
    for node in nodes[1:]:
        keep_mask[node["position"]] &= keep_mask[node["parent"]]
    return [in_tree and score >= threshold for in_tree, score in zip(keep_mask, scores)]


def _content_importance(nodes: list[dict], threshold: float) -> list[float]:
    """Score each element's own text by its entropy, adjusted for semantic markup."""
    scores = [0.0 if node["role"] == FURNITURE else node["content"] for node in nodes]
    for landmark in (ARTICLE, MAIN):
        landmark_nodes = [node for node in nodes if node["role"] >= landmark]
        landmark_chars = sum(node["chars"] for node in landmark_nodes)
        other_chars = sum(
            node["chars"]
            for node, score in zip(nodes, scores)
            if node["role"] < landmark and score >= threshold
        )
        if landmark_chars > MIN_LANDMARK_SHARE * (landmark_chars + other_chars):
            scores = [
                score * (node["role"] >= landmark or node["role"] == HEADLINE)
                for node, score in zip(nodes, scores)
            ]
            if landmark == ARTICLE:
                scores[
                    max(landmark_nodes, key=lambda node: node["chars"])["position"]
                ] = 1.0
            break
    return scores


def _map_rows(
    html_df: DataFrame, parse_page: Callable[[str, str], tuple], schema: str
) -> DataFrame:
    """Apply ``parse_page`` to each row, replacing ``host`` and ``text`` with the columns it returns."""
    parsed_schema = StructType.fromDDL(schema)
    record_type = pa.struct(to_arrow_schema(parsed_schema))

    def parse_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = pa.array(
                list(
                    map(
                        parse_page, batch["host"].to_pylist(), batch["text"].to_pylist()
                    )
                ),
                record_type,
            )
            passthrough = batch.drop_columns(["host", "text"])
            yield pa.record_batch(
                [*passthrough.columns, *rows.flatten()],
                names=[*passthrough.schema.names, *record_type.names],
            )

    return html_df.mapInArrow(
        parse_batches,
        StructType([*html_df.drop("host", "text").schema, *parsed_schema]),
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _merge_keys(host: str, outline: Outline) -> tuple[list[int], int]:
    """Return each element's node id (a hash of its path from the host) and a key for the whole layout."""
    node_ids = [_hash(host)]
    for element in outline.elements[1:]:
        node_ids.append(
            _hash(f"{element.name} {element.role}", node_ids[element.parent])
        )
    return node_ids, _hash(str(node_ids))


def _describe(host: str, html: str) -> tuple:
    """Parse a page into an ``_OUTLINE`` row with the features needed for the style tree, excluding its text."""
    outline = Outline(html)
    node_ids, layout_key = _merge_keys(host, outline)
    elements = [
        (node_id, elem.parent, elem.role, _hash("|".join(elem.style)))
        for node_id, elem in zip(node_ids, outline.elements)
    ]
    block_sizes = {
        (node_ids[idx], _hash(text)): (len(text), link_chars)
        for idx, text, link_chars in outline.blocks
    }
    blocks = [(*block_key, *sizes) for block_key, sizes in block_sizes.items()]
    return _hash(str(list(block_sizes)), layout_key), layout_key, elements, blocks


def _extract_text_blocks(host: str, html: str) -> tuple:
    """Return a page's layout key and its text blocks, each paired with its element index."""
    outline = Outline(html)
    return _merge_keys(host, outline)[1], [
        (idx, text) for idx, text, _ in outline.blocks
    ]
