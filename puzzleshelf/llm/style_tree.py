"""Extract the main text of web pages with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. A node's importance measures how much its child layout
and text vary across pages. Subtrees with little variation are treated as template boilerplate.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from puzzleshelf.functions.json_text import digest
from puzzleshelf.llm.arrays import SLICE_BYTES, iter_text_slices
from puzzleshelf.llm.bit_filter import BitFilter
from puzzleshelf.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    Outline,
    Page,
    node_id,
)
from puzzleshelf.operators.reshape import alias_columns, union_by_name
from puzzleshelf.operators.sizing import (
    coalesce_by_input_size,
    fits_broadcast,
    repartition_small_input,
)
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize, short_lived_steps

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_NUMBER = re.compile(r"[0-9]+")
_FIGURE_TAGS = {"dd", "li", "td", "th"}
_BOX_TAGS = {"div", "section"}
_TEXT = "#text"
# If more than this share of an article repeats, its pages are near-duplicates, not a template.
_MAX_BOXED_SHARE = 0.2
# Sites with trees this deep are aggregated separately so that the rest need fewer iterations.
_DEEP_TREE_THRESHOLD = 32
_FILTER_BITS_PER_NODE = 1024

_NODE_FIELDS = {
    "site": pa.int64(),
    "node": pa.int64(),
    "parent": pa.int64(),
    "depth": pa.int32(),
}
_OBSERVATION_SCHEMA = pa.schema(
    {
        **_NODE_FIELDS,
        "of_article": pa.bool_(),
        "is_style": pa.bool_(),
        "feature": pa.int64(),
        "pages": pa.int64(),
        "weight": pa.float64(),
        "chars": pa.int64(),
    }
)
_NODE_KEY = ["site", "node"]


@dataclass(frozen=True)
class NoiseRule:
    """Thresholds for classifying a subtree of a style tree as boilerplate.

    Its importance must be below ``min_importance``, and it may hold at most ``max_text_share`` of a
    page's varying text. It must appear on at least ``min_pages`` pages, regardless of site size.
    For subtrees in or around the marked-up main content, every node must be below the importance
    threshold. Each distinct layout of a node scales its children's contribution by
    ``attenuation``.
    """

    min_importance: float = 0.4
    max_text_share: float = 0.2
    min_pages: int = 2
    attenuation: float = 0.9


def _hash_block_text(block: Block) -> int:
    """Hash a block's text, normalizing numbers (dates, counters) unless they are content."""
    is_content = block.element.in_main or block.element.tag in _FIGURE_TAGS
    return node_id(block.text if is_content else _NUMBER.sub("0", block.text), 0)


def _extract_observations(page: Page, site: int) -> Iterator[tuple[tuple, float, int]]:
    """Yield a page's style tree observations: a style per node and a feature per distinct text."""
    node_records = {}
    children = defaultdict(dict)
    chars = defaultdict(int)
    chars_by_text = defaultdict(int)
    for block in page.blocks:
        element = block.element
        leaf = node_id(_TEXT, element.node)
        n_chars = 0 if element.furniture else len(block.text)
        chars_by_text[leaf, _hash_block_text(block)] += n_chars
        chars[leaf] += n_chars
        node = leaf
        depth = element.depth + 1
        is_article_node = element.in_main or element.tag == "h1"
        while node not in node_records:
            node_records[node] = (
                site,
                node,
                element and element.node,
                depth,
                is_article_node,
            )
            if element:
                children[element.node][node] = None
                node, depth = element.node, element.depth
                is_article_node = element.in_main or element.holds_title
                element = element.parent
    for record in sorted(node_records.values(), key=lambda record: -record[3]):
        _, node, parent, *_ = record
        chars[parent] += chars[node]
        style = hash(tuple(children[node]))
        yield (*record, True, style), 1 / (len(children[parent]) or 1), chars[node]
    for (leaf, text_hash), n_chars in chars_by_text.items():
        yield (*node_records[leaf], False, text_hash), 0.0, n_chars


def _aggregate_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["html"], 8 * SLICE_BYTES):
            totals_by_key = defaultdict(lambda: [0, 0.0, 0])
            for site, html in zip(
                batch["site"][rows].to_pylist(), batch["html"][rows].to_pylist()
            ):
                for key, weight, chars in _extract_observations(Page(html, site), site):
                    totals = totals_by_key[key]
                    totals[0] += 1
                    totals[1] += weight
                    totals[2] += chars
            if totals_by_key:
                yield pa.record_batch(
                    [*zip(*totals_by_key), *zip(*totals_by_key.values())],
                    _OBSERVATION_SCHEMA,
                )


def _with_sites(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    host = lower(regexp_extract(url, _HOST_PATTERN, 1))
    html = coalesce(col("html").cast("string"), lit(""))
    site = when(host != "", xxhash64(host))
    return repartition_small_input(
        pages.select("page_id", *alias_columns(url=url, html=html, site=site)),
        "page_id",
    )


def _build_style_nodes(pages: DataFrame) -> DataFrame:
    """Return the nodes that recur on a site, each with its own entropy-based ``importance``.

    For elements, this is the entropy of their layouts. For text nodes, it is one minus the mean
    entropy of each text's distribution over pages. Both use the node's page count as the log base.
    """
    features = (
        pages.where("site IS NOT NULL")
        .select("site", "html")
        .mapInArrow(_aggregate_observations, from_arrow_schema(_OBSERVATION_SCHEMA))
        .groupBy(*_NODE_FIELDS, "is_style", "feature")
        .agg(
            F.max("of_article").alias("of_article"),
            *(F.sum(name).alias(name) for name in ("pages", "weight", "chars")),
        )
    )
    nodes = features.groupBy(*_NODE_FIELDS).agg(
        expr("max(of_article) AS of_article"),
        expr("count_if(is_style) AS styles"),
        expr("sum(pages) FILTER (WHERE is_style) AS pages"),
        expr("sum(weight) AS weight"),
        expr("sum(chars) FILTER (WHERE is_style) AS chars"),
        expr("sum(pages * ln(pages)) FILTER (WHERE is_style) AS style_order"),
        expr("avg(ln(pages)) FILTER (WHERE NOT is_style) AS wording_spread"),
        expr("sum(chars * ln(pages)) FILTER (WHERE NOT is_style) AS spread_chars"),
    )
    return materialize(
        nodes.where("pages > 1").selectExpr(
            *_NODE_FIELDS,
            *("of_article", "styles", "pages", "weight", "chars"),
            "wording_spread IS NOT NULL AS is_text",
            "1 - try_divide(nvl(wording_spread, style_order / pages), ln(pages)) AS importance",
            "coalesce(try_divide(spread_chars, ln(pages)), 0) AS template_chars",
        )
    )


def _aggregate_descendants(
    nodes: DataFrame, ancestor_column: str, **totals: Column
) -> DataFrame:
    """Aggregate ``totals`` by ``ancestor_column`` and left-join them onto the ancestor nodes."""
    descendants = nodes.dropna(subset=ancestor_column).groupBy(
        "site", col(ancestor_column).alias("node")
    )
    return nodes.join(descendants.agg(*alias_columns(**totals)), _NODE_KEY, "left")


def _score_subtrees(nodes: DataFrame, attenuation: float) -> DataFrame:
    """Compute ``composite`` importance, ``peak`` and ``template_chars`` for each node's subtree.

    A node's shortfall (one minus its importance) is linear in its children's shortfalls, which are
    zero for children seen on a single page. Totals can therefore be propagated by pointer jumping,
    1, 2, 4 and more levels at a time, so a tree thousands of levels deep takes about a dozen
    iterations. ``up_k`` is the ancestor ``2**k`` levels up.
    """
    steps = range((nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    child_weight = when(col("is_text"), 0.0).otherwise(F.pow(attenuation, "styles"))
    nodes = nodes.select(
        *_NODE_KEY,
        *("of_article", "pages", "chars", "template_chars", "weight"),
        *alias_columns(
            up_0=col("parent"),
            intake=child_weight / col("pages"),
            shortfall=(1 - child_weight) * (1 - col("importance")),
        ),
    )
    for step in steps:
        ancestor = f"up_{step}"
        next_ancestor = f"up_{step + 1}"
        aggregated = _aggregate_descendants(
            nodes,
            ancestor,
            lack=expr("sum(weight * shortfall)"),
            repeated=F.sum("template_chars"),
        )
        ancestor_nodes = nodes.selectExpr(
            "site",
            f"node AS {ancestor}",
            f"{ancestor} AS {next_ancestor}",
            "intake * weight AS passed_on",
        )
        # Nodes with no ancestor at this distance share a null join key, handled like any hot key.
        joined = lookup(
            aggregated,
            ancestor_nodes,
            ["site", ancestor],
            "left",
            spread_by=["node"],
            sample_from=nodes,
        )
        totals = {
            "shortfall": expr("shortfall + intake * nvl(lack, 0)"),
            "template_chars": expr("template_chars + nvl(repeated, 0)"),
            "weight": expr("weight * passed_on"),
        }
        nodes = materialize(
            coalesce_by_input_size(
                joined.withColumns(totals).select(*nodes.columns, next_ancestor)
            )
        )

    composite = 1 - col("shortfall")
    nodes = nodes.withColumns({"composite": composite, "peak": composite})
    for step in steps:
        with_peak = _aggregate_descendants(
            nodes, f"up_{step}", peak_below=F.max("peak")
        )
        with_peak = with_peak.withColumn("peak", greatest("peak", "peak_below")).drop(
            "peak_below"
        )
        nodes = materialize(coalesce_by_input_size(with_peak))
    return nodes


def _score_subtrees_by_depth(nodes: DataFrame, attenuation: float) -> DataFrame:
    deep_sites = (
        nodes.where(col("depth") >= _DEEP_TREE_THRESHOLD).select("site").distinct()
    )
    if deep_sites.isEmpty():
        return _score_subtrees(nodes, attenuation)
    subsets = (
        lookup(nodes, deep_sites, ["site"], how, spread_by=["node"])
        for how in ("anti", "semi")
    )
    return union_by_name(
        _score_subtrees(materialize(subset), attenuation) for subset in subsets
    )


def learn_site_templates(pages: DataFrame, rule: NoiseRule = NoiseRule()) -> DataFrame:
    """Return a row per ``site`` and ``node`` whose subtree is labeled ``is_noisy`` or ``is_story``.

    A story is a subtree containing the title and most of a page's varying text. Every node seen on
    multiple pages is classified. All steps aggregate or join by node, so a large host is
    distributed across all tasks.
    """
    with short_lived_steps(pages.sparkSession) as persist_result:
        nodes = _build_style_nodes(_with_sites(pages))
        subtrees = _score_subtrees_by_depth(nodes, rule.attenuation).withColumn(
            "varying", floor(col("chars") - col("template_chars") + 0.5) / col("pages")
        )
        is_article_node = col("of_article")
        varying_chars = col("varying")
        page_varying_chars = col("of_page")
        roots = subtrees.where("up_0 IS NULL").select(
            "site", varying_chars.alias("of_page")
        )
        score = when(is_article_node, col("peak")).otherwise(col("composite"))
        labels = alias_columns(
            is_noisy=(score < rule.min_importance)
            & (varying_chars < rule.max_text_share * page_varying_chars)
            & (col("pages") >= rule.min_pages),
            is_story=is_article_node & (2 * varying_chars > page_varying_chars),
        )
        labeled = lookup(subtrees, roots, ["site"], spread_by=["node"]).select(
            *_NODE_KEY, *labels
        )
        return persist_result(
            coalesce_by_input_size(labeled.where("is_noisy OR is_story"))
        )


def _collect_subtree_elements(
    page: Outline, is_root: Callable[[Element], bool]
) -> set[Element]:
    members = set()
    for element in page.elements:
        if element.parent in members or is_root(element):
            members.add(element)
    return members


def _find_title_subtree(page: Outline, stories: Collection[int]) -> set[Element]:
    """Return the smallest subtree containing the title and most of the site's varying text."""
    titles = (block.element for block in page.blocks if block.element.tag == "h1")
    ancestors = (
        ancestor for title in islice(titles, 1) for ancestor in title.parent.ancestry()
    )
    root = next(
        (
            ancestor
            for ancestor in ancestors
            if ancestor.parent and ancestor.node in stories
        ),
        None,
    )
    return _collect_subtree_elements(page, lambda element: element is root)


def _count_chars(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _is_prose(block: Block) -> bool:
    return not block.only_links or block.element.tag == "h1"


def _select_article_blocks(page: Outline, stories: Collection[int]) -> list[Block]:
    """Return the blocks marked up as the article, falling back to the title's subtree, if any."""
    blocks = page.blocks
    if article_blocks := [block for block in blocks if block.element.in_article]:
        return article_blocks
    main_blocks = [block for block in blocks if block.element.in_main]
    if 2 * _count_chars(main_blocks) > _count_chars(blocks) or any(
        block.element.tag == "h1" for block in main_blocks
    ):
        return main_blocks
    subtree = _find_title_subtree(page, stories)
    return [block for block in blocks if block.element in subtree and _is_prose(block)]


def _select_main_blocks(
    page: Outline, noisy: Collection[int], stories: Collection[int]
) -> list[Block]:
    """Return the article blocks, or all prose if there are none, excluding noisy subtrees."""
    if not (article := _select_article_blocks(page, stories)):
        boilerplate = _collect_subtree_elements(
            page, lambda element: element.node in noisy
        )
        return [
            block
            for block in filter(_is_prose, page.blocks)
            if block.element not in boilerplate
            and node_id(_TEXT, block.element.node) not in noisy
        ]
    # Headings or lines shared by all articles are content; only text containers are boilerplate.
    text_elements = {
        block.element for block in article if block.element.tag not in HEADING_TAGS
    }
    for element in reversed(page.elements):
        if element in text_elements:
            text_elements.add(element.parent)
    noisy_elements = _collect_subtree_elements(
        page, lambda e: e.node in noisy and e.tag in _BOX_TAGS and e in text_elements
    )
    filtered = [block for block in article if block.element not in noisy_elements]
    return (
        filtered
        if _count_chars(filtered) >= (1 - _MAX_BOXED_SHARE) * _count_chars(article)
        else article
    )


def _extract_page_text(
    page: Outline, noisy: Collection[int], stories: Collection[int]
) -> str:
    return "\n\n".join(
        block.text for block in _select_main_blocks(page, noisy, stories)
    )


def _parse_outlines(htmls: pa.Array, sites: pa.Array) -> Iterator[Outline]:
    return (
        Page(html.as_py(), site.as_py() or 0).outline()
        for html, site in zip(htmls, sites)
    )


def _extract_texts_by_broadcast(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract text by broadcasting the node labels.

    Node ids are site-specific, so one set per label covers all sites.
    """
    labels = templates.toArrow()
    node_sets = pages.sparkSession.sparkContext.broadcast(
        [
            set(labels["node"].filter(labels[name]).to_pylist())
            for name in ("is_noisy", "is_story")
        ]
    )

    @arrow_udf("string")
    def extract_text(htmls: pa.Array, sites: pa.Array) -> pa.Array:
        texts = (
            _extract_page_text(page, *node_sets.value)
            for page in _parse_outlines(htmls, sites)
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    return pages.withColumn("text", extract_text("html", "site"))


def _extract_texts_by_join(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract text by materializing page outlines and joining each to its layout's node labels.

    A layout is the set of a page's nodes that may have a label. Most pages of a site share their
    layout with many others, so nodes are shuffled once per layout instead of once per page.
    """
    label_filter = BitFilter(templates, "node", _FILTER_BITS_PER_NODE)

    @arrow_udf("struct<outline: binary, nodes: array<long>>")
    def parse_outline(htmls: pa.Array, sites: pa.Array) -> pa.Array:
        serialized, nodes = [], []
        for page in _parse_outlines(htmls, sites):
            leaves = {node_id(_TEXT, block.element.node) for block in page.blocks}
            page_nodes = np.fromiter(
                leaves.union(element.node for element in page.elements), np.int64
            )
            nodes.append(np.sort(page_nodes[label_filter.holds(page_nodes)]))
            serialized.append(page.packed())
        fields = [
            pa.array(serialized, pa.binary()),
            pa.array(nodes, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["outline", "nodes"])

    @arrow_udf("string")
    def extract_text(
        serialized: pa.Array, noisy: pa.Array, stories: pa.Array
    ) -> pa.Array:
        node_sets = (
            (set(nodes.as_py() or ()) for nodes in node_lists)
            for node_lists in (noisy, stories)
        )
        texts = map(
            _extract_page_text,
            (Outline.unpacked(page.as_py()) for page in serialized),
            *node_sets,
        )
        return pa.array(texts, pa.string(), size=len(serialized))

    parsed = pages.withColumn("parsed", parse_outline("html", "site"))
    row_id = monotonically_increasing_id().alias("key")
    outlines = materialize(parsed.select(row_id, "page_id", "url", "site", "parsed.*"))
    with_layout = outlines.withColumn("layout", digest(struct("site", "nodes")))
    layouts = (
        with_layout.dropna(subset="site").select("layout", "site", "nodes").distinct()
    )
    nodes = materialize(coalesce_by_input_size(layouts)).selectExpr(
        "layout", "site", "explode(nodes) AS node"
    )
    labels = (
        lookup(nodes, templates, _NODE_KEY, spread_by=["layout"])
        .groupBy("layout")
        .agg(
            expr("collect_set(node) FILTER (WHERE is_noisy) AS noisy"),
            expr("collect_set(node) FILTER (WHERE is_story) AS stories"),
        )
    )
    labeled = lookup(
        with_layout,
        materialize(coalesce_by_input_size(labels)),
        ["layout"],
        "left",
        spread_by=["key"],
    )
    return labeled.withColumn("text", extract_text("outline", "noisy", "stories"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the main ``text`` and ``n_chars`` for each row of ``page_id``, ``url`` and ``html``.

    Removes the noisy subtrees in ``templates``, which are learned from ``pages`` by default.
    Content that a page's markup separates from its article is also removed, since ads and comments
    vary too much to be detected by entropy. Within the article, only small text containers are
    dropped for recurring on other pages. Blocks are separated by a blank line, and whitespace
    within a block is collapsed to a single space.

    Null HTML yields empty text, and pages are parsed in full regardless of length or depth. Only
    the markup is used when a page has no host, is its host's only page, or all pages of its host
    are identical. Duplicate rows and rows with a null id are preserved. Other columns are ignored,
    and empty input returns no rows.
    """
    templates = learn_site_templates(pages) if templates is None else templates
    extract_texts = (
        _extract_texts_by_broadcast
        if fits_broadcast(templates)
        else _extract_texts_by_join
    )
    return extract_texts(_with_sites(pages), templates).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
