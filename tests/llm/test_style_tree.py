import random
import re
from collections import defaultdict
from html import unescape
from itertools import product

import pytest
from pyspark.sql.functions import regexp_replace

from puzzleshelf.llm import queries, style_tree
from puzzleshelf.llm.html_blocks import Outline, Page
from puzzleshelf.llm.style_tree import extract_main_text, learn_site_templates
from puzzleshelf.operators.skew import lookup
from tests.helpers import executed_plan, create_df, collect_sorted, values_of
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns

# Synthetic (HTML, expected main text) pairs. Each is tested as the only page on its host.
STANDALONE_PAGES = [
    (None, ""),
    ("", ""),
    (f"a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
    ("just text, 1 < 2", "just text, 1 < 2"),
    (
        "<P>a\n <b>bo</b>ld&nbsp;&amp;lt; &#x1F600;<br>b<p>c<hr>d",
        "a bold &lt; 😀 b\n\nc\n\nd",
    ),
    (
        "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p>b -->c",
        "ac",
    ),
    (
        '<p title="a > b">kept<svg/> too<svg><text>icon</text></svg><script>cut off',
        "kept too",
    ),
    (
        "<ul><li>one<li>two<ol><li>inner</ol></ul><table><tr><td>a<td>b</table>",
        "one\n\ntwo\n\ninner\n\na\n\nb",
    ),
    (
        "<header><h1>Site</h1></header><nav>menu</nav><p>the story</p><footer>foot",
        "the story",
    ),
    (
        "<div class='cookieNotice'>ok?</div><form>Sign up</form><p hidden>x<p>story",
        "story",
    ),
    (
        "<div><a href=/>Home</a>&middot;<a>About</a></div><p>see <a href=/>this</a>",
        "see this",
    ),
    (
        "<form><div class='has-sidebar'><h1>Title</h1><p>story<aside>side</aside></div></form>",
        "Title\n\nstory",
    ),
    (
        "<div>a long and nameless advert</div><article><header><h1>T</h1></header><p>s<p>s"
        "<div class='ad-slot'>buy</div><section id=comments><article>first!</article></section>",
        "T\n\ns\n\ns",
    ),
    (
        '<article class="post tag-social"><h2>T</h2><p>The story.</p></article>',
        "T\n\nThe story.",
    ),
    (
        "<div class=sidebar><article class=promo><h2>T</h2><p>The story.",
        "T\n\nThe story.",
    ),
    (
        '<header><h1>Our site</h1></header><div class="content has-sidebar"><h2>T</h2><p>s',
        "T\n\ns",
    ),
    (
        "<div class=sidebar-layout><h2>T</h2><p>story</div><div class=blog-menu>m",
        "T\n\nstory",
    ),
    (
        "<article><h1>T</h1><section id=related-work><p>a</section><h2 id=cookies>b</h2>"
        "<section id=navigation><h2 id=comments>Comments</h2><p>start with #",
        "T\n\na\n\nb\n\nComments\n\nstart with #",
    ),
    (
        "<main><h1>See</h1><ul><li><a href=/a>One</a><li><a>Two</a></ul>",
        "See\n\nOne\n\nTwo",
    ),
    *(
        (
            f"{article_html}<section><h2>2 Comments</h2><article><p>A long reply to it</article>",
            "T\n\ns",
        )
        for article_html in (
            "<article><h1>T</h1>s</article>",
            "<article><h1>T</h1>s",
            "<h2>T</h2>s",
        )
    ),
    (
        "<article><h1>T</h1>s</article><article><h2>A teaser for another story</h2>",
        "T\n\ns",
    ),
    ("<div>" * 5000 + "deep" + "</span></section>" * 5000, "deep"),
    (f"<p>{generate_text(0, 200_000)}<p>end", f"{generate_text(0, 200_000)}\n\nend"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def make_page_without_markup_hints(page_id: int, host: str) -> tuple[tuple, str]:
    """Return a page row and its main text, with no tag or attribute marking the boilerplate."""
    paragraphs = [generate_text((page_id, i), 30) for i in range(1 + page_id % 3)] + [
        "A line in every story."
    ]
    html = (
        "<div>Welcome to our fine site</div>"
        f"<div>{''.join(f'<p>{text}</p>' for text in paragraphs)}</div>"
        f"<div><h3>About us</h3><div>We write.</div><div>You read.</div><div>Since 1990</div>"
        f"<div>Open daily</div><div>Word of the day: {generate_text(page_id, 2)}</div></div>"
        f"<div>Page made on {page_id} March, all rights reserved</div>"
    )
    return (page_id, f"https://user@{host}:80/{page_id}", html), "\n\n".join(paragraphs)


@pytest.mark.parametrize("is_large", [False, True])
def test_extracts_text_from_standalone_and_edge_case_pages(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rows = [
        (i, f"http://host{i}.example/", html)
        for i, (html, _) in enumerate(STANDALONE_PAGES)
    ]
    expected = [
        (*row[:2], text, len(text)) for row, (_, text) in zip(rows, STANDALONE_PAGES)
    ]
    edge_cases = [(None, None), (50, "no url"), *[(51, "http://copies.example/")] * 20]
    result_df = extract_main_text(
        pages(spark, rows + [(*row, "<div>a</div><p>b") for row in edge_cases])
    )
    assert collect_sorted(result_df) == sort_rows(
        expected + [(*row, "a\n\nb", 4) for row in edge_cases]
    )


def test_style_tree_detects_template_without_markup_hints(spark, as_if_large):
    hosts = ["hot.example", "HOT.example"] * 100 + ["small.example"] * 4
    cases = [
        make_page_without_markup_hints(page_id, host)
        for page_id, host in enumerate(hosts)
    ]
    cases += [((1000 + i, *cases[0][0][1:]), cases[0][1]) for i in range(150)]
    result_df = extract_main_text(pages(spark, [row for row, _ in cases]))
    assert collect_sorted(result_df, "page_id", "text") == [
        (row[0], text) for row, text in cases
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_removes_template_from_small_section_of_large_host(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    cases = [make_page_without_markup_hints(i, "hot.example") for i in range(5000)]
    # The section's pages have duplicate or null IDs and a layout that no other page uses.
    for i, page_id in enumerate([None, None, 0, 0]):
        (_, url, html), text = cases[i]
        cases[i] = (page_id, url, f"<section>{html}</section>"), text
    result_df = extract_main_text(pages(spark, [row for row, _ in cases]))
    assert collect_sorted(result_df, "page_id", "text") == sort_rows(
        (row[0], text) for row, text in cases
    )


def test_node_classifications_are_looked_up_once_per_layout(
    spark, as_if_large, monkeypatch
):
    cases = [
        make_page_without_markup_hints(page_id, "hot.example") for page_id in range(300)
    ]
    pages_df = pages(spark, [row for row, _ in cases])
    row_counts_by_key = {}
    templates = learn_site_templates(pages_df)

    def spy_lookup(df, parent, on, *args, **options):
        row_counts_by_key[on[-1]] = df.count()
        return lookup(df, parent, on, *args, **options)

    monkeypatch.setattr(style_tree, "lookup", spy_lookup)
    result_df = extract_main_text(pages_df, templates)
    assert collect_sorted(result_df, "page_id", "text") == [
        (row[0], text) for row, text in cases
    ]
    assert (
        row_counts_by_key["node"]
        <= 3 * templates.count()
        < row_counts_by_key["layout"]
        == len(cases)
    )
    assert "_piece" in executed_plan(result_df)


def test_outline_serialisation_round_trip():
    def to_tuples(outline: Outline) -> list[tuple]:
        tree = [
            (e.tag, e.node, e.parent and e.parent.node, e.in_main)
            for e in outline.elements
        ]
        return tree + [(element.node, *rest) for element, *rest in outline.blocks]

    for html in [
        "<p>Grüße 🧩<p><a href=/>日本</a><p>end",
        *(html or "" for html, _ in STANDALONE_PAGES),
    ]:
        outline = Page(html, -7).outline()
        assert to_tuples(Outline.unpacked(outline.packed())) == to_tuples(outline)


def test_detects_deeply_nested_template(spark):
    cases = [
        make_page_without_markup_hints(page_id, "deep.example") for page_id in range(4)
    ]
    rows = [(page_id, url, "<div>" * 300 + html) for (page_id, url, html), _ in cases]
    result_df = extract_main_text(pages(spark, rows))
    assert collect_sorted(result_df, "page_id", "text") == [
        (row[0], text) for row, text in cases
    ]


def test_removes_unmarked_ads_and_comments_outside_title_subtree(spark):
    def make_article_blocks(page_id: int) -> list[str]:
        return [
            generate_text(page_id, 4),
            generate_text(-page_id, 200 if page_id else 1),
        ]

    def make_html(page_id: int) -> str:
        advert = generate_text((page_id, "advert"), 9)
        comment = generate_text((page_id, "comment"), 40)
        title, body = make_article_blocks(page_id)
        return f"<div><div>{advert}</div><div><h1>{title}</h1><p>{body}</div><div><p>{comment}"

    result_df = extract_main_text(
        pages(spark, [(i, "//a.example", make_html(i)) for i in range(6)])
    )
    assert collect_sorted(result_df, "page_id", "text") == [
        (i, "\n\n".join(make_article_blocks(i))) for i in range(6)
    ]


def test_keeps_data_tables_and_removes_unmarked_boilerplate_for_any_host_size(spark):
    layouts = [
        "<div>Our site</div><article>{}<div><h3>Share</h3>Tell a friend</div></article>",
        "<main>{}<div><p>Tell your friends about us</div></main>",
        "<div>Our site</div><div>{}<div>Tell your friends about us</div></div>",
    ]
    rows, expected = [], []
    for host, (layout, n_pages) in enumerate(product(layouts, (2, 7, 10))):
        for page_id in range(len(rows), len(rows) + n_pages):
            blocks = (
                generate_text(page_id, 4),
                generate_text(-page_id, 40),
                "Results",
                "Goals",
                str(page_id),
            )
            html = (
                "<h1>{}</h1><p>{}<div><h2>{}</h2></div><table><tr><th>{}<td>{}</table>"
            )
            rows.append(
                (page_id, f"//host{host}.example", layout.format(html.format(*blocks)))
            )
            expected.append((page_id, "\n\n".join(blocks)))
    assert (
        collect_sorted(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_near_duplicate_articles_are_not_treated_as_template(spark):
    versions = [
        [f"Version {name}", generate_text(0, 40), generate_text(1, 40)]
        for name in "ABC"
    ]
    html = "<article><h1>{}</h1><div>{}</div><div>{}</div></article>"
    rows = [
        (page_id, "//a.example", html.format(*blocks))
        for page_id, blocks in enumerate(versions)
    ]
    assert values_of(extract_main_text(pages(spark, rows)), "text") == [
        *map("\n\n".join, versions)
    ]


def test_importance_matches_recursive_reference(spark):
    rng = random.Random(0)

    def make_html(depth: int) -> str:
        tag = rng.choice(["div", "div", "section"])
        inner = "".join(
            make_html(depth - 1) for _ in range(rng.randrange(4) if depth else 0)
        )
        return f"<{tag}>{rng.choice(['', 'same', generate_text(rng.random(), 1)])}{inner}</{tag}>"

    pages_df = pages(
        spark, [(i, f"//host{i % 2}.example", make_html(6)) for i in range(60)]
    )
    nodes_df = style_tree._build_style_nodes(style_tree._with_sites(pages_df))
    children = defaultdict(list)
    for node in nodes_df.collect():
        children[node.parent].append(node)

    def composite_importance(node) -> float:
        deficit = sum(
            child.weight * (1 - composite_importance(child))
            for child in children[node.node]
        )
        attenuation = 0 if node.is_text else 0.9**node.styles
        return (1 - attenuation) * node.importance + attenuation * (
            1 - deficit / node.pages
        )

    def max_subtree_importance(node) -> float:
        return max(
            [
                composite_importance(node),
                *map(max_subtree_importance, children[node.node]),
            ]
        )

    all_nodes = sorted(sum(children.values(), []), key=lambda node: node.node)
    assert collect_sorted(
        style_tree._score_subtrees(nodes_df, 0.9), "node", "composite", "peak"
    ) == [
        (
            n.node,
            pytest.approx(composite_importance(n)),
            pytest.approx(max_subtree_importance(n)),
        )
        for n in all_nodes
    ]
    assert len(all_nodes) > 200


def test_templates_apply_only_to_new_pages_from_same_host(spark):
    templates = learn_site_templates(
        pages(
            spark, [make_page_without_markup_hints(i, "a.example")[0] for i in range(9)]
        )
    )
    (same_host_row, expected_text), (other_host_row, _) = (
        make_page_without_markup_hints(20, "a.example"),
        make_page_without_markup_hints(21, "b.example"),
    )
    result_df = extract_main_text(
        pages(spark, [same_host_row, other_host_row]), templates
    )
    text_by_id = dict(collect_sorted(result_df, "page_id", "text"))
    assert text_by_id[20] == expected_text and text_by_id[21].startswith(
        "Welcome to our fine site"
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(extract_main_text(pages(spark, []))) == []


def article(html: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    texts = (" ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks)
    return "\n\n".join(filter(None, texts))


def test_extracts_articles_from_sample_pages(spark, data_dir):
    rows = collect_sorted(
        queries.read_corpus_table(spark, data_dir, "pages"), "page_id", "html"
    )
    actual = collect_sorted(queries.main_text(spark, data_dir), "page_id", "text")
    assert actual == [(page_id, article(html)) for page_id, html in rows]


def test_extracts_sample_articles_without_markup_hints(spark, data_dir):
    pages_df = queries.read_corpus_table(spark, data_dir, "pages")
    html_without_hints = regexp_replace(
        "html", "(</?)(?:article|nav|footer|div)[^>]*>", "$1div>"
    )
    actual = collect_sorted(
        extract_main_text(pages_df.withColumn("html", html_without_hints)),
        "page_id",
        "text",
    )
    expected = {
        (page_id, article(html))
        for page_id, html in collect_sorted(pages_df, "page_id", "html")
    }
    assert len(expected.intersection(actual)) > 0.9 * len(expected)
