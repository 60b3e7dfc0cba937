"""Tests for main-text extraction from HTML. All pages and hosts are synthetic."""

import random
from functools import cache
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from profitloom.llm.alignment import longest_common_subsequence
from profitloom.llm.html_extraction import extract_main_text
from profitloom.llm.html_lines import extract_visible_lines
from tests.llm.corpus import LONG_TEXT, make_documents, generate_text
from tests.support import collect_by_key, sort_rows, collect_rows, settings

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
SHORT_SEQUENCES = st.lists(st.integers(0, 3), max_size=14).map(tuple)


def make_non_semantic_page(section: str, article: str) -> str:
    return f"<div>Welcome to {section}</div><div>Log in</div><div>{article}</div><div>More from {section}</div>"


@cache
def longest_common(first: tuple, second: tuple) -> int:
    if not first or not second:
        return 0
    if first[0] == second[0]:
        return 1 + longest_common(first[1:], second[1:])
    return max(longest_common(first[1:], second), longest_common(first, second[1:]))


@given(SHORT_SEQUENCES, SHORT_SEQUENCES)
def test_lcs_is_valid_and_has_maximum_length(first, second):
    indices = longest_common_subsequence(np.array(first), np.array(second))
    second_iter = iter(second)
    assert indices == sorted(set(indices)) and all(
        first[index] in second_iter for index in indices
    )
    assert len(indices) == longest_common(first, second)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a &amp;amp; b&#33; &lt;i&gt;</p>", ["a &amp; b! <i>"]),
        ("<P>one\n\t two <b>bo</b>ld<br>next<p>open", ["one two bold", "next", "open"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        ("<a title='1 > 0' href=\"x>y\">link</a> 1 < 2 </span>end", ["link 1 < 2 end"]),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><svg/><noscript>c</noscript>d',
            ["d"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_visible_lines(page, lines):
    assert extract_visible_lines(page)[0] == lines


def test_removes_section_specific_template(spark):
    rows = [
        (
            page_id,
            f"https://site.example/{section}/{page_id}",
            make_non_semantic_page(section, generate_text(page_id, 20)),
        )
        for page_id, section in enumerate(["news", "shop", "sport"] * 8)
    ]
    rows.append(
        (99, "https://other.example/news/1", make_non_semantic_page("news", "alone"))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pages = collect_by_key(
            extract_main_text(make_documents(spark, rows, PAGES_SCHEMA)), "page_id"
        )
    assert pages.pop(99)["text"] == "Welcome to news\nLog in\nalone\nMore from news"
    assert {page_id: page["text"] for page_id, page in pages.items()} == {
        n: generate_text(n, 20) for n in range(24)
    }
    assert (pages[12]["paired_path"], pages[12]["n_shared"], pages[12]["n_marked"]) == (
        "/news/15",
        3,
        0,
    )


def test_duplicate_page_at_adjacent_url_does_not_remove_article(spark):
    articles_by_path = {
        "/a/1": generate_text(1),
        "/a/10": generate_text(2),
        "/a/10?print": generate_text(2),
        "/a/2": generate_text(3),
    }
    rows = [
        (0, f"http://site.example{path}#top", make_non_semantic_page("a", article))
        for path, article in articles_by_path.items()
    ]
    assert [
        text
        for _, text in collect_rows(
            extract_main_text(make_documents(spark, rows, PAGES_SCHEMA)), "url", "text"
        )
    ] == list(articles_by_path.values())


def test_markup_rules_remove_page_specific_boilerplate(spark):
    def make_page(page_id: int) -> str:
        return f"""<body class="has-sidebar"><header><h1>The site</h1></header>
            <nav><ul><li>menu {page_id}<li>b</ul></nav><div class="top-ad">advert {page_id}</div>
            <div>teaser {page_id}</div>
            <article><header><h1>Title {page_id}</h1>by someone {page_id}</header><p>A common saying.<p>Story {page_id}
            <div>Tell a friend</div><section id="comments"><p>reply {page_id}</p></section></article>
            <aside><article><p>elsewhere {page_id}</article></aside><footer>© {page_id}</footer>"""

    pages_df = make_documents(
        spark,
        [
            (page_id, f"//site.example/{page_id}", make_page(page_id))
            for page_id in (1, 2)
        ],
        PAGES_SCHEMA,
    )
    assert collect_rows(extract_main_text(pages_df), "text") == [
        (f"Title {n}\nA common saying.\nStory {n}",) for n in (1, 2)
    ]
    diff_only_text = collect_rows(
        extract_main_text(pages_df, use_markup=False), "text"
    )[0][0]
    assert "advert 1" in diff_only_text and "A common saying." not in diff_only_text


def test_detects_article_by_css_class(spark):
    template = '<div class="page-with-sidebar"><div class="post"><p>A saying.<p>Story {0}</div><div>teaser {0}</div></div>'
    pages_df = make_documents(
        spark,
        [
            (page_id, f"//site.example/{page_id}", template.format(page_id))
            for page_id in (1, 2)
        ],
        PAGES_SCHEMA,
    )
    assert collect_rows(extract_main_text(pages_df), "text") == [
        (f"A saying.\nStory {page_id}",) for page_id in (1, 2)
    ]


def test_keeps_article_and_removes_template_despite_misleading_markup(spark):
    story = "<h1>Title {0}</h1><p>Story {0} closed at 41.20 today.</p>"
    menu = "".join(f"<div>{generate_text(seed, 30)}</div>" for seed in range(20))
    comments = (
        '<div id="comments">'
        + '<div class="comment"><p>A reply to {0} that runs on.</div>' * 30
        + "</div>"
    )
    layouts = [
        f"<form><div>Home</div>{story}<div>Imprint</div></form>",
        f'<article class="post comments-open">{story}</article>',
        f'<div class="layout sidebar-right">{story}<div class="sidebar"><p>Tip {{0}}</div></div>',
        '<article><h2 id="search">Title {0}</h2><section id="related-work"><p>Story {0} closed at 41.20 today.',
        story.replace("41.20", '<span class="share">41.20</span>'),
        f'<div id="content"><ul><li>Home<li>About</ul>{story}<p>© The site</p></div>',
        f"{menu}{story}{menu}",
        f"<article>{story}<p>Subscribe!</article>",
        f"{story}{comments}",
    ]
    rows = [
        (n, f"//site{host}.example/{n}", layout.format(n))
        for host, layout in enumerate(layouts)
        for n in range(4)
    ]
    rows += [
        (n, f"//pair{host}.example/{n}", layout.format(n))
        for host, layout in enumerate(layouts[:7])
        for n in (1, 2)
    ]

    extracted_df = extract_main_text(make_documents(spark, rows, PAGES_SCHEMA))

    expected = {
        url: f"Title {n}\nStory {n} closed at 41.20 today." for n, url, _ in rows
    }
    assert dict(collect_rows(extracted_df, "url", "text")) == expected


@pytest.mark.parametrize(
    "layout", ["{}{}{}", "<nav>{}</nav><article>{}</article><footer>{}</footer>"]
)
def test_diffing_alone_extracts_articles_from_fixed_templates(spark, layout):
    rng = random.Random(0)
    lines_by_page = {}
    rows = []
    for host in range(6):
        header, footer = (
            [generate_text(rng.random(), 4) for _ in range(rng.randint(1, 9))]
            for _ in range(2)
        )
        for path in {
            f"/{rng.choice('ab')}/{rng.randrange(300)}" for _ in range(2 + 8 * host)
        }:
            parts = (
                header,
                [generate_text(rng.random(), 8) for _ in range(rng.randint(1, 4))],
                footer + header[:1],
            )
            lines_by_page[host, path] = tuple(sum(parts, []))
            rows.append(
                (
                    host,
                    f"//h{host}.example{path}",
                    layout.format(*("<p>".join(["", *part]) for part in parts)),
                )
            )

    def brute_force_extract(host: int, path: str) -> tuple:
        paths = sorted(
            other for other_host, other in lines_by_page if other_host == host
        )
        distances = {
            other: abs(paths.index(other) - paths.index(path))
            for other in paths
            if other != path
        }
        paired_path = min(
            distances,
            key=lambda other: (
                -len(commonprefix([path, other])),
                other > path,
                distances[other],
            ),
        )
        page_lines = lines_by_page[host, path]
        paired_lines = lines_by_page[host, paired_path]
        text = "\n".join(line for line in page_lines if line not in paired_lines)
        return (
            f"//h{host}.example{path}",
            text,
            paired_path,
            longest_common(page_lines, paired_lines),
            0,
        )

    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 24,
    }
    with settings(spark, many_partitions_conf):
        extracted_rows = collect_rows(
            extract_main_text(make_documents(spark, rows, PAGES_SCHEMA)).drop("page_id")
        )
    assert extracted_rows == sorted(
        brute_force_extract(*page_key) for page_key in lines_by_page
    )


def test_handles_edge_case_rows(spark):
    long_page = "<p>top" + "".join(f"<p>{line}" for line in LONG_TEXT.split("\n"))
    cases = [
        (1, None, "<p>no address", "no address"),
        (2, "not a url", "plain text", "plain text"),
        (3, "http://a.example/3", None, ""),
        (None, "http://a.example/4", "", ""),
        (5, "http://b.example/", "<p>twice", "twice"),
        (5, "http://b.example/", "<p>twice", "twice"),
        (6, "http://A.example/6", long_page, LONG_TEXT),
        (7, "http://a.example/7", "<p>top<p>short", "short"),
    ]
    extracted_df = extract_main_text(
        make_documents(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert collect_rows(extracted_df, "page_id", "url", "text") == sort_rows(
        (*case[:2], case[3]) for case in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_documents(spark, [], PAGES_SCHEMA)).count() == 0
