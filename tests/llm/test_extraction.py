"""Tests for HTML main content extraction. The sites are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from growthledger.llm.dom import parse
from growthledger.llm.extraction import extract_main_text
from growthledger.llm.queries import main_texts, read_table
from growthledger.llm.wrapper import Wrapper
from growthledger.operators.small import create_small_df
from tests.llm.support import LARGE_INPUT_CONF, generate_text, with_clashing_columns
from tests.support import collect_sorted_rows, settings

PAGE_SCHEMA = "page_id long, url string, html string"
LEGAL_BOILERPLATE = (
    "All of this is ours and you may not copy any of it without asking us first. " * 9
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <article> </article> <main> <h1> <nav> <svg> <a> <li> <![ < x y".split()

# Layouts without semantic markup, where boilerplate can only be detected by comparing pages.
NON_SEMANTIC_LAYOUTS = [
    "<div>Home News About</div><div><h1>{title}</h1>{body}</div><div>"
    + LEGAL_BOILERPLATE
    + "</div>",
    "<div class=c1><h1>The Site</h1></div><div class=c2><h2>{title}</h2>{body}</div><div class=c3>{rotating}</div>",
    "<table><tr><td>Left side<td><h1>{title}</h1>{body}<p>Tell your friends!<td>{rotating}</table>",
    "{sometimes}<div>Top</div><div class=post-{n}><h1>{title}</h1><div>Print</div><div>{body}</div></div>"
    "<div>{brief}</div>",
    "<div><div><h1>{title}</h1>{body}</div><div><div><p>{brief}</p></div><div><p>{brief}!</p></div></div></div>",
    "<p>Welcome to the site</p><h1>{title}</h1>{body}<hr><address>Write to us</address>",
    "<h1>{title}</h1>{body}<div>" + LEGAL_BOILERPLATE + "</div>",
    "<div class='{brief}'>We use cookies</div><div class='x{brief}'><h2>{title}</h2><div>{body}</div><p>The end</div>",
    "<table><tr><td colspan=2>{brief}<tr><td>{brief}!<td><h3>{title}</h3>{body}</table>",
]

# Layouts where boilerplate varies by page or is longer than the article, but is identifiable from the markup.
SEMANTIC_LAYOUTS = [
    "<header><h1>{brief}</h1></header><nav>{brief}</nav><article><header><h1>{title}</h1></header>{body}"
    "<aside>{brief}</aside><form><label>{brief}<input></form><footer>{brief}</footer></article>"
    "<section id=comments><article><p>{lengthy}</article></section><div>{brief}</div>",
    "<form><div class='page has-sidebar'><div role=navigation>{brief}</div><div class=cookieBar>{lengthy}</div>"
    "<main><h1>{title}</h1><div class=ad-slot>{brief}</div>{body}<p hidden>{brief}</main></div></form>",
    "<div class=site-header><h1>{brief}</h1></div><div id=text><h1>{title}</h1>{body}</div>"
    "<div class=reader_comments><p>{lengthy}</div><ul><li><a href=/>{brief}</a></ul>",
    "<form><div class=menu>{brief}</div><div><h2>{title}</h2>{body}</div></form>",
    "<div class=sidebar-right><div><h2>{title}</h2>{body}</div><div class=sidebar><p>{lengthy}<nav>x</nav></div></div>",
    "<div class=content-sidebar-wrap><article><h2>{title}</h2>{body}</article><aside>{lengthy}</aside></div>",
    "<article class='post comments-open'><h2>{title}</h2>{body}</article>",
    "<div><h1>{title}</h1>{body}<ol class=commentlist><li><p>{lengthy}</ol><div id=respond><h3>{brief}</h3></div></div>",
    "<header><h1>{brief}</h1></header><main><h1>{title}</h1><article>{body}</article></main>",
    "<h1>The Site</h1><div><h1>{title}</h1><div itemprop=articleBody>{body}</div></div>",
]


def article(n):
    return [
        generate_text(n, 5),
        *(generate_text(1_000 * n + i, 25) for i in range(1, 2 + n % 4)),
    ]


def page(layout, n, blocks=None):
    title, *paragraphs = blocks or article(n)
    return (
        "<html><head><title>Site</title><script>var end = '</p>';</script><body>"
        + layout.format(
            n=n,
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            rotating=f"Buy product number {n % 3} today",
            sometimes="<div>Closed for the holidays</div>" * (n % 2),
            brief=generate_text(n + 500, 4),
            lengthy=generate_text(n + 700, 400),
        )
    )


def extract_content(pages, markup_hints=True):
    trees = [parse(source) for source in pages]
    wrapper = Wrapper(trees, markup_hints)
    return [wrapper.content_of(tree) for tree in trees]


@pytest.mark.parametrize("layout", NON_SEMANTIC_LAYOUTS)
@pytest.mark.parametrize("markup_hints", [False, True])
def test_infers_template_by_comparing_pages(layout, markup_hints):
    assert extract_content([page(layout, n) for n in range(1, 13)], markup_hints) == [
        article(n) for n in range(1, 13)
    ]


@pytest.mark.parametrize("layout", SEMANTIC_LAYOUTS)
@pytest.mark.parametrize("pages", [1, 2, 9])
def test_removes_dynamic_boilerplate_using_markup_hints(layout, pages):
    assert extract_content([page(layout, n) for n in range(1, pages + 1)]) == [
        article(n) for n in range(1, pages + 1)
    ]


@pytest.mark.parametrize("markup_hints", [False, True])
def test_handles_multiple_layouts_per_host(markup_hints):
    layouts = [
        NON_SEMANTIC_LAYOUTS[1],
        NON_SEMANTIC_LAYOUTS[2],
        NON_SEMANTIC_LAYOUTS[5],
        NON_SEMANTIC_LAYOUTS[0],
    ]
    page_ids = range(1, 41)
    assert extract_content(
        [page(layouts[n % 4], n) for n in page_ids], markup_hints
    ) == [article(n) for n in page_ids]


def test_single_page_without_hints_falls_back_to_headline_section():
    layout = "<div><h1>The Site</h1></div><div><div><h1>{title}</h1>{body}</div><div><p>{brief}</div></div><p>Bye"
    assert extract_content([page(layout, 3)]) == [article(3)]


def test_removes_static_notice_in_article_but_keeps_frequent_line():
    layout = "<article><h1>{title}</h1>{body}<p>Subscribe for more.</p></article>"
    articles = [
        article(n) + ["A line that many articles have."] * (n % 2) for n in range(1, 11)
    ]
    assert (
        extract_content([page(layout, n, blocks) for n, blocks in enumerate(articles)])
        == articles
    )


@pytest.mark.parametrize(
    "layout", [SEMANTIC_LAYOUTS[0], "<div>Menu</div><div><h1>{title}</h1>{body}</div>"]
)
def test_preserves_content_of_near_duplicates(layout):
    articles = [[*article(3), f"Edition {n}"] for n in range(8)]
    assert (
        extract_content([page(layout, n, blocks) for n, blocks in enumerate(articles)])
        == articles
    )


def test_articles_published_twice_are_not_treated_as_boilerplate():
    layout = "<article><h1>{title}</h1>{body}<div>Read {n} times</div></article>"
    extracted = extract_content(
        [page(layout, n, article(n // 2)) for n in range(2, 62)]
    )
    assert extracted == [[*article(n // 2), f"Read {n} times"] for n in range(2, 62)]


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    "stories",
    [
        pytest.param([1] * 3, id="three crawls"),
        pytest.param([1 + n // 2 for n in range(38)], id="each twice"),
        pytest.param([3] * 12 + list(range(4, 28)), id="a third are copies"),
        pytest.param([3] * 90 + list(range(4, 8)), id="nearly all are copies"),
    ],
)
def test_preserves_content_of_duplicates_with_different_view_counts(box, stories):
    layout = f"<div>Menu</div><{box}><h1>{{title}}</h1>{{body}}<div>Read {{n}} times</div></{box}>"
    extracted = extract_content(
        [page(layout, n, article(article_id)) for n, article_id in enumerate(stories)]
    )
    assert extracted == [
        [*article(article_id), f"Read {n} times"]
        for n, article_id in enumerate(stories)
    ]


@pytest.mark.parametrize("box", ["article", "div"])
def test_removes_static_notice_from_duplicate_and_unique_articles(box):
    layout = f"<{box}><h1>{{title}}</h1>{{body}}<p>Subscribe for more.</p><div>{{brief}}</div></{box}>"
    article_ids = [3] * 40 + [4, 5, 6]
    extracted = extract_content(
        [
            page(layout, n, article(article_id))
            for n, article_id in enumerate(article_ids)
        ]
    )
    assert extracted == [
        [*article(article_id), generate_text(n + 500, 4)]
        for n, article_id in enumerate(article_ids)
    ]


@pytest.mark.parametrize("box", ["article", "div"])
def test_preserves_short_articles_when_long_article_is_heavily_duplicated(box):
    layout = f"<{box}><h1>{{title}}</h1>{{body}}<div>Read {{n}} times</div></{box}>"
    articles = [article(3)] * 12 + [
        [generate_text(n, 8), generate_text(n + 100, 5)] for n in range(4, 28)
    ]
    extracted = extract_content(
        [page(layout, n, blocks) for n, blocks in enumerate(articles)]
    )
    assert extracted == [
        [*blocks, f"Read {n} times"] for n, blocks in enumerate(articles)
    ]


def test_preserves_content_of_duplicates_with_different_headlines():
    articles = [[generate_text(n, 5), *article(3)[1:]] for n in range(3)]
    assert (
        extract_content(
            [
                page("<article><h1>{title}</h1>{body}</article>", 0, blocks)
                for blocks in articles
            ]
        )
        == articles
    )


def test_preserves_unique_text_in_otherwise_static_block():
    layout = "<article><h1>{title}</h1>{body}<div>%s</div></article>"
    pages = [
        page(layout % ("No corrections." if n > 1 else "A name was wrong."), n)
        for n in range(1, 13)
    ]
    assert extract_content(pages) == [
        [*article(1), "A name was wrong."],
        *map(article, range(2, 13)),
    ]


def test_preserves_quote_shared_by_few_articles():
    layout = "<article><h1>{title}</h1>{body}<blockquote>%s</blockquote></article>"
    extracted = extract_content(
        [page(layout % ("Less is more." * (n < 4)), n) for n in range(1, 13)]
    )
    assert extracted == [article(n) + ["Less is more."] * (n < 4) for n in range(1, 13)]


@pytest.mark.parametrize(
    "furniture", ["{rotating}", LEGAL_BOILERPLATE * 20], ids=["rotating", "long"]
)
def test_articles_sharing_boilerplate_are_not_treated_as_duplicates(furniture):
    layout = "<h1>{title}</h1>{body}<div>" + furniture + "</div>"
    assert extract_content([page(layout, n) for n in range(1, 13)]) == [
        article(n) for n in range(1, 13)
    ]


@pytest.mark.parametrize(
    "source",
    [
        "<form><p>Sign in to read on<input></form>",
        "<div class=comments><h2>Replies</h2><div class=comment><p>First!</div></div>",
        "<article></article><div class=sidebar><p>About us<nav>Home</nav></div>",
    ],
)
def test_boilerplate_only_page_returns_no_content(source):
    assert extract_content([source]) == [[]]


def test_site_name_is_not_treated_as_article_headline():
    layout = "<div><h1>The Site</h1><article><h2>{title}</h2>{body}</article></div>"
    assert extract_content([page(layout, n) for n in (1, 2)]) == [
        article(n) for n in (1, 2)
    ]


def test_extracts_all_blocks_from_pages_with_thousands_of_distinct_classes():
    lines_by_page = [
        {i: f"line {i} of page {n}" for i in range(n, n + 20_000)} for n in range(3)
    ]
    pages = [
        "".join(f"<p class=c{i}>{line}</p>" for i, line in lines.items())
        for lines in lines_by_page
    ]
    assert extract_content(pages) == [list(lines.values()) for lines in lines_by_page]


def test_template_inference_counts_exact_duplicates_once():
    assert extract_content(
        [page(NON_SEMANTIC_LAYOUTS[0], n) for n in [1] * 30 + [2]]
    ) == [article(n) for n in [1] * 30 + [2]]


@pytest.mark.parametrize(
    ("inside", "blocks"),
    [
        ("<p> a &amp;lt; &eacute;&#x1F600;\n\t b </p>", ["a &lt; é😀 b"]),
        (
            "<p><b>one<br><p>t<i>w</i>o</b> three<p></p>four<br>five",
            ["one", "two three", "four", "five"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f</table>",
            list("abcdef"),
        ),
        (
            "a<!-- <p>no --><style>p {}</style><noscript><p>no</noscript><![if x]>b<span class=ad>no</span>",
            ["ab"],
        ),
        (
            "<pre><span class=comment># kept</span></pre><p style='display: none'>no<p>1 < 2",
            ["# kept", "1 < 2"],
        ),
        ("<div>" * 3_000 + "deep<p>down", ["deep", "down"]),
        ("<p>cut <a href='http://", ["cut"]),
        ("<p>fish &chips", ["fish &chips"]),
        (
            "<p>At <span class=share-price>42</span><a class=ad-link>no</a> today",
            ["At 42 today"],
        ),
        pytest.param(
            f"<p title='&#{'9' * 5_000};'>&#{'9' * 5_000};&#{'0' * 5_000}65;",
            ["\ufffdA"],
            id="long numbers",
        ),
    ],
)
def test_html_parsing_matches_browser_behavior(inside, blocks):
    assert extract_content([f"<article>{inside}"]) == [blocks]


@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
def test_handles_arbitrary_malformed_html(pages):
    assert len(extract_content(map("".join, pages))) == len(pages)


def test_splits_large_host_into_groups_and_chunks(spark):
    hosts = ("small.test", "Big.test")
    rows = [
        (n, f"https://{hosts[n % 9 > 0]}/{n}", page(NON_SEMANTIC_LAYOUTS[n % 9 > 0], n))
        for n in range(1, 400)
    ]
    with settings(spark, LARGE_INPUT_CONF):
        extracted_df = extract_main_text(
            create_small_df(spark, rows, PAGE_SCHEMA),
            pages_per_wrapper=60,
            chars_per_wrapper=15_000,
        )
        assert collect_sorted_rows(extracted_df) == [
            (n, url, "\n".join(article(n))) for n, url, _ in rows
        ]


@pytest.mark.parametrize("chars_per_wrapper", [3_000, 4_000_000])
def test_removes_boilerplate_from_rare_layouts_on_large_host(spark, chars_per_wrapper):
    layouts = [
        NON_SEMANTIC_LAYOUTS[rare_index] for rare_index in (2, 5, 6) for _ in range(4)
    ] + [NON_SEMANTIC_LAYOUTS[0]] * 3_000
    rows = [
        (n, f"https://big.test/{n}", page(layout, n))
        for n, layout in enumerate(layouts, 1)
    ]
    with settings(spark, LARGE_INPUT_CONF):
        extracted_df = extract_main_text(
            create_small_df(spark, rows, PAGE_SCHEMA),
            chars_per_wrapper=chars_per_wrapper,
        )
        assert collect_sorted_rows(extracted_df) == [
            (n, url, "\n".join(article(n))) for n, url, _ in rows
        ]


def test_pages_exceeding_chunk_size_are_aligned_with_other_pages(spark):
    rows = [
        (n, f"https://long.test/{n}", page(NON_SEMANTIC_LAYOUTS[6], n))
        for n in range(1, 18)
    ]
    extracted_df = extract_main_text(
        create_small_df(spark, rows, PAGE_SCHEMA), chars_per_wrapper=500
    )
    assert collect_sorted_rows(extracted_df) == [
        (n, url, "\n".join(article(n))) for n, url, _ in rows
    ]


def test_page_with_unique_dom_structure_is_compared_with_other_pages(spark):
    layouts = [
        f"<div class={class_name}></div>{NON_SEMANTIC_LAYOUTS[6]}"
        for class_name in "abcde"
    ] + [NON_SEMANTIC_LAYOUTS[6]] * 1_000
    rows = [
        (n, f"https://big.test/{n}", page(layout, n))
        for n, layout in enumerate(layouts, 1)
    ]
    extracted_df = extract_main_text(create_small_df(spark, rows, PAGE_SCHEMA))
    assert collect_sorted_rows(extracted_df) == [
        (n, url, "\n".join(article(n))) for n, url, _ in rows
    ]


def test_handles_nulls_blanks_duplicates_and_long_pages(spark):
    lines = [f"line {n}" for n in range(20_000)]
    long_html = "".join(
        f"<{tag}>{line}</{tag}>"
        for line, tag in zip(lines, ["p", "h2", "div", "li"] * 5_000, strict=True)
    )
    rows = [
        (1, "http://a/", None),
        (2, "http://a/", ""),
        (3, "http://a/", "<nav>only a menu</nav>"),
    ]
    rows += [(4, "http://b/", long_html), *[(5, "http://c/", "<p>twice</p>")] * 2]
    rows += [(None, None, "plain text"), (6, "no host", "plain text<p>more")]
    extracted_df = extract_main_text(
        with_clashing_columns(create_small_df(spark, rows, PAGE_SCHEMA))
    )
    assert collect_sorted_rows(extracted_df.drop("url")) == [
        *[(page_id, "") for page_id in (1, 2, 3)],
        (4, "\n".join(lines)),
        *[(5, "twice")] * 2,
        (6, "plain text\nmore"),
        (None, "plain text"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_small_df(spark, [], PAGE_SCHEMA)).count() == 0


def test_main_texts_returns_exact_article_text(spark, large_dir):
    expected = []
    for page_id, url, source in collect_sorted_rows(
        read_table(spark, large_dir, "pages")
    ):
        article_html = re.search("<article>(.*)</article>", source, re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(main_texts(spark, large_dir)) == expected
