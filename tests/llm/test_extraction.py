"""Tests for main-text extraction from HTML. All pages defined here are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import to_multiset
from trailkeeper.llm import jobs, wrapper
from trailkeeper.llm.extraction import extract_main_text
from trailkeeper.llm.page_tree import parse_page
from trailkeeper.llm.wrapper import extract_articles
from trailkeeper.workspace import create_small_dataframe

# Layouts where the article can only be separated from boilerplate by comparing pages.
NON_SEMANTIC_TEMPLATES = {
    "bare": "<div>Home Shop Contact</div><div>{article}</div><div>We keep all rights to this site.</div>",
    "table": "<table><tr><td>Home<br>Shop<td>{article}<td>Open daily<tr><td>We keep all rights.</table>",
    "rotating": "<div class=x1>{teaser}</div><div id=y><div class=z>{article}</div><div id=w>{teaser}</div></div>",
    "optional": "{maybe}<div><div>Home Shop</div><div>{article}<div>Tell a friend</div></div></div>{maybe}",
    "closing line": "<div>Home</div><div>{article}<p>Thank you for reading.</p></div>",
    "long comments": "<div><div>{article}</div><div>"
    + "<div><b>Reader</b><p>{teaser} {teaser}</div>" * 60,
    "links": "<div>{article}<ul><li><a href=/a>{teaser}</a><li><a href=/b>{teaser}</a></ul></div>",
}

HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <nav> <td> <li> <svg> <!-- <![ < & x".split()
)


def extract_from_html(*markup: str) -> list[str]:
    return extract_articles([parse_page(page) for page in markup])


def generate_site(layout: str, num_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate (HTML, expected article text) pairs for pages that share a layout."""
    rng, site_pages = random.Random(seed), []
    for _ in range(num_pages):
        title, *paragraphs = [generate_text(rng, 6)] + [
            generate_text(rng, 30) for _ in range(rng.randint(1, 6))
        ]
        article = f"<h1>{title}</h1>" + "".join(
            f"<p>{paragraph}</p>" for paragraph in paragraphs
        )
        optional_banner = rng.choice(["", "<section>Sale this week</section>"])
        markup = layout.format(
            article=article, teaser=generate_text(rng, 5), maybe=optional_banner
        )
        site_pages.append((markup, "\n".join([title, *paragraphs])))
    return site_pages


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.mark.parametrize("layout", NON_SEMANTIC_TEMPLATES)
def test_wrapper_extracts_articles_without_semantic_markup(layout):
    markup, expected = zip(*generate_site(NON_SEMANTIC_TEMPLATES[layout], 12))
    assert extract_from_html(*markup) == list(expected)


def test_keeps_title_in_separate_element_and_drops_surrounding_teasers():
    layout = "<div id=a>{teaser}</div><div id=b>{article}</div><div id=d>{teaser}</div>"
    markup, expected = zip(*generate_site(layout, 12))
    assert extract_from_html(
        *(page.replace("</h1>", "</h1></div><div id=c>") for page in markup)
    ) == list(expected)


def test_keeps_body_when_title_has_long_lead_paragraph():
    rng = random.Random(0)
    texts = [
        [generate_text(rng, num_words) for num_words in (4, 30, 200)] for _ in range(6)
    ]
    markup = [
        "<div id=a><h1>{}</h1><p>{}</div><div id=b><p>{}</div>".format(*parts)
        for parts in texts
    ]
    assert extract_from_html(*markup) == ["\n".join(parts) for parts in texts]


def test_combines_paragraphs_from_separate_elements():
    markup, expected = zip(*generate_site(NON_SEMANTIC_TEMPLATES["rotating"], 12))
    for open_tag, close_tag in [("<p class=line>", "</p>"), ("<div>", "</div>")]:
        assert extract_from_html(
            *(
                page.replace("<p>", open_tag).replace("</p>", close_tag)
                for page in markup
            )
        ) == list(expected)


def test_template_is_not_inferred_from_single_page():
    [(markup, expected)] = generate_site(NON_SEMANTIC_TEMPLATES["closing line"], 1)
    assert extract_from_html(markup) == [f"{expected}\nThank you for reading."]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p> a \n\t b<b>c</b> <i>d</i></p><p></p><p>e<br>f", "a bc d\ne\nf"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy &nosuch;",
            "<b> &amp; é😀 © &nosuch;",
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            "yes",
        ),
        (
            "<p>a<span hidden>no<span>no</span>no</span>b<span style='display: none'>no</span>",
            "ab",
        ),
        (
            "<header>no</header><article><header><h1>T</h1></header><p>a</p><footer>no</footer></article>",
            "T\na",
        ),
        (
            "<div class='has-sidebar'><main><p>a</main><aside>much more than the article</aside></div>",
            "a",
        ),
        (
            "<article><p>a</p><form>no</form><div id=comments><article>no no no</article></div></article>",
            "a",
        ),
        ("<div class=cookieBanner>no</div><p>a <span class=ad>no</span> b", "a b"),
        (
            "<form><div><p>The whole page is one form.</p></div></form>",
            "The whole page is one form.",
        ),
        ("<div>teaser</div><article></article>", ""),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table></article>",
            "a\nb\nc\nd\ne",
        ),
        ("</div></p><![bogus[ x ]]><p>a < b", "a < b"),
    ],
)
def test_extracts_text_from_single_page(markup, expected):
    assert extract_from_html(markup) == [expected]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    (first_page, first_text), (second_page, second_text) = generate_site(
        NON_SEMANTIC_TEMPLATES["bare"], 2
    )
    assert extract_from_html(*[first_page] * 9, second_page) == [first_text] * 9 + [
        second_text
    ]
    assert (
        extract_from_html(
            *(f"<div>teaser {i}</div><article><p>same</article>" for i in range(6))
        )
        == ["same"] * 6
    )


def test_preserves_all_text_in_deep_and_wide_pages():
    deep_page = "".join(f"<div>{i}" for i in range(3000))
    wide_page = "".join(f"<div><span>{i}</span></div>" for i in range(3000))
    assert (
        extract_from_html(deep_page)
        == extract_from_html(wide_page)
        == ["\n".join(map(str, range(3000)))]
    )


@pytest.mark.parametrize("depth", [0, 62, 63, 64, 3000])
@pytest.mark.parametrize(
    "frame",
    [
        "{}",
        "<div class=has-sidebar><main>{}</main></div>",
        "<form><div>{}</div></form>",
        "<header>{}</header>",
    ],
)
def test_drops_boilerplate_at_any_depth_unless_it_wraps_the_article(depth, frame):
    body = generate_text(random.Random(0), 80)
    article = f"<nav>no</nav><h1>Title</h1><div class=ad>no</div><p>{body}</p><footer>no</footer>"
    assert extract_from_html("<div>" * depth + frame.format(article)) == [
        f"Title\n{body}"
    ]


@pytest.mark.parametrize("item", ["<div>{}</div>", "<tr><td>{}<td>In stock</tr>"])
@pytest.mark.parametrize("widths", [[48], [49], [500], [48, 49]])
def test_static_block_is_boilerplate_regardless_of_item_count(item, widths):
    rng = random.Random(1)
    items = [item.format(generate_text(rng, 12)) for _ in range(max(widths))]
    markup, expected = zip(
        *generate_site("<div id=a>BLOCK</div><div id=b>{article}</div>", 12)
    )
    blocks = ["".join(items[:width]) for width in widths] * 12
    markup = [
        page.replace("h1>", "h2>").replace("BLOCK", block)
        for page, block in zip(markup, blocks)
    ]
    assert extract_from_html(*markup) == list(expected)


def test_template_inferred_from_narrow_pages_applies_to_wide_page():
    rng = random.Random(2)
    texts = [
        [generate_text(rng, 20) for _ in range(width)] for width in (3, 4, 200, 5, 3, 4)
    ]
    layout = "<article>{}<div><div>Tell a friend</div></div></article>"
    markup = [
        layout.format("".join(f"<div>{line}</div>" for line in lines))
        for lines in texts
    ]
    assert extract_from_html(*markup) == ["\n".join(lines) for lines in texts]


@pytest.mark.parametrize("layout", NON_SEMANTIC_TEMPLATES)
def test_row_by_row_alignment_extracts_same_articles(monkeypatch, layout):
    monkeypatch.setattr(wrapper, "_HELD_CELLS", 1)
    markup, expected = zip(*generate_site(NON_SEMANTIC_TEMPLATES[layout], 12))
    assert extract_from_html(*markup) == list(expected)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragment_lists):
    for text in extract_from_html(*map("".join, fragment_lists)):
        assert not text or all(
            line and line == line.strip() for line in text.split("\n")
        )


def test_infers_wrapper_per_host_and_splits_large_hosts(spark):
    sites = {
        "a.example": generate_site(NON_SEMANTIC_TEMPLATES["bare"], 150, 1),
        "b.example": generate_site(NON_SEMANTIC_TEMPLATES["table"], 4, 2),
    }
    site_pages = [
        (f"https://{host.upper() if i % 2 else host}/{i}", *page)
        for host in sites
        for i, page in enumerate(sites[host])
    ]
    extracted_df = extract_main_text(
        pages(
            spark, [(i, url, markup) for i, (url, markup, _) in enumerate(site_pages)]
        ),
        20,
    )
    assert to_multiset(extracted_df) == Counter(
        (i, url, text) for i, (url, _, text) in enumerate(site_pages)
    )


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 200_000)
    rows = [(1, None, "<p>a"), (2, None, "<p>a"), (None, "no address", "b")]
    rows += [(3, "http://h/", None), (4, "http://h/", "")] + [
        (5, "http://h/", f"<p>{long_text}")
    ] * 2
    expected = zip(rows, ["a", "a", "b", "", "", long_text, long_text])
    assert to_multiset(extract_main_text(pages(spark, rows))) == Counter(
        (*row[:2], text) for row, text in expected
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_job_extracts_article_element_text(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    expected = Counter()
    for page_id, url, markup in jobs.read_table(spark, sf_dir, "pages").collect():
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert to_multiset(jobs.extract_page_text(spark, sf_dir)) == expected
