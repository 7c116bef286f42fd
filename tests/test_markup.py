"""Unit tests for the HTML scanner. All markup is synthetic, and most is deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentmill.functions.markup import read_pages, read_titles
from rentmill.functions.structure import read_outlines
from rentmill.settings import Markup
from tests.support import naive_markup
from tests.support.made_up import building, make_page, unit

HTML_FRAGMENTS = [
    *(
        '<div class="cassetteitem">',
        "<DIV CLASS='a\tcassetteitem'>",
        "<div class=cassetteitem>",
    ),
    *(
        '<div class="CassetteItem">',
        '<div data-class="cassetteitem">',
        '<p class="cassetteitem">',
    ),
    '<div class="cassetteitem_content-title">',
    '<div class="cassetteitem_detail-text">',
    *(f'<li class="cassetteitem_detail-col{n}">' for n in (1, 2, 3)),
    *(
        '<tr class="js-cassette_link">',
        '<span class="cassetteitem_madori">',
        "<span>",
        "<td>",
    ),
    *(
        '<ol class="pagination-parts">',
        "<li>",
        "<div>",
        "<div/>",
        "<title>",
        "<br>",
        "<img a='>'>",
    ),
    *(
        f'<a class="js-cassette_link_href" {attr}>'
        for attr in ("", "href", "href=/x/", "HREF=''")
    ),
    """<a title='<b> "c"' href = "/a?b&amp;c " class="js-cassette_link_href">""",
    *(
        f"</{name}>"
        for name in ("div", "DIV ", "li", "tr", "td", "span", "title", "ol", "a", "br")
    ),
    *("<!-- <div class='cassetteitem'></title> -->", "<!DOCTYPE html>", "<?xml ?>"),
    *("<script>if (a<b) s = '</div></title>'</script>", "<STYLE>a>b {}</STYLE>"),
    *(
        "家賃",
        " ",
        "\n　",
        "&amp;",
        "&lt;td&gt;",
        "&#x31;",
        "&nbsp;",
        "&amp ",
        "&am ",
        "1 < 2 > 0",
    ),
]
TAG_SOUP = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join)


def parse_bodies(*bodies: str, markup: Markup = Markup()) -> list[dict]:
    return read_pages([body.encode() for body in bodies], markup).to_pylist()


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.tuples(TAG_SOUP, TAG_SOUP), max_size=4))
def test_scanner_matches_tree_parser_on_tag_soup(html_pairs):
    bodies = [
        head + building(unit(floor=tail), name=head) + tail for head, tail in html_pairs
    ]
    trees = [naive_markup.Page(body) for body in bodies]
    assert parse_bodies(*bodies) == [
        {
            "title": tree.title,
            "last_page_item": tree.last_page_item,
            "buildings": tree.buildings,
        }
        for tree in trees
    ]
    titles = read_titles([body.encode() for body in bodies])
    assert titles.to_pylist() == [tree.title for tree in trees]


@pytest.mark.parametrize(
    ("body", "title"),
    [
        ("", None),
        ("<title></title>", ""),
        ("<title>a <b>b</b></title><title>c</title>", "a b"),
        ("<head><title>open</head>later</title>", "open"),
        ("<title>never closed", "never closed"),
        ("<title>&am<!-- -->p;</title>", "&amp;"),
        ("<title>cut<span cla", "cut"),
        ('<title>cut<a href="x>y</title>', "cut"),
        ("<title>a<!-- b</title>", "a"),
        ("<script><title>hidden</title>", None),
        ("<title>&#" + "9" * 5_000 + ";</title>", "�"),
    ],
    ids=range(11),
)
def test_malformed_body_does_not_affect_next_body(body, title):
    batch = [body, "<title>next</title>"]
    assert [page["title"] for page in parse_bodies(*batch)] == [title, "next"]
    assert read_titles([text.encode() for text in batch]).to_pylist() == [title, "next"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("<>/=\"'!-&#; \nadiv家", max_size=40), max_size=3))
def test_batch_parsing_matches_individual_parsing_on_random_input(random_texts):
    bodies = [f"<title>{text}" for text in random_texts]
    assert parse_bodies(*bodies) == [parse_bodies(body)[0] for body in bodies]


@pytest.mark.parametrize(
    "hostile",
    [
        "<b>",
        "<b></i>",
        "<a ",
        "<!--",
        "<script>",
        "<a b='",
        "<a b=c ",
        "<",
        "&",
        "<a>" * 9,
    ],
)
def test_parse_time_stays_linear_on_pathological_markup(hostile):
    start_time = time.monotonic()
    assert (
        parse_bodies("<title>t</title>" + hostile * 100_000 + "</b>" * 50_000)[0][
            "title"
        ]
        == "t"
    )
    assert time.monotonic() - start_time < 20


def test_parses_pagination_with_many_unclosed_items():
    body = '<ol class="pagination-parts">' + "".join(f"<li>{n}" for n in range(100_000))
    assert parse_bodies(body)[0]["last_page_item"] == "99999"


def test_selector_list_matches_any_alternative():
    body = make_page(
        building(
            unit().replace("price--rent", "price--monthly"), unit(monthly_rent="7万円")
        )
    )
    markup = Markup(
        monthly_rent="span.cassetteitem_price--rent, span.cassetteitem_price--monthly"
    )
    units = parse_bodies(body, markup=markup)[0]["buildings"][0]["units"]
    assert [row["monthly_rent"] for row in units] == ["6.5万円", "7万円"]


def test_outline_deduplicates_parent_child_pairs():
    bodies = [b"<ul class='a b'><li>1<br></li><li><b>2</ul><p>", b"", b"<i>x</i>"]
    assert read_outlines(bodies).to_pylist() == [
        [[">ul", ">ul.a", ">ul.b"], ["ul>li"], ["li>br"], ["li>b"], [">p"]],
        [],
        [[">i"]],
    ]
