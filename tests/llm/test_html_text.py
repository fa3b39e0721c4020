"""Tests for extracting the main text from HTML. All pages here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns
from tests.support import read_rows
from wakeline.llm.html_text import PUNCTUATION, STOP_WORDS, extract_main_text, main_text
from wakeline.llm.queries import page_texts
from wakeline.llm.tables import PAGES

FIRST, SECOND, OTHER = (
    f"The {ship} left the port at dawn, and it was not until the evening that the crew saw the coast. "
    * 3
    + "So."
    for ship in ("ferry", "tanker", "tug")
)
KEYWORDS = "cheap ships, used boats, best yachts, marine engines, anchors, ropes, sails, charts, harbour fees"
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'


def test_extracts_articles_from_dataset_pages(spark, medium_dir):
    def extract_article(page: str) -> str:
        paragraphs = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split(
            "<p>"
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", p)).split())
                    for p in paragraphs
                ),
            )
        )

    pages = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_rows(medium_dir, PAGES)
    ]
    assert collect_sorted_by_id(page_texts(spark, medium_dir)) == sorted(
        (*page, len(page[2])) for page in pages
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"{LINKS}<p>{FIRST}<p>Short.<p>{SECOND}</p>{LINKS}",
            [FIRST, "Short.", SECOND],
        ),
        (
            f"{LINKS}<div>Log in</div>{LINKS}<div><p>{FIRST}</div><div>{KEYWORDS}</div><div>Top</div>",
            [FIRST],
        ),
        (
            f"<div>Hi</div><div><h2>Title</h2></div><div><p>{FIRST}<p>End.</div><div>Top</div>",
            ["Title", FIRST, "End."],
        ),
        (
            f"<div><p>{FIRST}</div><div>{OTHER[:90]}</div>{LINKS}<div>{SECOND[:90]}</div>",
            [FIRST, OTHER[:90].strip()],
        ),
        (f"<p>{FIRST}<p>© 2024 Nobody", [FIRST]),
        (f"{LINKS}<p>Just a note.</p>", ["Just a note."]),
        (LINKS, []),
    ],
    ids=[
        "between good",
        "between bad",
        "heading and container",
        "nearly good",
        "copyright",
        "brief",
        "only links",
    ],
)
def test_classifies_blocks_by_density_and_context_without_semantic_markup(page, blocks):
    assert main_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "article",
    ["<article>{}</article>", "<main>{}</main>", '<div id="postBody">{}</div>'],
)
def test_removes_marked_boilerplate_and_keeps_full_article(article):
    body = f"""<header><h1><a href="/">A  title</a></h1><p>By nobody</header><p>Hi.<div class="ad-slot">{OTHER}</div>
        <p>{KEYWORDS}<p>{FIRST} <a href="/">More</a> follows.<aside>{OTHER}</aside><p>{SECOND}</p>{LINKS}<p>Bye."""
    page = f"""<head><title>Tab</title><style>p {{}}</style><script>a = "<p>x</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie notice">{OTHER}</div>
        {article.format(body)}<div><p>{OTHER}</div><form><p>{OTHER}<button>Go</button></form>
        <section id="comments"><article><p>{OTHER * 5}</article></section><footer>{OTHER}</footer>"""
    assert main_text(page).split("\n") == [
        "A title",
        "Hi.",
        KEYWORDS,
        f"{FIRST} More follows.",
        SECOND,
        "Bye.",
    ]


def test_headline_marks_its_container_as_content_without_excluding_others():
    extracted_text = main_text(
        f"<div><h1>Title</h1><p>{KEYWORDS * 3}</div><div><p>{OTHER}</div><div>{KEYWORDS}</div>"
    )
    assert extracted_text == f"Title\n{KEYWORDS * 3}\n{OTHER}"
    assert (
        main_text(f"<div><h1>Title</h1></div><div><p>{FIRST}</div>")
        == f"Title\n{FIRST}"
    )


@pytest.mark.parametrize(
    "page",
    [
        "<main><section><h1>Title</h1><p>{}</section><section><p>{}</section><section><p>{}</section></main>",
        '<article class="post tag-social"><h2>Title</h2><p>{}<p>{}<p>{}</article>',
        '<article class="comments-open"><h2>Title</h2><p>{}<p>{}<p>{}</article>',
        '<h1>Title</h1><div class="has-sidebar"><p>{}<p>{}<p>{}<div class="sidebar">Top ten</div></div>',
        '<article><h1>Title</h1><p>{}<p>{}<section id="related-work"><p>{}</section></article>',
        "<article><header><h1>Title</h1><p>{}</header><p>{}<p>{}</article>",
        "<div><h1>Title</h1><p>{0}<p>{1}<p>{2}</div><div><h3>3 comments</h3><p>{0}<div><p>{1}</div></div>",
        "<main><h1>Title</h1><p>{0}<p>{1}<div><h3>Comments (1)</h3><h4>Al</h4><p>{0}</div><p>{2}</main>",
    ],
)
def test_keeps_article_text_regardless_of_class_or_id_and_drops_comments(page):
    assert main_text(LINKS + page.format(FIRST, SECOND, OTHER) + LINKS).split("\n") == [
        "Title",
        FIRST,
        SECOND,
        OTHER,
    ]


def reference_extract_blocks(sections: list[list[str]]) -> list[str]:
    """Apply only the block classification rules to sections of blocks that still contain inline markup."""
    blocks = []
    for section_idx, markup in (
        (i, block) for i, section in enumerate(sections) for block in section
    ):
        if words := html.unescape(re.sub("<[^>]*>", "", markup)).split():
            text = " ".join(words)
            num_stop_words = sum(
                word.lower().strip(PUNCTUATION) in STOP_WORDS for word in words
            )
            label = (
                "good"
                if num_stop_words >= 0.2 * len(words) - 1e-9 and len(text) >= 200
                else "nearly good"
            )
            label = (
                "short"
                if len(text) < 70
                else "bad" if num_stop_words < 0.1 * len(words) - 1e-9 else label
            )
            label = "bad" if "<a " in markup or "©" in text else label
            blocks.append(
                {
                    "text": text,
                    "label": label,
                    "section": section_idx,
                    "heading": "</h2>" in markup,
                }
            )
    ambiguous = [block for block in blocks if block["label"] not in ("good", "bad")]
    if ambiguous and all(block["label"] != "good" for block in blocks):
        max(ambiguous, key=lambda block: len(block["text"]))["label"] = "good"

    def is_content(index: int) -> bool:
        block, sentinel = blocks[index], {"label": "bad"}
        sides = (blocks[index::-1], blocks[index:])
        above, below = (
            next(
                (other for other in side if other["label"] in ("good", "bad")), sentinel
            )
            for side in sides
        )
        good_neighbours = [
            other for other in (above, below) if other["label"] == "good"
        ]
        if len(good_neighbours) != 1:
            return bool(good_neighbours)
        is_heading_above = block["heading"] and good_neighbours[0] is below
        return (
            block["label"] == "nearly good"
            or good_neighbours[0]["section"] == block["section"]
            or is_heading_above
        )

    return [block["text"] for index, block in enumerate(blocks) if is_content(index)]


def test_two_pass_classification_recovers_most_article_text_without_semantic_markup(
    medium_dir,
):
    actual, expected = set(), set()
    for page in (row["html"] for row in read_rows(medium_dir, PAGES)):
        body = re.sub(
            r"<(/?)(nav|div|article|footer)\b[^>]*>",
            r"<\1div>",
            page.partition("<body>")[2],
        )
        body = re.sub("<(/?)h1>", r"<\1h2>", body)
        sections = [re.split("<p>|<li>", section) for section in body.split("<div>")]
        assert main_text(body) == "\n".join(reference_extract_blocks(sections))
        actual.update(main_text(body).split("\n"))
        expected.update(main_text(page).split("\n"))
    assert len(actual & expected) > max(0.9 * len(expected), 0.99 * len(actual))


def test_form_wrapping_whole_page_is_not_boilerplate():
    assert (
        main_text(f"<form>{LINKS}<h1>Title</h1><p>{FIRST}</form>") == f"Title\n{FIRST}"
    )


def test_decodes_entities_normalizes_whitespace_and_drops_hidden_text():
    page = """<article><p> a&amp;b &lt;i&gt;&nbsp;&#233;&#x1F600;\n<b>bo</b>ld<br>line<!-- <p>no -->
        <span hidden>no</span><br> <br>next<p class=ad>no<p style="display: none">no<p>last<![bad[ x ]]></article>"""
    assert main_text(page) == "a&b <i> é😀 bold line\nnext\nlast"


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <p <a <li <br <nav <article <h1 p x & &#9999999; = ' --".split()
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    assert all(
        block == block.strip()
        for block in main_text(" ".join(parts) + "".join(parts)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_page = "<div><b>" * 20_000 + f"<p>{FIRST}</p>" * 3000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_page),
        *[(4, "u", "<p>😀")] * 2,
        (None, "u", "text"),
    ]
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGES.schema))
    texts = ["", "", "\n".join([FIRST] * 3000), "😀", "😀", "text"]
    assert collect_sorted_by_id(extract_main_text(pages)) == [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts)
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
