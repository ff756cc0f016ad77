import html
import random
import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreblock.llm import queries
from foreblock.llm.html_extraction import BlockModel, extract_main_text, fit_block_model
from foreblock.llm.kernels.html_blocks import Page
from foreblock.llm.kernels.min_cut import find_min_cut_source_side
from foreblock.llm.kernels.page_labels import main_texts
from tests.llm import made_up
from tests.llm.support import read_rows
from tests.support import get_physical_plan, rows

# All pages in this module, including their ads and reader comments, are synthetic test data.
FIRST_PARAGRAPH = "The harbour was rebuilt over nine years, and the first ships came back to it last spring."
SECOND_PARAGRAPH = "Nobody had expected that the old cranes would still be standing when the work was done."
BODY_HTML = (
    f"<h1>The harbour</h1><p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"The harbour\n{FIRST_PARAGRAPH}\nWhy?\n{SECOND_PARAGRAPH}"
NAV_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
READER_COMMENT = "I have lived near this place for many years, and I think that the article gets it quite wrong."
LAYOUTS = {
    "landmarks": f"""<header><h1>The Paper</h1>{NAV_HTML}</header><main><article>{BODY_HTML}<footer>Filed under ports.</footer>
        </article><section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><form><label>Your address, please.</label><button>Send</button></form>""",
    "names": f"""<body class="no-sidebar"><div class="cookie-banner">We value your privacy, like everybody.</div>
        <div id="topNav">{NAV_HTML}</div><div class="post has-sidebar">{BODY_HTML}</div><div class="sidebar">{READER_COMMENT}</div>
        <div class="comment_list"><p>{READER_COMMENT}</p></div><div id="footer">Written by the staff of the paper.</div>""",
    "roles": f'<div role="banner">{READER_COMMENT}</div><div role="main">{BODY_HTML}</div><div role="contentinfo">{READER_COMMENT}</div>',
    "table": f"<table><tr><td>{NAV_HTML}<td>{BODY_HTML}<tr><td>&copy; 2020 The Paper. All rights reserved.</table>",
    "wrapped in a form": f'<form id="page"><nav>{NAV_HTML}</nav><div>{BODY_HTML}</div><footer>{READER_COMMENT}</footer></form>',
    "interrupted": f"""<article><header><h1>The harbour</h1></header><p>{FIRST_PARAGRAPH}<div class="ad">{READER_COMMENT}</div>
        <p>Why?<script>document.write("<p>Buy</p>")</script><p hidden>{READER_COMMENT}<p>{SECOND_PARAGRAPH}</article>{READER_COMMENT}""",
}


def extract_text(source: str | None, model: BlockModel = BlockModel()) -> str:
    return main_texts(
        model.weights, model.adjacency, model.proximity, pa.array([source], pa.string())
    )[0][0]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_optimal_labels(gains, edges):
    def score_labels(labels) -> tuple[int, int]:
        cut_cost = sum(capacity for u, v, capacity in edges if labels[u] != labels[v])
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_cost, -sum(labels)

    assert tuple(find_min_cut_source_side(gains, edges)) == max(
        product([False, True], repeat=7), key=score_labels
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_short_block_inherits_label_from_neighbors():
    page = f"<div><p>{FIRST_PARAGRAPH}<p>Well<p>{SECOND_PARAGRAPH}</div><div>{NAV_HTML}<p>Well</p></div>"
    assert extract_text(page) == f"{FIRST_PARAGRAPH}\nWell\n{SECOND_PARAGRAPH}"
    assert (
        extract_text(page, BlockModel(adjacency=0, proximity=0))
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P> a &amp;\n\tb&nbsp;&#233;&#x41; &lt;p&gt; &bogus; </P>",
            ["a & b éA <p> &bogus;"],
        ),
        (
            "<p><b>un<i>bro</b>ken<br><p>next</span></p></p>tail",
            ["unbroken", "next", "tail"],
        ),
        (
            "1 < 2 <a title='x > y' href=a>link</a><!-- <p>no</p> --> <!--> yes",
            ["1 < 2 link yes"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</SCRIPT ><svg/>a<select><option>b</select>",
            ["a"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><div style='DISPLAY: none'>d</div><p>cut <a hre",
            ["a", "b", "c", "cut"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(7),
)
def test_parses_malformed_html_like_a_browser(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|[^<]{1,9}", "".join(LAYOUTS.values()))
            + list("<>\"'=&/ ")
        )
    )
)
def test_fuzzed_html_yields_nonempty_trimmed_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_text("".join(fragments)).splitlines()
    )


def test_handles_long_deeply_nested_empty_and_null_pages(spark):
    long_html = "<article>" + f"<p>{FIRST_PARAGRAPH}<p>No" * 10_000
    nested_html = "<div>" * 20_000 + FIRST_PARAGRAPH
    data = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", NAV_HTML),
        (4, "u", long_html),
        (None, "u", nested_html),
    ]
    result_df = extract_main_text(
        spark.createDataFrame(data, "page_id bigint, url string, html string")
    )
    expected = [
        (0, FIRST_PARAGRAPH),
        (1, ""),
        (2, ""),
        (2, ""),
        (3, ""),
        (4, "\n".join([FIRST_PARAGRAPH, "No"] * 10_000)),
    ]
    assert rows(result_df.select("page_id", "text").fillna(0)) == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_fitted_model_learns_layout_misclassified_by_default_model(spark):
    rng, pages = random.Random(0), []
    for page_id in range(60):
        lines = [made_up.generate_text(rng, "en", rng.randint(5, 40)) for _ in range(5)]
        paragraphs = "".join(f"<p>{line}" for line in lines[1:])
        pages.append(
            (
                page_id,
                f"{NAV_HTML}<article>{lines[0]}</article><aside>{paragraphs}</aside>",
                "\n".join(lines[1:]),
            )
        )
    examples_df = spark.createDataFrame(
        [*pages, (60, None, None)], "page_id int, html string, text string"
    )
    held_out_df = examples_df.filter("page_id < 20")
    model = fit_block_model(examples_df.filter("page_id >= 20"), max_pages=30)
    result_df = extract_main_text(held_out_df, model, keep=["page_id"])
    assert rows(result_df.select("page_id", "text")) == rows(held_out_df.drop("html"))
    assert extract_text(pages[0][1]) != pages[0][2]
    assert fit_block_model(examples_df.limit(0)) == BlockModel()


def test_report_extracts_article_from_every_generated_page(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        parts = re.split(
            r"<[^>]*>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(queries.page_main_text(spark, data_dir)) == sorted(expected)
