"""Tests for HTML extraction. The pages, user comments and malformed markup are synthetic."""

import numpy as np
import pytest

from shelfwright.llm import lstm
from shelfwright.llm.documents import read_table
from shelfwright.llm.extraction import BlockLabeller
from shelfwright.llm.html_blocks import read_page
from shelfwright.llm.page_labels import infer_labels_from_markup, tokenize_element_names
from tests.llm.corpus import generate_text, table
from tests.support import to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
STORY = [
    "Harbour bridge reopens",
    *(
        generate_text(seed, size).capitalize() + "."
        for seed, size in enumerate([70, 6, 45, 90])
    ),
]
ARTICLE = f"<h1>{STORY[0]}</h1>" + "".join(f"<p>{text}</p>" for text in STORY[1:])
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/w'>World news</a><li><a href='/s'>Sport</a></ul>"
COMMENT_TEXT = generate_text(9, 25).capitalize() + "."

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>
        <section id=comments><h2>Comments</h2><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><form><label>Your address</label><input></form><footer>© The Daily</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice">{COMMENT_TEXT}</div><div id="menu">{LINKS}</div>
        <div class="post-body">{ARTICLE}<div class="ad">{COMMENT_TEXT}</div></div>
        <div class="comments"><div class="comment"><p>{COMMENT_TEXT}</p></div></div><div class="footer">{COMMENT_TEXT}</div>""",
    "cryptic": f"""<div class="x1">{LINKS}</div><div class="q7"><div class="zz">{ARTICLE}</div>
        <div class="k2"><h3>More</h3>{LINKS}</div></div><div class="p0">© 2020 The Daily. {LINKS}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>© 2020 The Daily</table>",
    "framed": f"<form><div class='with-sidebar'><div>{ARTICLE}</div><div id='sidebar'>{COMMENT_TEXT}</div></div></form>",
    "run together": f"""<div id="cookiebar">{COMMENT_TEXT}</div><div id="maincontent">{ARTICLE}</div>
        <div id="commentlist"><p>{COMMENT_TEXT}</p></div><div id="pagefooter">{COMMENT_TEXT}</div>""",
    "tagged": f"<nav>{LINKS}</nav><article class='post tag-social has-comments'>{ARTICLE}</article>"
    + f"<div class='comment'><p>{COMMENT_TEXT}</p></div>" * 20,
    "linked": f"<nav>{LINKS}</nav><article>{ARTICLE.replace(STORY[3], f'<a href=/>{STORY[3]}</a>')}</article>",
    "bare": ARTICLE,
}


@pytest.fixture(scope="module")
def labeller(spark, samples):
    return BlockLabeller.fit(
        read_table(spark, str(samples / "sf0.01"), "pages").where("page_id % 2 = 0")
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a &amp;\n b&#233;<b>c</b>&lt;p&gt; <p>d<br>e", ["a & béc<p>", "d", "e"]),
        (
            "<title>t</title><script>if (a<b) x='</p>'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<div hidden><div>a</div>b</div><p style='display: none'>c<p>d<span hidden>e</span>f",
            ["df"],
        ),
        ("</div><b><p>a</b>b</p>c<![bogus[ x ]]>", ["ab", "c"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=["text", "invisible", "hidden", "broken", "deep"],
)
def test_blocks_contain_only_visible_text(html, blocks):
    assert [block.text for block in read_page(html).blocks] == blocks


def test_name_tokenizer_skips_state_and_topic_classes_and_splits_only_known_compounds():
    page = read_page(
        "<div class='topnav commentary research sidebar has-ads category-legal' id=mainContent>"
    )
    assert tokenize_element_names(page.elements[1]) == [
        "top",
        "nav",
        "commentary",
        "research",
        "sidebar",
        "main",
        "content",
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in lstm.init_weights(4, 5, 3, rng).items()
    }
    inputs = rng.normal(size=(9, 4))
    lengths = np.array([2, 0, 4, 3])
    labels = rng.integers(0, 2, 9)

    def compute_loss(weight_overrides):
        probabilities = lstm.ForwardPass(
            weights | weight_overrides, inputs, lengths
        ).probabilities
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        lstm.ForwardPass(weights, inputs, lengths).gradients(labels).items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_extraction_matches_markup_labels_on_held_out_pages(spark, samples, labeller):
    pages_df = read_table(spark, str(samples / "sf0.01"), "pages").where(
        "page_id % 2 = 1"
    )
    matches = []
    for html, text in to_sorted_tuples(labeller.extract(pages_df), "html", "text"):
        page = read_page(html)
        matches.append(
            text
            == "\n".join(
                block.text
                for block, is_main in zip(page.blocks, infer_labels_from_markup(page))
                if is_main
            )
        )
    assert np.mean(matches) >= 0.99


def test_extracts_article_from_unseen_layouts(spark, labeller):
    pages_df = table(
        spark, [(None, name, html) for name, html in LAYOUTS.items()], PAGE_SCHEMA
    )
    assert dict(
        to_sorted_tuples(labeller.extract(pages_df), "url", "text")
    ) == dict.fromkeys(LAYOUTS, "\n".join(STORY))


def test_boilerplate_only_page_yields_empty_text(spark, labeller):
    html = f"<div id=topnav>{LINKS}</div><div id=cookiebar>{COMMENT_TEXT}</div><div id=pagefooter><p>{COMMENT_TEXT}</p></div>"
    assert to_sorted_tuples(
        labeller.extract(table(spark, [(1, "u", html)], PAGE_SCHEMA)), "text", "n_chars"
    ) == [("", 0)]


def test_handles_edge_cases_and_very_long_pages(spark, labeller):
    paragraphs = [generate_text(seed, 20) + " 😀." for seed in range(3_000)]
    html = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>The Daily</footer>"
    pages_df = table(
        spark,
        [(1, None, None), (2, "u", ""), (2, "u", ""), (3, "u", "<<p"), (4, "u", html)],
        PAGE_SCHEMA,
    )

    actual = to_sorted_tuples(
        labeller.extract(pages_df.withColumn("text", pages_df.url)),
        "page_id",
        "text",
        "n_chars",
    )

    assert actual[:3] == [(1, "", 0), (2, "", 0), (2, "", 0)]
    assert actual[4] == (4, "\n".join(paragraphs), len("\n".join(paragraphs)))


def test_fit_on_empty_table_returns_usable_model(spark):
    model = BlockLabeller.fit(table(spark, [], PAGE_SCHEMA))

    assert model.extract(table(spark, [], PAGE_SCHEMA)).count() == 0
    assert model.extract(
        table(spark, [(1, "u", LAYOUTS["semantic"])], PAGE_SCHEMA)
    ).first().text == "\n".join(STORY)
