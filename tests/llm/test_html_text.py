from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from tests.llm.corpus import (
    collect_checking_passthrough,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support.rows import to_multiset
from wardhouse.llm.html_blocks import Block, Zone, parse_text_blocks
from wardhouse.llm.html_text import (
    SplitNode,
    extract_text,
    fit_block_tree,
    load_labelled_pages,
    page_blocks,
)

FIRST = generate_text("first", 45)
SECOND = generate_text("second", 70)
ASIDE = generate_text("aside", 40)
MENU = '<ul><li><a href="/">Home</a><li><a href="/more">More news</a></ul>'

# Synthetic pages with layouts absent from the training data, mapped to their expected article text.
PAGES = {
    f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><script>x = "</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav>{MENU}</nav><div id="cookieNotice">{ASIDE}</div>
    <main><article><header><h1>A &amp; B</h1></header><p><b>{FIRST}<br><p>Yes.</p><!-- <p>no</p> -->
    <div class="ad-slot">{ASIDE}</div><p>One<br>two  <i>th</i>ree&#33;<span class="ad">Buy</span><script>y</script></p>
    <p hidden>no</p><form><label>Mail</label><button>Send</button></form></article>
    <section class="comments"><article><p>{ASIDE}</p></article></section></main>
    <aside>{ASIDE}</aside><footer>&copy; Site</footer>""": f"A & B\n{FIRST}\nYes.\nOne two three!",
    f"""<div>{MENU}</div><div class="post"><h2>Title</h2><p>{FIRST} <a href="/x">see this</a></p>
    <ul><li>One<li>Two</ul></div><div>{ASIDE}</div>""": f"Title\n{FIRST} see this\nOne\nTwo",
    f"""<table><tr><td>{MENU}<td><h1>A plain old page</h1><p>{FIRST}<p>Just so.<p>{SECOND}</table>
    <p><a href="/a">About us</a> <a href="/b">Terms</a><p>Copyright by nobody""": (
        f"A plain old page\n{FIRST}\nJust so.\n{SECOND}"
    ),
    f"<article>{f'<p>{FIRST}' * 3000}": "\n".join([FIRST] * 3000),
    f"<nav>{MENU}</nav>": "",
    f"<article>1 < 2{'<a ' * 100_000}": "1 < 2",
    FIRST: FIRST,
    "": "",
    None: "",
}

STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
STORY_TEXT = f"Title\n{FIRST}\n{SECOND}"

# Synthetic pages with misleading markup: the article is marked up like boilerplate, or vice versa.
MISLEADING_PAGES = {
    f'<form id="page"><nav>{MENU}</nav><article>{STORY}</article><footer>{ASIDE}</footer></form>': STORY_TEXT,
    f'<div id="main"><div class="content-sidebar-wrap"><article>{STORY}</article><aside>{ASIDE}</aside>': STORY_TEXT,
    f'<div class="sticky-header"><p>{ASIDE}</p><div class="post">{STORY}</div></div><p>By nobody</p>': STORY_TEXT,
    f"<nav>{MENU}<article>{STORY}<form>{ASIDE}</form></article>": STORY_TEXT,
    f'<article class="post tag-social category-ads comments-open">{STORY}</article>': STORY_TEXT,
    f'<div class="post"><header><h1>Title</h1></header><p>{FIRST}</p></div>': f"Title\n{FIRST}",
    f'<article>{STORY}<div id="disqus_thread">{ASIDE}</div><ol class="commentlist"><li>{ASIDE}</ol>': STORY_TEXT,
    '<article><pre><code>x = 1 <span class="token comment"># why</span></code></pre></article>': "x = 1 # why",
    f'{STORY}<div class="sidebar"><article>{ASIDE} {STORY}</article></div>': STORY_TEXT,
    f'<article></article><div class="sidebar"><div class="content">{ASIDE}</div></div>': "",
    f'<section class="comments"><article>{ASIDE}</article></section>': "",
    f"<aside><article>{ASIDE}</article></aside><form><p>{ASIDE}</p></form>": "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(load_labelled_pages(spark))


def create_pages_df(spark, pages):
    return add_conflicting_columns(table(spark, "html string", zip(pages))).withColumn(
        "text", lit("an older one")
    )


def test_extracts_articles_from_held_out_pages(spark, tree):
    pages = [*PAGES, FIRST, None]
    actual = collect_checking_passthrough(
        extract_text(create_pages_df(spark, pages), tree), "html", "text"
    )
    assert len(actual) == len(pages) and dict(actual) == PAGES


def test_separates_articles_from_boilerplate_despite_misleading_markup(spark, tree):
    actual = collect_checking_passthrough(
        extract_text(create_pages_df(spark, MISLEADING_PAGES), tree), "html", "text"
    )
    assert dict(actual) == MISLEADING_PAGES


def test_keeps_unlinked_article_blocks_regardless_of_adjacent_blocks(spark, tree):
    expected = {}
    for word_counts in product((0, 1, 6, 12, 45, 300), repeat=3):
        texts = [
            generate_text(i, num_words)
            for i, num_words in enumerate(word_counts)
            if num_words
        ]
        blocks = "".join(f"<p>{text}</p>" for text in texts)
        for boilerplate in ("", MENU, f"<aside>{blocks}</aside>"):
            expected[f"{boilerplate}<article>{blocks}</article>{boilerplate}"] = (
                "\n".join(texts)
            )
    assert (
        dict(
            collect_checking_passthrough(
                extract_text(create_pages_df(spark, expected), tree), "html", "text"
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark, tree):
    assert (
        collect_checking_passthrough(
            extract_text(create_pages_df(spark, []), tree), "text"
        )
        == []
    )


def test_tree_fits_labels_using_adjacent_block_features(spark):
    html = '<p>a<p><a href="/">b</a><p>after<p>c<p>d<p><a href="/">e</a><p>after'
    labelled_blocks = transform(
        "blocks",
        lambda block: block.withField("main", (block["text"] == "after").cast("int")),
    )
    blocks_df = create_pages_df(spark, [html]).select(
        page_blocks(col("html")).alias("blocks")
    )
    tree = fit_block_tree(blocks_df.withColumn("blocks", labelled_blocks))
    assert tree == SplitNode("previous_link_density", 0.5, False, True)
    assert to_multiset(
        extract_text(create_pages_df(spark, [html]), tree), "text"
    ) == to_multiset([("after\nafter",)])


def test_counts_words_and_linked_words_per_block():
    assert parse_text_blocks(
        '<h2>Top</h2><main>one <a href="/">two three</a> <a name="x">four</a></main>'
    ) == [
        Block("Top", 1, 0, 1, Zone.OUTSIDE),
        Block("one two three four", 4, 2, 0, Zone.CONTENT),
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/="&#; \nx![]-?',
                "<p>",
                "</p>",
                "<a href>",
                "<script>",
                "</div>",
                "9" * 5000,
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    for block in parse_text_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split())
            and 0 <= block.linked_words <= block.words > 0
        )


@pytest.mark.parametrize(
    "broken", ["<![unknown[ x ]]>", f"&#{'9' * 5000};", "<div>" * 50_000]
)
def test_preserves_text_around_malformed_markup(broken):
    assert [
        block.text
        for block in parse_text_blocks(f"<p>before</p>{broken}<p>after</p>")
        if len(block.text) > 1
    ] == [
        "before",
        "after",
    ]
