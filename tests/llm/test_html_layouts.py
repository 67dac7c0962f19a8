"""Text extraction tests on synthetic pages randomly assembled from common site components."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import generate_text, table
from tests.support.rows import collect_tuples
from wardhouse.llm.html_text import extract_text, fit_block_tree, load_labelled_pages

ARTICLE_TEMPLATES = (
    "<article>{}</article>",
    "<main>{}</main>",
    '<div role="main">{}</div>',
    '<div id="content"><div class="entry-content">{}</div></div>',
    '<div class="storyBody">{}</div>',
    '<div id="maincontent">{}</div>',
    '<div itemprop="articleBody">{}</div>',
    '<table><tr><td class="main">{}</td></tr></table>',
)
PARAGRAPH_TEMPLATES = (
    "<p>{} {}</p>",
    "<p>{}<br>{}",
    "<div>{} <em>{}</em></div>",
    '<p>{} <a href="/x">{}</a></p>',
    "<blockquote><p>{}\n{}</p></blockquote>",
    "<ul><li>{} {}</ul>",
    '<section id="discussion"><h2>{} {}</h2></section>',
    '<h2 id="related-work">{} {}</h2>',
    '<p>{} <a id="share-prices" href="/x">{}</a></p>',
)
FURNITURE = (
    "<aside><p>{}</p></aside>",
    "<footer>{}</footer>",
    "<form><p>{}</p><input></form>",
    '<div role="complementary">{}</div>',
    '<div role="alertdialog">{}</div>',
    '<div role="search">{}</div>',
    '<div aria-modal="true">{}</div>',
    '<div itemprop="comment"><p>{}</p></div>',
    '<div class="cookie-banner">{}</div>',
    '<div id="cookiebar">{}</div>',
    '<div class="adbox">{}</div>',
    '<div id="sitefooter">{}</div>',
    '<div class="leftnav">{}</div>',
    '<div class="usercomments"><p>{}</p></div>',
    '<div class="recommended">{}</div>',
    '<p class="copyright">{}</p>',
    '<p><a href="/elsewhere">{}</a></p>',
)


def generate_page(seed: int) -> tuple[str, list[str], dict[str, str]]:
    """Return a random page's HTML, its article lines, and a mapping from every line of the page to its template."""
    rng, template_by_line = Random(seed), {}

    def render_template(template: str, *word_counts: int) -> tuple[str, str]:
        texts = [generate_text(rng.random(), num_words) for num_words in word_counts]
        template_by_line[" ".join(texts)] = template
        return template.format(*texts), " ".join(texts)

    def generate_boilerplate() -> str:
        return "".join(
            render_template(template, rng.randint(3, 90))[0]
            for template in rng.sample(FURNITURE, rng.randrange(3))
        )

    body = [render_template("<h1>{}</h1>", rng.randint(2, 12))]
    body += [
        render_template(template, rng.randint(5, 90), 2)
        for template in rng.choices(PARAGRAPH_TEMPLATES, k=rng.randint(1, 6))
    ]
    article = rng.choice(ARTICLE_TEMPLATES).format(
        "".join(html + generate_boilerplate() for html, _ in body)
    )
    header, _ = render_template("<header><p>{}</p></header>", rng.randint(3, 90))
    return (
        f"<html><body>{header}{generate_boilerplate()}{article}{generate_boilerplate()}</body></html>",
        [line for _, line in body],
        template_by_line,
    )


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(load_labelled_pages(spark))


def test_extracts_full_articles_without_boilerplate(spark, tree):
    pages = [generate_page(seed) for seed in range(400)]
    pages_df = table(
        spark, "page_id int, html string", enumerate(html for html, _, _ in pages)
    )
    texts = [
        text
        for _, text in sorted(
            collect_tuples(extract_text(pages_df, tree), "page_id", "text")
        )
    ]
    errors_by_template = Counter(
        template_by_line.get(line)
        for (_, lines, template_by_line), text in zip(pages, texts)
        for line in set(text.splitlines()) ^ set(lines)
    )
    assert not errors_by_template, errors_by_template.most_common()
    assert texts == ["\n".join(lines) for _, lines, _ in pages]
