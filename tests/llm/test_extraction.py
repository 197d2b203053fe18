"""Test main text extraction and site template detection on synthetic pages."""

import html
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest

from tallyhouse.llm.extraction import extract_main_text, detect_site_templates
from tallyhouse.llm.main_text import get_main_text
from tallyhouse.llm.outline import Outline
from tallyhouse.llm.queries import page_texts
from tests.llm.corpus import prose, read_sample_rows, frame_with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "bare  text\n1 < 2 &amp;&#x1F642;&nbsp;&lt;p&gt;": "bare text 1 < 2 &🙂 <p>",
    '<title>t</title><script>"</p>"</script><STYLE>p{}</Style><!-- <p>x -->a<b>b</b>c': "abc",
    "<p title='a>b'>one<p><b>two<br>three<ul><li>x<li>y</ul>end": "one\ntwo\nthree\nx\ny\nend",
    "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>x": "a",
    '<p>a <span class="ad">buy <span>it</span> now</span>b<div hidden>c</div>d': "a b\nd",
    '<body class="sidebar"><p>teaser<article class="tag-ads"><h1>T</h1>x</article>': "T\nx",
    '<article>post</article><div id="comments"><article>a longer reply</article></div>': "post",
    "<form><nav>n</nav><main><p>wrapped text</main></form>": "wrapped text",
    '<div class="cookie-notice">ok?</div><div class="shadow">read</div><p>cut <a hr': "read\ncut",
    f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
    "kept" + "<div class=ad>x" * 20_000: "kept",
    "<div>" * 20_000 + "deep": "deep",
    "<p>long" * 50_000: "\n".join(["long"] * 50_000),
}

# Markup that resembles boilerplate but holds main content, with a placeholder for page-specific text.
BOILERPLATE_LOOKALIKE_CASES = {
    '<article><p>{0}<section id="related-work"><p>See {0}</section></article>': "{0}\nSee {0}",
    '<article>The <span class="share-price">12.50</span> {0}</article>': "The 12.50 {0}",
    '<article><pre>{0} <span class="hljs-comment"># why</span></pre></article>': "{0} # why",
    '<article><pre>{0} <span class="token comment"># why</span></pre></article>': "{0} # why",
    '<nav>Home</nav><div class="layout sidebar-left"><p>{0}</div>': "{0}",
    "<form><nav>Home</nav><div>{0}</div><button>Send</button></form>": "{0}",
    '<div id="content"><p>{0}</div><article>Teaser of {0}</article>': "{0}",
    "<header>Site</header><article><header><h1>On {0}</h1></header>{0}</article>": "On {0}\n{0}",
    '<div class="title"><h1>On {0}</h1></div><div class="story">{0}</div>': "On {0}\n{0}",
}


def assert_texts(spark, cases):
    rows = [(n or None, url, page) for n, (url, page, _) in enumerate(cases)]
    expected = [(n or None, url, text) for n, (url, _, text) in enumerate(cases)]
    assert_rows_equal(
        extract_main_text(
            frame_with_clashing_columns(spark, rows + rows[:3], PAGE_SCHEMA)
        ),
        expected + expected[:3],
    )


def test_removes_markup_and_boilerplate_from_pages_without_url(spark):
    assert_texts(
        spark, [(None, page, text) for page, text in SINGLE_PAGE_CASES.items()]
    )


def test_removes_unmarked_subtrees_repeated_within_host(spark, at_scale):
    def make_page(n):
        header = (
            f'<div data-page="{n}"><div>Home</div>{" " * n}<div>About us</div></div>'
        )
        return f"{header}<div><p>{prose(n)}</p><p>All rights reserved</p></div>"

    def make_full_text(n):
        return f"Home\nAbout us\n{prose(n)}\nAll rights reserved"

    large_site = [
        (f"https://me@{'Aa'[n % 2]}.example:80/{n}", make_page(n), prose(n))
        for n in range(30)
    ]
    small_site = [
        (f"http://b.example/{n}", make_page(n), make_full_text(n)) for n in range(2)
    ]
    duplicate_pages = [
        (f"http://c.example/{n}", make_page(1), make_full_text(1)) for n in range(9)
    ]
    hostless_pages = [("no url", make_page(n), make_full_text(n)) for n in range(9)]
    assert_texts(spark, large_site + small_site + duplicate_pages + hostless_pages)


def test_removes_site_notice_from_articles_but_preserves_shared_passages(spark):
    def make_case(host, paragraphs, notice=""):
        return (
            f"//{host}/",
            f"<article><p>{'<p>'.join(paragraphs)}<p>{notice}",
            "\n".join(paragraphs),
        )

    quote_cases = [
        make_case("a", [prose(n), "a quote"][: 1 + n % 2], "Support us!")
        for n in range(12)
    ]
    revision_cases = [make_case("b", [prose(0), f"revision {n}"]) for n in range(12)]
    assert_texts(spark, quote_cases + revision_cases)


@pytest.mark.parametrize("pages", [1, 8])
def test_preserves_content_in_markup_resembling_boilerplate(spark, pages):
    cases = [
        (f"//site{site}/{n}", page.format(prose(n, 4)), text.format(prose(n, 4)))
        for site, (page, text) in enumerate(BOILERPLATE_LOOKALIKE_CASES.items())
        for n in range(pages)
    ]
    assert_texts(spark, cases)


def test_removes_site_notice_regardless_of_article_length(spark):
    texts = [
        (f"//site{n_words}/", prose(n, n_words))
        for n_words in (1, 300)
        for n in range(6)
    ]
    assert_texts(
        spark, [(url, f"<article><p>{text}<p>{prose(99)}", text) for url, text in texts]
    )


def test_removes_boilerplate_by_frequency_without_semantic_markup(spark, sample_dir):
    def strip_semantic_markup(page):
        for tag, css_class in {"nav": "x", "article": "y", "footer": "z"}.items():
            page = page.replace(f"<{tag}>", f"<div class={css_class}>").replace(
                f"</{tag}>", "</div>"
            )
        return page.replace('class="ad"', 'class="w"')

    rows = read_sample_rows(sample_dir, "pages", "url", "html")
    cases = [
        (url, strip_semantic_markup(page), get_main_text(Outline(page)))
        for url, page in rows
    ]
    texts_per_host = Counter(
        host for host, _ in {(urlsplit(url).hostname, text) for url, _, text in cases}
    )
    cases = [case for case in cases if texts_per_host[urlsplit(case[0]).hostname] >= 3]
    assert len(cases) > 200 and not any(
        get_main_text(Outline(page)) == text for _, page, text in cases
    )
    assert_texts(spark, cases)


def test_site_templates_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    sites = {}
    for _, url, page in rows:
        outline = Outline(page)
        hashes = sorted(
            {
                digest
                for element in outline.elements
                for digest in (element.signature, element.shape)
            }
        )
        versions_by_text = sites.setdefault(urlsplit(url).hostname, {})
        versions_by_text.setdefault(get_main_text(outline), []).append(hashes)

    def find_frequent_hashes(texts, min_pages, min_fraction):
        counts = Counter(
            digest for versions in texts.values() for digest in min(versions)
        )
        return sorted(
            digest
            for digest, count in counts.items()
            if count >= max(min_pages, min_fraction * len(texts))
        )

    expected = [
        (host, find_frequent_hashes(texts, 3, 0.3), find_frequent_hashes(texts, 5, 0.8))
        for host, texts in sites.items()
    ]
    templates_df = detect_site_templates(
        frame_with_clashing_columns(spark, rows, PAGE_SCHEMA)
    )
    sorted_hashes_df = templates_df.selectExpr(
        "host", "sort_array(unmarked)", "sort_array(in_articles)"
    )
    assert_rows_equal(sorted_hashes_df, [row for row in expected if row[1]])


def test_empty_table_returns_no_rows(spark):
    assert (
        collect_rows(
            extract_main_text(frame_with_clashing_columns(spark, [], PAGE_SCHEMA))
        )
        == []
    )


def test_query_returns_sample_article_texts(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, sample_dir), expected)
