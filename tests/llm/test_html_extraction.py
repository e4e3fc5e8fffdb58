"""Tests for main-text extraction from HTML. All pages are synthetic."""

import random
import re
from html import unescape
from itertools import count

import pytest

from tests.llm.corpus import collect_by_id, random_words, sample_rows, text
from tillroll.llm.html_extraction import (
    max_sum_slice,
    extract_main_text,
    fit_weights,
    main_text,
)
from tillroll.llm.queries import page_texts

FIRST, SECOND, ASIDE = (text(random_words(seed, 30)) for seed in range(3))
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in random_words("menu", 8))
    + "</ul>"
)
STORY = f"<h1>Head</h1><p>{FIRST}</p><p>{SECOND}</p>"
STORY_TEXT = f"Head\n{FIRST}\n{SECOND}"
COMMENT_THREAD_HTML = (
    f"<div><div><a href=/ann>Ann</a> 3 May</div><p>{ASIDE}</p></div>" * 4
)


@pytest.fixture(scope="module")
def weights(spark, sample):
    return fit_weights(spark.read.parquet(f"{sample.folder}/pages.parquet"))


def test_max_sum_slice_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-4, 3) for _ in range(rng.randrange(12))]
        max_sum = max(
            sum(scores[start:end])
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        )
        assert sum(scores[max_sum_slice(scores)]) == max_sum
    assert max_sum_slice([0, 2, -5, 2, 0]) == slice(1, 2)


@pytest.mark.parametrize(
    "html, expected",
    [
        ("", ""),
        ("only  text", "only text"),
        (f"<nav>{MENU_HTML}</nav><footer>{ASIDE}</footer>", ""),
        ("<article><p>a &amp; b&nbsp;&#233;&#x41;\n &lt;p&gt;", "a & b éA <p>"),
        ("<article><p>un<b>bro</b>ken<br>next", "unbroken\nnext"),
        (
            '<ARTICLE><P title="a > b">1 < 2<!-- <p>no --><script>"</p>no"</SCRIPT> ok<style>p{}</style>',
            "1 < 2 ok",
        ),
        ("<article><p>cut off <!-- never closed <p>gone", "cut off"),
        (f"<article>&#{'9' * 5000}; odd</div></p></article>", "� odd"),
        (
            f"<header><h1>Site</h1></header><div id=cookie-bar>{ASIDE}</div><main><article><header><h1>Head</h1>"
            f'</header><p>{FIRST}<div class="ad">{ASIDE}</div><form><input>Join us</form><p>{SECOND} <a href=x>more</a>'
            f'</p><p>End</article><section class="comments"><article><p>{ASIDE}</article></section></main>'
            f"<aside>{ASIDE}</aside>",
            f"Head\n{FIRST}\n{SECOND} more\nEnd",
        ),
        (
            f"<div>{MENU_HTML}</div><div><h1>A fine head</h1><p>{FIRST}</p><p>{SECOND}</p></div>"
            f"<div>{MENU_HTML}</div><div><div>Small print here</div></div>",
            f"A fine head\n{FIRST}\n{SECOND}",
        ),
        (
            f'<form><div class="layout has-sidebar"><h1>Head</h1><p>{FIRST}</p></div></form>',
            f"Head\n{FIRST}",
        ),
        (
            f"<p><a href=a>See</a> {FIRST} <a href=b>this</a>.</p><article>A teaser</article>",
            f"See {FIRST} this.",
        ),
        (
            f"<main><article><p>{FIRST}</p>{MENU_HTML}<article>{ASIDE}</article></article><p>{SECOND}</main>",
            FIRST,
        ),
        (
            f"<p>{ASIDE}</p><main><h1>Head</h1><p>{FIRST}<ul><li>End</ul></main><p>{ASIDE}",
            f"Head\n{FIRST}\nEnd",
        ),
        (
            f"<div role=main>{FIRST}<p>{SECOND}</p></div><p>{ASIDE}</p>",
            f"{FIRST}\n{SECOND}",
        ),
        (
            f"<article><h1>Head</h1><p>{FIRST}</article><article><h4>Reader</h4><p>{ASIDE}</article>",
            f"Head\n{FIRST}",
        ),
        (
            f"<h1>Live</h1><article><p>{FIRST}</article><article><p>{SECOND}</article>",
            f"Live\n{FIRST}\n{SECOND}",
        ),
        (f"<h1>Site</h1>{MENU_HTML}<article><p>{FIRST}</article>", FIRST),
        (f"<h1>Site</h1><article><h2>Head</h2><p>{FIRST}</article>", f"Head\n{FIRST}"),
        (
            f"<article><p id=3ad5>{FIRST}<p class=css-x1ad2k>{SECOND}<p id=ad12>End",
            f"{FIRST}\n{SECOND}\nEnd",
        ),
        (
            f"<article><p>{FIRST}<div class=adSlot>{ASIDE}</div><div id=Comment12>{ASIDE}</div>",
            FIRST,
        ),
        (
            f"<div class=hasSidebar><p>{FIRST}<div class=sideBar>{ASIDE}</div><div id=readerComments>{ASIDE}",
            FIRST,
        ),
        (
            f"<article><p>{FIRST}<p aria-hidden=true>{ASIDE}<p style='visibility: hidden'>{ASIDE}",
            FIRST,
        ),
        (
            f"<table><tr><td class=menu>{ASIDE}<tr><th class=nav>{ASIDE}<td><p>{FIRST}</table>",
            FIRST,
        ),
        ("<div>" * 20_000 + FIRST + "</span>" * 20_000, FIRST),
        ("<article>" + f"<p>{FIRST}</p>" * 5000, "\n".join([FIRST] * 5000)),
    ],
    ids=lambda value: value[:16],
)
def test_extracts_main_text(weights, html, expected):
    assert main_text(html, weights) == expected


@pytest.mark.parametrize(
    "html, more",
    [
        (f"<div>{STORY}</div><div>{COMMENT_THREAD_HTML}</div>", []),
        (f"<div>{STORY}</div><div><h3>2 Kommentare</h3><p>{ASIDE}<p>{ASIDE}</div>", []),
        (
            f"<main><div>{STORY}</div><section><h3>What you say</h3>{COMMENT_THREAD_HTML}</section></main>",
            [],
        ),
        (
            f"<article>{STORY}<section><h3>Comments <i>(4)</i></h3>{COMMENT_THREAD_HTML}</section></article>",
            [],
        ),
        (
            f"<div><p>{FIRST}</p></div><nav>{MENU_HTML}</nav><div>{STORY}</div><div><p>{ASIDE}</p></div>",
            [],
        ),
        (
            f"<table><tr><td>{MENU_HTML}<td>{STORY}<td><h3>More</h3><p>{ASIDE}</p>{MENU_HTML}</table>",
            [],
        ),
        (
            f"<article><h1>Head</h1><p>{FIRST}</p>{MENU_HTML}<p>{SECOND}</p></article>",
            [],
        ),
        (
            f"{MENU_HTML}<div>{STORY}<ul><li>a</ul><table><tr><td>b<td>c</table></div>{MENU_HTML}",
            ["a", "b", "c"],
        ),
        (
            f"{MENU_HTML}<div><section>{STORY}</section><section><h2>On</h2><p>{ASIDE}</section></div>",
            ["On", ASIDE],
        ),
        (
            f"{MENU_HTML}<div><div><h1>Head</h1><p>{FIRST}</div><div><div><p>{SECOND}<p>{ASIDE}</div></div></div>",
            [ASIDE],
        ),
        (
            f"{MENU_HTML}<div>{STORY}<ol>{f'<li><b>Step</b><p>{ASIDE}</li>' * 2}</ol></div>",
            ["Step", ASIDE] * 2,
        ),
        (
            f"<article>{STORY}<section><h2>Comments in C</h2><p>{ASIDE}</section>",
            ["Comments in C", ASIDE],
        ),
    ],
    ids=count(),
)
def test_separates_article_from_boilerplate_by_dom_structure(weights, html, more):
    assert main_text(html, weights) == "\n".join([STORY_TEXT, *more])


def test_random_html_yields_subsequence_of_input_words(weights):
    tags = "a article div h1 h2 li main nav p section td tr ul".split()
    fragments = [
        *(f"<{tag} href=x>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        " Comments ",
        f" {FIRST} ",
    ]
    for seed in range(3000):
        html = "".join(
            random.Random(seed).choices(
                fragments, [1] * 2 * len(tags) + [3, 6], k=seed % 40
            )
        )
        words = iter(re.sub("<.*?>", "", html).split())
        assert all(word in words for word in main_text(html, weights).split())


def test_fitted_weights_outperform_priors_on_held_out_pages(spark):
    def make_page(seed):
        lines = [text(random_words((seed * 10 + line), 3)) for line in range(6)]
        cells = "".join(f"<tr><td>{line}</td></tr>" for line in lines)
        boilerplate = (
            f"<section><blockquote>{text(random_words(seed, 6))}</blockquote></section>"
        )
        return f"<table>{cells}</table>{boilerplate}", "\n".join(lines)

    train_df = spark.createDataFrame(
        [make_page(seed) for seed in range(40)], "html string, truth string"
    )
    fitted = fit_weights(train_df, "truth")
    priors = fit_weights(train_df, "truth", max_pages=0)
    held_out = [make_page(seed) for seed in range(100, 110)]
    assert [main_text(html, fitted) for html, _ in held_out] == [
        truth for _, truth in held_out
    ]
    assert all(main_text(html, priors) != truth for html, truth in held_out)


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, None, "old", "mine"),
        *[(1, f"<main>{FIRST}</main>", "old", "mine")] * 2,
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, html string, text string, draw string"
    )
    assert [row[2:] for row in extract_main_text(pages).collect()] == [
        ("", "mine"),
        (FIRST, "mine"),
        (FIRST, "mine"),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_sample_texts_match_article_elements(spark, sample):
    def extract_article(html):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = sample_rows(sample, "pages", ["page_id", "url", "html"])
    expected = {
        page_id: (url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    }
    assert (
        collect_by_id(page_texts(spark, sample.folder), "url", "text", "n_chars")
        == expected
    )
