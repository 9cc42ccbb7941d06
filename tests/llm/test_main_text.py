"""Main text of pages against a plain reading of their article element, and small odd pages."""

import re
import time
from html import unescape

import pytest

from cardrisk.llm.main_text import extract_main_text, main_text, page_texts


def article_text(html):
    found = re.search(r"<article>(.*)</article>", html or "", re.DOTALL)
    blocks = re.split(r"</?(?:p|h1|ul|li)>", found[1].replace("<br>", " ")) if found else []
    texts = (" ".join(unescape(re.sub(r"<[a-z/][^>]*>", "", block)).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_pages(spark, sf001, odd, table):
    folder = {"sf0.01": sf001, "odd": odd}[table]
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for row in rows:
        assert row.text == article_text(pages[row.page_id]) and row.n_chars == len(row.text)


STORY = "A long first paragraph with quite a few words in it, so that it is dense."


@pytest.mark.parametrize(
    "html, expected",
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        ("just text &amp; more", "just text & more"),
        (f"<div id=menu><a href=/>Home</a> <a href=/b>B</a></div><div><p>{STORY}</p><p>{STORY}</p></div>", f"{STORY}\n\n{STORY}"),
        (f"<article><p>{STORY}<div class='comments'><p>{STORY * 9}</p></div></article>", STORY),
        (f"<p>{STORY}<script>if (a < b) '</p>'</script>", STORY),
        (f"<article><p title='a > b'>{STORY}<br>two\n\tthree<p>x&nbsp;&lt;b&gt;</article>", f"{STORY} two three\n\nx <b>"),
        (f"<body><form><p>{STORY}</p></form><aside>{STORY}</aside><article><p>short</p></article>", "short"),
        ("<p>" * 3000 + "deep" + "<div>" * 3000, "deep"),
        ("< not a tag <3 a<b", "< not a tag <3 a<b"),
    ],
)
def test_small_pages(html, expected):
    assert main_text(html) == expected


HEAD, LEAD, BODY = "A heading of an article", "A lead paragraph. " * 8 + "End.", "A paragraph of the body. " * 10 + "End."
PARAGRAPHS = f"<p>{BODY}</p>" * 10


@pytest.mark.parametrize(
    "html, expected",
    [
        (f"<article><h1>{HEAD}</h1><p>{LEAD}</p><div>{PARAGRAPHS}</div></article>", [HEAD, LEAD] + [BODY] * 10),
        (f"<main><header><h1>{HEAD}</h1></header><article>{PARAGRAPHS}</article></main>", [HEAD] + [BODY] * 10),
        (f"<article><section>{PARAGRAPHS}</section><section><h2>{HEAD}</h2><p>{LEAD}</p></section></article>", [BODY] * 10 + [HEAD, LEAD]),
        (f"<article>bare text<div>{PARAGRAPHS}</div>and <b>more</b><aside>{LEAD}</aside></article>", ["bare text"] + [BODY] * 10 + ["and more"]),
        (f"<div><h1><a href=/>{HEAD}</a></h1>bare text<div>{PARAGRAPHS}</div></div>", [HEAD, "bare text"] + [BODY] * 10),
        (f"<ul><li><a href=/>Home</a><li><a href=/b>News</a></ul><p>{LEAD}</p><div>{PARAGRAPHS}</div>", [LEAD] + [BODY] * 10),
        (f"<p>Elsewhere</p><article><h1>{HEAD}</h1><div>{PARAGRAPHS}</div></article>", [HEAD] + [BODY] * 10),
    ],
)
def test_text_beside_the_densest_part_is_kept(html, expected):
    assert main_text(f"<html><body>{html}</body></html>") == "\n\n".join(expected)


KEPT = f"<p>{BODY}</p>"


@pytest.mark.parametrize(
    "odd_part, expected",
    [
        ("<svg/>", []),
        ("<svg viewBox='0 0 1 1' />", []),
        ("<svg><text>icon</text></svg>", []),
        ("<button>Share", []),
        ("<p title=\"x\"\">quoted</p>", ["quoted"]),
        ("<h2 id=related-work>Related work</h2>", ["Related work"]),
        ("<p id='search'>On search</p>", ["On search"]),
        ("<p class=share-price>12.50</p>", ["12.50"]),
        ("<div class='share-buttons x'>Post this</div>", []),
        ("<div id='comments'><p>First!</p></div>", []),
    ],
)
def test_odd_parts_take_nothing_else_with_them(odd_part, expected):
    assert main_text(f"<article>{KEPT}{odd_part}{KEPT}</article>") == "\n\n".join([BODY, *expected, BODY])


def test_footer_without_mark():
    assert main_text(f"<div>{KEPT}{KEPT}</div><div>&copy; 2024 Example Ltd</div>") == f"{BODY}\n\n{BODY}"
    assert main_text(f"<div>{KEPT}<p>© is a sign.</p>{KEPT}</div>") == f"{BODY}\n\n© is a sign.\n\n{BODY}"


@pytest.mark.parametrize("part", ["<a ", "<a =\"", "<!", "<script ", "<b><p></p>", "<b>", "</i>", "<p><b>", "<li><a>", "&", "<div>"])
def test_long_odd_pages_take_linear_time(part):
    start = time.process_time()
    main_text(part * (300_000 // len(part)))
    assert time.process_time() - start < 4


def test_clashing_columns_and_empty_table(spark):
    rows = spark.createDataFrame([("<p>a</p>", 1)], "html string, text int")
    assert [(r.row.text, r.text) for r in extract_main_text(rows).collect()] == [(1, "a")]
    assert extract_main_text(rows.limit(0)).count() == 0
