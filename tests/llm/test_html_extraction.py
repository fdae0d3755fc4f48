"""Reading of web pages and extraction of their main text, on made-up pages."""

from __future__ import annotations

from random import Random

import pytest

from tessera.llm import html_extraction, page_layouts
from tessera.llm.page_layouts import read_page

SITE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></li>
<li><a href="/b">News</a></li></ul></nav><div class="ad">Buy now, only today.</div><article>{}</article><footer>&copy; Site</footer>"""


def sentences(seed: int, count: int) -> list[str]:
    random = Random(seed)
    return [" ".join("".join(random.choices("abcdeilnorst", k=random.randint(2, 9))) for _ in range(random.randint(2, 40))) + "." for _ in range(count)]


def site_page(seed: int) -> tuple[str, str]:
    texts = sentences(seed, 2 + seed % 7)
    return SITE.format(f"<h1>{texts[0]}</h1>" + "".join(f"<p>{t}</p>" for t in texts[1:])), "\n".join(texts)


@pytest.mark.parametrize("html, blocks", [
    ("<p>one<p>two <b>bold\n\n text</b><br>end", ["one", "two bold text end"]),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", ["a", "b", "c", "d"]),
    ("<table><tr><td>a<td>b<tr><td>c</table>after", ["a", "b", "c", "after"]),
    ("<div>a &amp; b&nbsp;&#8364; &lt;p&gt; &unknown; 1 < 2</div>", ["a & b € <p> &unknown; 1 < 2"]),
    ("<script>if (a</p>) {}</script><style>x</style>text<!-- <p>no</p> --> more", ["text more"]),
    ("</div></p>stray<div>in</div>", ["stray", "in"]),
    ("<select><option>x<option>y</select><textarea><p>z</textarea>kept", ["kept"]),
    ("<DIV>Upper<P CLASS=x>case</DIV>", ["Upper", "case"]),
    ("", []), ("<", ["<"]), ("   \n ", []),
])
def test_blocks_of_a_page(html, blocks):
    assert [text for _, text in read_page(html).blocks] == blocks


def test_deep_and_long_pages_are_read_whole():
    deep = "<div>" * 20_000 + "inside" + "</div>" * 20_000
    assert read_page(deep).blocks == [(20_000, "inside")]
    assert len(html_extraction.node_features(read_page(deep))) == 20_001
    assert read_page("<p>" + "word " * 1_000_000).blocks[0][1] == ("word " * 1_000_000).strip()


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, site_page(i)[0], "old", "k") for i in range(200)] + [(200, None, "old", "k"), (201, "", "old", "k"), (202, "<nav><a>Home</a></nav>", "old", "k"), (0, site_page(0)[0], "old", "k")]
    return spark.createDataFrame(rows, "page_id long, html string, text string, key string").repartition(3)


def test_articles_are_extracted_whole(pages):
    rows = html_extraction.extract_main_text(pages).collect()
    assert len(rows) == 204
    for row in rows:
        assert row.text == (site_page(row.page_id)[1] if row.page_id < 200 else "")
        assert row.n_chars == len(row.text) and row.key == "k"


def test_unseen_layouts_are_mostly_right(pages):
    trees = html_extraction.fit_pages(pages)
    random, right = Random(7), 0
    for seed in range(1000, 1200):
        texts = sentences(seed, 4 + seed % 7)
        page = read_page(page_layouts.other_layout(texts, random))
        kept = html_extraction.kept_elements(page, trees.log_odds(html_extraction.node_features(page)))
        right += [text for at, text in page.blocks if kept[at]] == texts
    assert right >= 180


def test_kept_elements_lie_inside_kept_ones(pages):
    import numpy as np

    random = Random(3)
    page = read_page(page_layouts.other_layout(sentences(1, 9), random))
    for seed in range(50):
        kept = html_extraction.kept_elements(page, np.random.default_rng(seed).normal(size=len(page.nodes)) * 4)
        assert all(kept[page.nodes[i].parent] or not kept[i] for i in range(1, len(kept)))


def test_tables_without_articles(spark):
    schema = "page_id long, html string"
    assert html_extraction.extract_main_text(spark.createDataFrame([], schema)).collect() == []
    rows = html_extraction.extract_main_text(spark.createDataFrame([(1, "<p>a</p><p>b</p>"), (2, None)], schema)).collect()
    assert {r.page_id: r.text for r in rows} == {1: "a\nb", 2: ""}
