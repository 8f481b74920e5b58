import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from variantgraph.llm.main_text import extract_main_text, main_text

LONG = "This paragraph is long enough to be told from a menu, since articles have such sentences. "


def test_marked_article():
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav>
    <a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B&nbsp;C</h1></header>
    <p>{LONG}<b>bold</b>er<br>next</p><div class="ad">Buy</div><p>End.<form><p>Mail</p></form>
    <section id="comments"><p>First!</p></section></article><aside>Side</aside><footer>&copy; x</footer>"""
    assert main_text(page.encode()) == f"A & B C\n{LONG}bolder next\nEnd."


def test_dense_stretch_without_marks():
    links = "".join(f"<li><a href='/{i}'>Menu entry number {i} of the site</a></li>" for i in range(9))
    page = f"<div><ul>{links}</ul></div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div><ul>{links}</ul></div>"
    assert main_text(page.encode()) == f"{LONG.strip()}\nShort.\n{LONG.strip()}"


def test_left_out_parts_do_not_cut_the_text():
    links = "".join(f"<li><a href='/{i}'>Entry {i}</a></li>" for i in range(5))
    page = f"""<div class="content has-sidebar"><h1>Title</h1><div class="share">Share</div><p>{LONG}</p><ul>{links}</ul>
    <p>Between.</p><ul>{links}</ul><p>{LONG}</p><div class="ad">Buy</div><p>The end.</p></div>"""
    assert main_text(page.encode()) == f"Title\n{LONG.strip()}\nBetween.\n{LONG.strip()}\nThe end."


def test_unclosed_parts():
    assert main_text(b"<nav><a>x</a><article><p>Text <p>more</article>") == "Text\nmore"
    assert main_text(b"<p>Only this") == "Only this"
    assert main_text(b"<script>never closed") == ""


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é x</p>", 1), (2, None, None, 1), (1, "u", "", 1)], "page_id long, url string, html string, text int")
    found = sorted((r["page_id"], r["url"] or "", r["text"], r["n_chars"]) for r in extract_main_text(pages).collect())
    assert found == [(1, "u", "", 0), (1, "u", "é x", 3), (2, "", "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_page_inside_one_form():
    page = f"<body><form action='/'><div><p>{LONG}</p><p>{LONG}</p></div></form></body>"
    assert main_text(page.encode()) == f"{LONG.strip()}\n{LONG.strip()}"
    search = f"<p>{LONG}</p><p>{LONG}</p><form><p>Search this site</p></form><p>{LONG}</p>"
    assert "Search" not in main_text(search.encode())


def test_navigation_never_closed():
    links = "".join(f"<li><a href='/{i}'>Entry {i}</a></li>" for i in range(5))
    assert main_text(f"<nav><ul>{links}</ul><div><p>{LONG}</p></div>".encode()) == LONG.strip()
    assert main_text(f"<svg><p>{LONG}</p>".encode()) == LONG.strip()
    assert main_text(f"<a name='top'><p>{LONG}</p>".encode()) == LONG.strip()


@pytest.mark.parametrize("piece", ["<a x ", "<a x=\"", "<a x='", "<!", "<svg>", "<nav>", "<script", "<!--", "</", "<p x='\"", "&#", "<form><a>"])
def test_long_broken_pages_take_no_time(piece):
    """A page cut off or broken in the same way over and over, made up for the test."""
    started = time.perf_counter()
    main_text((piece * (1_000_000 // len(piece))).encode())
    assert time.perf_counter() - started < 5


BLOCKS = st.lists(st.sampled_from(["x", "Some words here", LONG]), max_size=12)


@given(BLOCKS)
def test_stretches_equal_a_plain_reading(texts):
    """In an article every block counts, whatever its length."""
    page = "<article>" + "".join(f"<p>{t}</p><div class='ad'>Buy</div>" for t in texts) + "</article>"
    assert main_text(page.encode()) == "\n".join(t.strip() for t in texts)
