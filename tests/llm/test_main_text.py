"""Main text of made-up pages."""

from __future__ import annotations

import time

from tillroll.llm.main_text import extract_pages, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>One,  two
three.<br><p>Of <a href=x>a link</a>.<div class=comments><p>First!</p></div></article><footer>End</footer>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE) == "Title & more\nOne, two three.\nOf a link."


def test_plain_containers_win_by_their_paragraphs():
    story = "<p>Some words, and more of them, in a row.</p>" * 3
    page = f"<div><a>x</a> <a>y</a> <a>z</a></div><div>{story}</div><div id=sidebar>{story}</div>"
    assert main_text(page) == "\n".join(["Some words, and more of them, in a row."] * 3)


def test_wrappers_with_unwanted_words_stay():
    story = "<p>Some words, and more of them, in a row.</p>" * 3
    text = "\n".join(["Some words, and more of them, in a row."] * 3)
    assert main_text(f'<div class="content-with-sidebar"><article>{story}</article><div class=sidebar><p>Side</div></div>') == text
    assert main_text(f'<div id="page" class="no-comments">{story}</div><div class=sidebar><p>Side</div>') == text
    assert main_text(f'<article><div class="no-comments">{story}</div></article>') == text
    assert main_text(f'<div><div class="post-header"><h1>Title</h1></div>{story}</div>') == "Title\n" + text


def test_comments_longer_than_the_article_go():
    story = "<p>" + "Some words, and more of them, in a row. " * 4 + "</p>"
    comments = "<article><p>I think, as ever, that this is wrong.</article>" * 50
    for page in (f"<article>{story}</article><div id=comments>{comments}</div>", f"<div>{story}</div><div id=comments>{comments}</div>"):
        assert main_text(page) == " ".join(["Some words, and more of them, in a row."] * 4)


STORY = "<p>Some words, and more of them, in a row.</p>" * 3
TEXT = "\n".join(["Some words, and more of them, in a row."] * 3)


def test_a_form_around_the_page_stays_and_other_forms_go():
    login = "<form class=login><p>Your name, please<input name=n><button>Go</button></form>"
    for body in (f"<article>{STORY}</article>", f"<div>{STORY}</div>"):
        assert main_text(f"<body><form action=/page><nav><a>Home</a></nav>{body}<select><option>One</select></form>") == TEXT
        assert main_text(f"<body>{login}{body}{login}") == TEXT
    assert main_text(f"<article>{STORY}{login}</article>") == TEXT


def test_headers_and_paragraphs_of_the_article_stay():
    assert main_text(f"<header><p>Site</p></header><main><header><h1>Title</h1></header>{STORY}</main>") == "Title\n" + TEXT
    page = f'<article>{STORY}<p class="share-price">Shares rose.</p><p class="ad banner">Buy!</p>{STORY}</article>'
    assert main_text(page) == f"{TEXT}\nShares rose.\n{TEXT}"


def test_lists_of_sources_stay_and_menus_go():
    sources = "<ul>" + "".join(f"<li><a href=/{i}>Report {i} of the committee on trade and fisheries</a></li>" for i in range(4)) + "</ul>"
    listed = "\n".join(f"Report {i} of the committee on trade and fisheries" for i in range(4))
    menu = "<ul><li><a>Home</a><li><a>News</a><li><a>Sport</a></ul>"
    assert main_text(f"<article>{STORY}{sources}</article>") == f"{TEXT}\n{listed}"
    assert main_text(f"<div>{menu}{STORY}{sources}</div>") == f"{TEXT}\n{listed}"


def test_broken_markup_takes_linear_time():
    page = "<article><p>" + "<b>x</i></p>" * 100_000
    start = time.process_time()
    assert len(main_text(page)) >= 100_000
    assert time.process_time() - start < 20


def test_short_sections_stay_beside_long_ones():
    words = "Some words, and more of them, in a row, " * 8
    sections = [f"<section>{f'<p>{words}{i}</p>' * n}</section>" for i, n in enumerate((60, 5, 1))]
    text = "\n".join(f"{words}{i}" for i, n in enumerate((60, 5, 1)) for _ in range(n))
    for page in ("<article>{}</article>", "<main><div>{}</div></main>", "<div>{}</div>"):
        assert main_text(page.format("".join(sections))) == text


def test_odd_pages_keep_their_row(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<div>" * 5000 + "deep")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.n_chars) for r in found) == [(1, 39), (1, 39), (2, 0), (3, 0), (4, 4)]
