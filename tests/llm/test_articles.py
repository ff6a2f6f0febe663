"""Articles that clumsy names, quotes and containers must not cut."""

from __future__ import annotations

import time

from sellerscope.llm.main_text import main_text

STORY = "<p>A sentence, and another one, of the story.</p>" * 6
TOLD = "\n\n".join(["A sentence, and another one, of the story."] * 6)


def test_names_with_words_of_their_own_stay():
    for part in ('<p class="market-share">It grew, they say.</p>', '<div class="social-history"><p>It grew, they say.</p></div>', '<section id="replies"><p>It grew, they say.</p></section>'):
        assert main_text(f"<article>{STORY}{part}{STORY}</article>") == f"{TOLD}\n\nIt grew, they say.\n\n{TOLD}"
    for part in ('<div class="ad">Buy, now</div>', '<div class="ad-slot-2">Buy, now</div>', '<div class="market-share"><a href=x>Share this, now</a></div>'):
        assert main_text(f"<article>{STORY}{part}{STORY}</article>") == f"{TOLD}\n\n{TOLD}"
    assert main_text(f'<article>{STORY}<section id="comments"><p>I, a reader, say so.</p></section></article>') == TOLD


def test_quotes_open_a_value_only_after_an_equals_sign():
    assert main_text(f"<article><p data-x=it's>One, two.</p>{STORY}</article>") == f"One, two.\n\n{TOLD}"
    assert main_text(f'<article><p title="5" tall">One, two.</p>{STORY}</article>') == f"One, two.\n\n{TOLD}"
    assert main_text(f'<article><p title = "a > b">One, two.</p>{STORY}</article>') == f"One, two.\n\n{TOLD}"


def test_parts_beside_the_best_one_stay():
    assert main_text(f"<body><section>{STORY}</section><section><p>Short, too.</p></section></body>") == f"{TOLD}\n\nShort, too."
    for name in ("ul", "blockquote", "pre"):
        inner = "<li>Short, too.</li>" if name == "ul" else "Short, too."
        assert main_text(f"<body><div>{STORY}</div><{name}>{inner}</{name}><div>{STORY}</div></body>") == f"{TOLD}\n\nShort, too.\n\n{TOLD}"


def test_site_header_is_left_out():
    assert main_text(f"<html><body><header>The, daily, news</header>{STORY}</body></html>") == TOLD
    assert main_text(f"<body><article><header><h1>Title</h1></header>{STORY}</article></body>") == f"Title\n\n{TOLD}"


def test_deep_pages_take_linear_time():
    def seconds(page: str) -> float:
        start = time.perf_counter()
        main_text(page)
        return time.perf_counter() - start

    for page in ("<div>" * 20_000 + "</span>" * 20_000 + "x", "<b>" * 20_000 + "<div></div>" * 20_000 + "x", "<p title='" * 20_000):
        assert seconds(page) < 5
