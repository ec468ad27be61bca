"""Main text of generated pages whose article is known, with more or less text around it."""

from __future__ import annotations

import random

import pytest

from encore.llm.html_text import main_text

LONG = "A sentence of reader text, with a comma. " * 6


@pytest.mark.parametrize("page", [
    "<article><p>One line, the story.</p></article><div class=comments>{}</div>",
    "<div id=story><p>One line, the story.</p></div><article class=comment>{}</article>",
    "<div><p>One line, the story.</p></div><div class=notice>{}</div>",
    "<div class=cookie-consent>{}</div><p>One line, the story.</p><ol id=replies><li>{}</li></ol>",
])
def test_comments_and_notices_are_left_out_however_long(page):
    assert main_text(f"<html><body>{page.replace('{}', f'<p>{LONG}</p>' * 8)}</body></html>") == "One line, the story."


def test_a_name_around_the_titled_article_tells_nothing():
    page = f"<div class='page comments'><h1>Title</h1><p>{LONG}</p></div><div class=comments><p>{LONG}</p></div>"
    assert main_text(page) == f"Title\n\n{LONG.strip()}"


def generated_page(rng: random.Random) -> tuple[str, str]:
    """A page of a made-up site and the text of its article."""
    def sentences(least: int, most: int) -> str:
        return " ".join(f"Word{rng.randint(0, 99)} goes on, as words do{rng.choice('.!?')}"
                        for _ in range(rng.randint(least, most)))

    blocks = [("h1", sentences(1, 1))] + [
        (rng.choice(["p", "p", "p", "h2", "blockquote"]), sentences(2, 12)) for _ in range(rng.randint(2, 9))]
    article = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
    for _ in range(rng.randint(0, 2)):
        article = f"<div class='{rng.choice(['inner', 'content no-sidebar', 'wrap'])}'>{article}</div>"
    article = rng.choice(["<article>{}</article>", "<main>{}</main>", "<div id=story>{}</div>"]).format(article)
    menu = "<ul class=menu>" + "<li><a href=x>Some menu entry</a></li>" * rng.randint(2, 12) + "</ul>"
    comments = "".join(f"<div class=comment><p>{sentences(1, 15)}</p></div>" for _ in range(rng.randint(0, 12)))
    around = [f"<nav>{menu}</nav>", menu, f"<div class=notice><p>{sentences(1, 9)}</p></div>",
              f"<aside><p>{sentences(1, 9)}</p></aside>", f"<div class=sidebar>{menu}<p>{sentences(1, 2)}</p></div>",
              f"<footer><p>{sentences(1, 3)}</p></footer>", "<script>var a = '<p>no text</p>';</script>"]
    before, after = (rng.sample(around, rng.randint(0, 4)) for _ in range(2))
    page = f"{''.join(before)}{article}<section id=comments>{comments}</section>{''.join(after)}"
    if rng.random() < 0.2:
        page = f"<form>{page}</form>"
    return f"<html><head><title>No text</title></head><body>{page}</body></html>", "\n\n".join(
        text for _, text in blocks)


def test_articles_of_generated_pages_are_found_whole():
    rng = random.Random(12)
    for _ in range(400):
        page, article = generated_page(rng)
        assert main_text(page) == article, page
