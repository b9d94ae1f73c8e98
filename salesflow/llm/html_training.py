"""Labelled web pages for training: common layouts with invented words.

An element with data-main="1" is main text with all it holds, one with
data-main="0" is not. The pages are made up for the training.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# How sites wrap an article.
WRAPPERS = (
    "<article>{}</article>", "<main><article>{}</article></main>", '<div class="article-body">{}</div>',
    '<div id="content" class="post">{}</div>', '<main id="main">{}</main>', '<div class="entry-content">{}</div>',
    '<div class="story text">{}</div>', '<section class="article">{}</section>', '<div itemprop="articleBody">{}</div>',
)
# What stands around it or between its paragraphs; {t} is a few words, {s} a sentence, {l} links.
BEFORE = (
    "<nav><ul>{l}</ul></nav>", '<div class="menu navigation">{l}</div>', "<header><h1>{t}</h1><p>{s}</p></header>",
    '<div id="header" class="top banner"><a href="/">{t}</a></div>', '<div class="breadcrumb">{l}</div>',
    '<div class="cookie notice consent"><p>{s}</p><button>{t}</button></div>', '<div role="banner">{t}</div>',
)
AFTER = (
    "<footer>&copy; {t}</footer>", "<footer><p>{s}</p><ul>{l}</ul></footer>", '<div id="footer" class="bottom">{s}</div>',
    "<aside><h3>{t}</h3><p>{s}</p></aside>", '<div class="sidebar widget"><h3>{t}</h3><ul>{l}</ul><p>{s}</p></div>',
    '<section id="comments" class="comments"><h2>{t}</h2><div class="comment"><p>{s}</p><p>{s}</p></div>'
    '<div class="comment reply"><p>{s}</p></div></section>',
    '<div class="related recommended"><h3>{t}</h3><ul>{l}</ul></div>',
)
BETWEEN = (
    '<div class="ad">{s}</div>', '<div class="ads advert advertisement sponsored promo">{s}</div>',
    '<form class="search"><label>{t}</label><input><button>{t}</button></form>',
    '<form action="/subscribe" class="newsletter signup subscribe"><p>{s}</p><input></form>',
    '<div class="share social">{l}</div>', '<div class="notice alert popup"><p>{s}</p></div>', "<aside><p>{s}</p></aside>",
    '<nav class="pagination toc">{l}</nav>', '<ol class="comments-list"><li class="comment"><p>{s}</p></li></ol>',
)


def labelled_pages(count: int = 200, seed: int = 7) -> Iterator[str]:
    """Pages of varied layout, the same for the same arguments."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(draw.choices("aeionrst", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high)))

    def other(choices: tuple[str, ...], most: int) -> str:
        parts = draw.sample(choices, draw.randint(0, most))
        return "".join(p.replace(">", ' data-main="0">', 1).format(
            t=words(1, 4), s=f"{words(2, 25)}.",
            l="".join(f'<li><a href="#">{words(1, 2)}</a></li>' for _ in range(draw.randint(2, 7)))) for p in parts)

    def block() -> str:
        kind = draw.choices(("p", "h2", "ul", "blockquote", "table", "pre"), (30, 3, 2, 1, 1, 1))[0]
        if kind == "ul":
            return f"<ul>{''.join(f'<li>{words(1, 15)}</li>' for _ in range(draw.randint(1, 5)))}</ul>"
        if kind == "table":
            return f"<table><tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr></table>"
        end = "" if kind == "h2" else "."
        link = f'<a href="#">{words(1, 3)}</a> ' if draw.random() < 0.2 else ""
        return f"<{kind}>{link}{words(1, draw.choice((3, 20, 90)))}{end}</{kind}>"

    for _ in range(count):
        title = draw.choice(("<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>", "")).format(words(2, 9))
        body = title + "".join(
            block() + (other(BETWEEN, 1) if draw.random() < 0.15 else "") for _ in range(draw.randint(1, 12)))
        main = draw.choice(WRAPPERS).format(body).replace(">", ' data-main="1">', 1)
        yield (f"<html><head><title>{words(2, 6)}</title></head><body>{other(BEFORE, 4)}{other(BETWEEN, 2)}"
               f"{main}{other(BETWEEN, 1)}{other(AFTER, 4)}</body></html>")
