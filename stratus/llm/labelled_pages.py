"""Small web pages with known main text, made up to train the extraction model.

Main text and everything around it are put together from lists of typical elements. An element with
``data-main="1"`` starts main text and one with ``data-main="0"`` ends it for what it holds.
"""

from __future__ import annotations

import random

MAIN = ["article", "main", 'article class="post"', 'div class="article-body"', 'div class="entry-content"', 'div id="content"', 'section class="story"',
        'div class="post-text"', 'main id="main-content"', 'div itemprop="articleBody"', 'div class="page-content"', 'div class="text"', "div", "div"]
AROUND = ["nav", "header", "footer", "aside", "form", 'nav class="menu"', 'div id="menu"', 'ul class="navigation"', 'div class="breadcrumbs"', 'div class="header"',
          'div id="site-header"', 'div class="footer"', 'div class="copyright"', 'div class="sidebar"', 'aside class="widget"', 'div class="related"', 'div class="links"',
          'div class="share social"', 'div class="tags"', 'div class="toolbar"', 'form class="search"', 'form class="newsletter subscribe"', 'div class="login"']
ANYWHERE = ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="sponsored promo"', 'aside class="ad banner"', 'div class="cookie-notice"',
            'div class="notice"', 'div role="alert"', 'div class="consent privacy"', 'div class="popup modal"', 'div class="comments"', 'section id="comments"',
            'ol class="comment-list"', 'div class="comment reply"', "aside", "form", 'div class="related"', 'div class="share"', 'div class="newsletter"']
INSIDE = ['span class="ad"', 'a class="share"', 'a class="button"', 'span class="edit"', 'span class="sponsored"', 'a class="advert"']  # not main text, though in a sentence of it
WORDS = "the river town old small market a light morning of people and street under water with paper long road house some wind after day".split()


def labelled_pages(n: int, seed: int = 0) -> list[str]:
    """``n`` pages, the same for the same seed."""
    rng = random.Random(seed)

    def say(least: int, most: int) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(least, most))).capitalize() + "."

    def linked(least: int, most: int) -> str:
        """A sentence in which any words can be links or marked up."""
        words, parts = say(least, most).split(), []
        while words:
            n, mark = rng.randint(1, 6), rng.choice(["", "", "", "a", "a", "b", "em", "span", "code"])
            part, words = " ".join(words[:n]), words[n:]
            parts.append(f"<{mark}>{part}</{mark}>" if mark else part)
        return " ".join(parts)

    def link_list() -> str:
        kind, more = rng.choice(["ul", "ul", "ol"]), rng.choice(["", "", f", {say(1, 12)}"])
        return f"<{kind}>" + "".join(f'<li><a href="/">{say(1, 6)}</a>{more}</li>' for _ in range(rng.randint(1, 15))) + f"</{kind}>"

    def other(element: str) -> str:
        level = rng.randint(1, 6)
        body = rng.choice([link_list(), say(2, 40), f"<p>{say(2, 40)}</p>" * rng.randint(1, 3), f'<a href="/">{say(1, 4)}</a> {say(1, 12)}',
                           f"<p>{linked(2, 40)}</p>", f"<div><h{level}>{say(1, 4)}</h{level}><p>{say(3, 60)}</p></div>", f"<h{level}>{say(1, 4)}</h{level}>{link_list()}",
                           f"<label>{say(1, 3)}</label><input><button>{say(1, 2)}</button>"])
        return f'<{element} data-main="0">{body}</{element.split()[0]}>'

    def block() -> str:
        if rng.random() < 0.12:
            return other(rng.choice(ANYWHERE))
        text, level = rng.choice([say, linked])(*rng.choice([(1, 5), (5, 40), (40, 150)])), rng.randint(2, 6)
        if rng.random() < 0.05:
            inside = rng.choice(INSIDE)
            text += f' <{inside} data-main="0">{say(1, 5)}</{inside.split()[0]}>'
        return rng.choice([f"<p>{text}</p>"] * 8 + [f"<p><b>{text}</b></p>", f"<div>{text}</div>", link_list(),
                                                   *[f"<h{level}>{rng.choice([say, linked])(1, 9)}</h{level}><p>{text}</p>"] * 3,
                                                   f"<ul><li>{text}</li><li>{say(2, 20)}</li></ul>", f"<blockquote><p>{text}</p></blockquote>",
                                                   f"<table><tr><td>{say(1, 4)}</td><td>{text}</td></tr></table>", f"<pre><code>{text}</code></pre>", f"<div><p>{text}</p></div>"])

    pages = []
    for _ in range(n):
        main = rng.choice(MAIN)
        text = f'<{main} data-main="1"><h1>{say(2, 12)}</h1>{"".join(block() for _ in range(rng.randint(1, 12)))}</{main.split()[0]}>'
        around = [other(rng.choice(AROUND + ANYWHERE)) for _ in range(rng.randint(1, 7))]
        middle = rng.randint(0, len(around))
        body = "".join(around[:middle]) + text + "".join(around[middle:])
        if rng.random() < 0.4:
            body = f'<div class="{rng.choice(["wrapper", "container", "page", "row"])}">{body}</div>'
        pages.append(f"<html><head><title>{say(2, 9)}</title></head><body>{body}</body></html>")
    return pages
