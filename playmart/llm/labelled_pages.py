"""Small labelled web pages to learn page structure from.

Each page is put together from common layouts.  The attribute ``data-main``
marks an element whose content is the article, ``data-skip`` one inside it whose
content is not.  All words are invented filler.
"""

from __future__ import annotations

import random

# Opening tags under which sites keep the article.
ARTICLE_TAGS = ("article", "main", 'div class="content"', 'div class="post-body"', 'div id="article"', 'section class="story"',
                'div class="entry-text"', "div", 'article class="post"', 'div role="main"',
                'div class="content with-sidebar"', 'main class="main has-share"', 'div class="post entry no-comments"')
# Opening tags of what stands beside the article, each with what it holds.
BESIDE = (("nav", "links"), ("header", "links"), ("footer", "short"), ("aside", "links"), ("aside", "text"), ("form", "short"),
          ('div class="ad"', "short"), ('div class="ad"', "text"), ('div class="advert banner"', "text"),
          ('div class="menu"', "links"), ('div id="sidebar"', "links"), ('div class="sidebar"', "text"),
          ('div class="cookie-notice"', "text"), ('div class="header"', "short"), ('div id="footer"', "text"),
          ('div class="comments"', "paragraphs"), ('section id="comments"', "paragraphs"), ('div class="related"', "links"),
          ('div id="disqus_thread"', "paragraphs"), ('div class="post-comments"', "paragraphs"), ('div class="main-menu"', "links"),
          ('div class="newsletter"', "short"), ('div class="share social"', "links"), ("ul", "links"))
# What may stand inside an article without being part of it.
INSIDE = (("aside", "text"), ('div class="ad"', "text"), ('div class="share"', "links"), ('section class="comments"', "paragraphs"),
          ("form", "short"), ("nav", "links"), ('div class="promo"', "short"), ("footer", "short"))


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("lorem" if rng.random() < 0.3 else "ipsum" for _ in range(rng.randint(low, high)))


def _held(kind: str, rng: random.Random) -> str:
    if kind == "links":
        return "<ul>" + "".join(f'<li><a href="#">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"
    if kind == "paragraphs":
        return "".join(f"<div><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 4, 40)}</p></div>" for _ in range(rng.randint(1, 5)))
    return _words(rng, 2, 6) if kind == "short" else f"<p>{_words(rng, 6, 30)}</p>" if rng.random() < 0.5 else _words(rng, 6, 30)


def _article(rng: random.Random) -> str:
    parts = [f"<header><h1>{_words(rng, 2, 9)}</h1></header>" if rng.random() < 0.15 else f"<h1>{_words(rng, 2, 9)}</h1>"]
    for _ in range(rng.randint(1, 9)):
        text = _words(rng, 1, 90)
        parts.append(rng.choice((f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>", f'<p>{text} <a href="#">{_words(rng, 1, 3)}</a></p>',
                                 f"<h2>{_words(rng, 1, 6)}</h2>", f"<ul><li>{text}</li><li>{_words(rng, 2, 9)}</li></ul>",
                                 _held("links", rng), f"<blockquote>{text}</blockquote>", f"<div>{text}</div>",
                                 f"<table><tr><td>{_words(rng, 1, 4)}</td><td>{_words(rng, 1, 4)}</td></tr></table>")))
    if rng.random() < 0.3:
        tag, kind = rng.choice(INSIDE)
        parts.insert(rng.randint(1, len(parts)), f"<{tag} data-skip>{_held(kind, rng)}</{tag.split()[0]}>")
    return "".join(parts)


def labelled_pages(count: int = 400, seed: int = 5) -> list[str]:
    """``count`` different pages; the same ones for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        beside = [f"<{tag}>{_held(kind, rng)}</{tag.split()[0]}>" for tag, kind in rng.sample(BESIDE, rng.randint(2, 6))]
        if rng.random() < 0.15:
            skipped = [part.replace(">", " data-skip>", 1) for part in beside]
            pages.append(f"<html><body data-main>{skipped[0]}{_article(rng)}{''.join(skipped[1:])}</body></html>")
            continue
        tag = rng.choice(ARTICLE_TAGS)
        main = f"<{tag} data-main>{_article(rng)}</{tag.split()[0]}>"
        if rng.random() < 0.3:
            main = f'<div class="wrapper">{main}</div>'
        beside.insert(rng.randint(1, len(beside)), main)
        pages.append(f"<html><head><title>{_words(rng, 1, 5)}</title></head><body>{''.join(beside)}</body></html>")
    return pages
