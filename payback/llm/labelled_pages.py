"""Labelled web pages from which the main-text extractor learns.

The pages are made up: each puts an article among the furniture that sites
surround it with. The attribute ``data-main`` labels an element and all within it, 1 for main text and 0 for the rest.
"""

from __future__ import annotations

import random

#: Elements of an article; {s} is a sentence, {t} a title and {w} a word.
ARTICLE = [
    "<p>{s} {s} {s}</p>",
    "<p>{s}</p>",
    "<p>{s} <a href='/x'>{w} {w}</a> {s} {s}",
    "<h2>{t}</h2><p>{s} {s}</p>",
    "<h3 class='title'>{t}</h3><p>{s} {s}</p>",
    "<ul><li>{s}</li><li>{w} {w} {w}</li><li>{s} {s}</li></ul>",
    "<ol><li>{w} {w}</li><li>{s}</li></ol>",
    "<blockquote><p>{s} {s}</p></blockquote>",
    "<div>{s} {s} {s}</div>",
    "<div class='text'><p>{s} {s}</p></div>",
    "<table><tr><th>{w}</th><th>{w}</th></tr><tr><td>{w} {w}</td><td>{w}</td></tr></table>",
    "<pre>{w} {w}\n{w}</pre>",
    "<figure><img src='a.png'><figcaption>{s}</figcaption></figure>",
    "<p>{w}, | {w} | {w} | {w} | {w}</p>",
    "<p>{w}</p>",
    "<h2>{w}</h2><ul><li><a href='/s'>{t}</a></li><li><a href='/u'>{w} {w}</a></li><li><a href='/v'>{t}</a></li></ul>",
    "<p><a href='/g'>{w} {w}.</a></p>",
    "<div class='footnotes'><ol><li>{w} {w}. <a href='#1'>{w}</a></li><li>{s}</li></ol></div>",
    "<p>{w} <a href='/g'>{w}</a>.</p>",
]
FURNITURE = [
    "<nav><ul><li><a href='/a'>{w}</a></li><li><a href='/b'>{w} {w}</a></li><li><a href='/c'>{w}</a></li></ul></nav>",
    "<ul class='menu'><li><a href='/a'>{w}</a></li><li><a href='/b'>{w}</a></li></ul>",
    "<div id='navigation'><a href='/'>{w}</a> | <a href='/b'>{w}</a> | <a href='/c'>{w}</a></div>",
    "<header><a href='/'>{t}</a><p>{w} {w} {w}</p></header>",
    "<div class='site-header'><h2>{t}</h2><p>{s}</p></div>",
    "<footer>&copy; {w} {w}. {s}</footer>",
    "<footer><p>{s}</p><a href='/imprint'>{w}</a></footer>",
    "<div class='footer'><p>&copy; {w} &middot; {s}</p></div>",
    "<aside><h3>{t}</h3><p>{s}</p><ul><li><a href='/r'>{t}</a></li></ul></aside>",
    "<div class='sidebar'><h3>{t}</h3><p>{s} {s}</p></div>",
    "<div class='related'><h3>{w}</h3><ul><li><a href='/r'>{t}</a></li><li><a href='/q'>{t}</a></li></ul></div>",
    "<div class='cookie-notice'><p>{s} {s}</p><button>{w}</button></div>",
    "<div role='alert' class='notice'>{s}</div>",
    "<div id='consent-banner'>{s} <a href='/p'>{w}</a></div>",
    "<div class='ad'>{s} {s}</div>",
    "<div class='ad'>{w} {w}</div>",
    "<div class='advert'><p>{s}</p><a href='/buy'>{w}</a></div>",
    "<div id='sponsor-promo'><p>{s} {s}</p></div>",
    "<form action='/s'><label>{w}</label><input name='q'><button>{w}</button></form>",
    "<form class='newsletter'><p>{s}</p><input><button>{w}</button></form>",
    "<section class='comments'><h3>{w}</h3><div class='comment'><p>{s} {s}</p></div><div class='comment'><p>{s}</p></div></section>",
    "<div id='comments'><ul><li><b>{w}</b> {s} {s}</li><li>{s}</li></ul></div>",
    "<div class='share'><a href='/f'>{w}</a> <a href='/t'>{w}</a></div>",
    "<div class='breadcrumbs'><a href='/'>{w}</a> &gt; <a href='/k'>{w}</a></div>",
]
WRAPPERS = ["<article>{}</article>", "<main>{}</main>", "<div class='content'>{}</div>", "<div id='post' class='entry'>{}</div>", "<main><article>{}</article></main>", "<div>{}</div>"]


def _words(dice: random.Random, low: int, high: int) -> str:
    return " ".join("".join(dice.choice("aeiounrstlkm") for _ in range(dice.randint(1, 9))) for _ in range(dice.randint(low, high)))


def _fill(part: str, dice: random.Random) -> str:
    while "{" in part:
        part = part.replace("{s}", _words(dice, 4, 25).capitalize() + dice.choice(["."] * 8 + ["!", "?"]), 1)
        part = part.replace("{t}", _words(dice, 2, 9).capitalize(), 1).replace("{w}", _words(dice, 1, 1), 1)
    return part


def labelled_pages(count: int = 240, seed: int = 11) -> list[str]:
    """``count`` labelled pages, the same ones for the same seed."""
    dice, pages = random.Random(seed), []
    for _ in range(count):
        title = dice.choices(["<h1>{t}</h1>", "<header><h1>{t}</h1></header>", "<div class='headline'>{t}</div>"], [7, 2, 1])[0]
        body = title + "".join(dice.choices(ARTICLE, [6, 4, 2] + [1] * (len(ARTICLE) - 3), k=dice.randint(1, 8)))
        inner = f"<span data-main='0'>{dice.choice(FURNITURE[9:])}</span>" if dice.random() < 0.4 else ""
        before, after = dice.choices(FURNITURE, k=dice.randint(1, 3)), dice.choices(FURNITURE, k=dice.randint(1, 4))
        rest = [f"<span data-main='0'>{''.join(parts)}</span>" for parts in (before, after)]
        article = dice.choice(WRAPPERS).format(body + inner)
        pages.append(f"<html><head><title>x</title></head><body>{_fill(rest[0] + article + rest[1], dice)}</body></html>")
    return pages
