"""Made-up web pages with known main text, to train the block labeller on.

Pages vary in layout, in the tags and names of their parts and in the length of
texts; words are random, so that only structure and typical phrases tell the
parts apart. Many parts have no telling name, some pages are laid out as tables
and some leave out end tags.
"""

from __future__ import annotations

import re
from random import Random

SYLLABLES = "an be co de el fi ga ho in ja ko lu me no or pa qu re st ta un ve wi xe yo zu th ion er ing ä é ß ñ".split()
# Where main text stands: tag, class names.
MAIN = [
    ("article", ""), ("main", ""), ("div", "content"), ("div", "post"), ("div", "entry content"), ("section", "article body"),
    ("div", "story"), ("div", "text"), ("article", "post"), ("td", "content"), ("div", "main"), ("div", "body content"),
    ("div", ""), ("div", ""), ("section", ""), ("center", ""), ("", ""), ("", ""),
]
# Parts around it: tag, class names, phrases that are typical of them.
AROUND = {
    "menu": [("nav", ""), ("div", "menu"), ("ul", "nav"), ("div", "navbar"), ("div", "breadcrumb"), ("nav", "menu"), ("div", ""), ("ul", "")],
    "header": [("header", ""), ("div", "header"), ("div", "top"), ("div", "banner"), ("div", "masthead")],
    "footer": [("footer", ""), ("div", "footer"), ("div", "copyright"), ("div", "bottom"), ("div", ""), ("p", "")],
    "sidebar": [("aside", ""), ("div", "sidebar"), ("div", "related"), ("div", "widget"), ("aside", "sidebar"), ("div", "share")],
    "notice": [("div", "cookie"), ("div", "notice"), ("div", "consent"), ("div", "popup"), ("div", "newsletter")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "sponsored"), ("div", "promo"), ("aside", "ad")],
    "form": [("form", ""), ("form", "search"), ("div", "login"), ("form", "subscribe")],
    "comments": [("div", "comments"), ("section", "comments"), ("div", "comment"), ("ol", "commentlist"), ("div", "replies")],
}
PHRASES = {
    "header": ["Welcome", "Home", "Menu"],
    "footer": ["© 2024", "All rights reserved.", "Privacy policy", "Terms of use", "&copy; example.com &middot;"],
    "sidebar": ["Related articles", "Read more", "Most popular", "Share this"],
    "notice": ["We use cookies.", "Accept all", "Subscribe to our newsletter."],
    "advert": ["Advertisement", "Sponsored", "Buy now"],
    "form": ["Search", "Email", "Sign in", "Send"],
    "comments": ["Reply", "says:", "Leave a comment", "Comments"],
}
OPTIONAL_END = re.compile("</(?:li|p|td|tr)>")


def words(random: Random, n: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(n))


def sentences(random: Random, n: int) -> str:
    ends = random.choices("....!?", k=n)
    text = " ".join(words(random, random.randrange(1, 16)).capitalize() + e for e in ends)
    return text.replace(" ", random.choice([" | ", " - ", "*** "])) if random.random() < 0.05 else text


def element(tag: str, names: str, inner: str, random: Random) -> str:
    if not tag:
        return inner
    key = "id" if random.random() < 0.3 else "class"
    if random.random() < 0.3:  # names that tell nothing
        names = f"{names} {words(random, random.randrange(1, 4))}".strip()
    return f"<{tag} {key}=\"{names.replace(' ', '-')}\">{inner}</{tag}>" if names else f"<{tag}>{inner}</{tag}>"


def links(random: Random) -> list[str]:
    return [f'<a href="/x">{words(random, random.randrange(1, 4)).capitalize()}</a>' for _ in range(random.randrange(2, 9))]


def around(random: Random, kind: str) -> str:
    """One part that is not main text."""
    tag, names = random.choice(AROUND[kind])
    if kind == "menu":
        if tag != "ul" and random.random() < 0.3:
            return element(tag, names, random.choice([" | ", " ", " &gt; ", "<br>"]).join(links(random)), random)
        items = "".join(f"<li>{link}</li>" for link in links(random))
        return element(tag, names, items if tag == "ul" else f"<ul>{items}</ul>", random)
    nameless = kind == "footer" and not names and tag != "footer"
    phrase = random.choice(PHRASES[kind][: 1 if nameless else None]) if nameless or random.random() < 0.6 else ""
    if nameless:
        return element(tag, names, f"{random.choice([phrase, '&copy;', 'Copyright ©'])} {words(random, 3)}", random)
    body = sentences(random, random.randrange(1, 5))
    pieces = [f"{phrase} {body}"]
    if random.random() < 0.5:
        pieces = [f"<h3>{phrase or words(random, 2)}</h3>"] * (random.random() < 0.6)
        pieces += [f"<p>{sentences(random, random.randrange(1, 6))}</p>" for _ in range(random.randrange(1, 5))]
    if kind == "sidebar" and random.random() < 0.4:
        pieces.append("<ul>" + "".join(f"<li>{link}</li>" for link in links(random)) + "</ul>")
    if kind == "form":
        pieces.append(f'<label>{words(random, 2)}</label><input name="q"><button>{words(random, 1)}</button>')
    return element(tag, names, "".join(pieces), random)


def article(random: Random) -> tuple[str, list[str]]:
    """Markup of an article and its blocks."""
    title = words(random, random.randrange(1, 16)).capitalize() + random.choice(["", "", "", ".", "?"])
    level = random.randrange(1, 3)
    heading = f"<h{level}>{title}</h{level}>" if random.random() < 0.95 else f"<div><font size=5>{title}</font></div>"
    markup, blocks = [f"<header>{heading}</header>" if random.random() < 0.1 else heading], [title]
    if random.random() < 0.3:  # many pages say the title again
        markup.append(f"<p><b>{title}</b></p>")
    if random.random() < 0.2:
        author = f"{random.choice(['By', '', 'Posted by'])} {words(random, 1).capitalize()}, {random.randrange(1, 29)} {words(random, 1)}"
        markup.append(element(random.choice(["div", "p"]), random.choice(["meta", "byline", "date", ""]), author, random))
        blocks.append(" ".join(author.split()))
    for _ in range(random.randrange(0 if random.random() < 0.2 else 1, 40 if random.random() < 0.1 else 14)):
        draw = random.random()
        if draw < 0.08:
            text = words(random, random.randrange(1, 6)).capitalize()
            level = random.randrange(2, 5)
            markup.append(f"<h{level}>{text}</h{level}>")
        elif draw < 0.16:
            items = [sentences(random, 1) for _ in range(random.randrange(1, 5))]
            markup.append("<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>")
            blocks += items
            continue
        elif draw < 0.2:
            text = sentences(random, 2)
            markup.append(f"<blockquote>{text}</blockquote>")
        elif draw < 0.24:
            cells = [words(random, random.randrange(1, 4)) for _ in range(4)]
            markup.append("<table>" + "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in (cells[:2], cells[2:])) + "</table>")
            blocks += cells
            continue
        else:
            text = sentences(random, random.randrange(1, 12 if random.random() < 0.8 else 2))
            style = random.random()
            inner = f"<b>{text}<br>" if style < 0.1 else f'<a href="/y">{text}</a>' if style < 0.14 else text
            tag = "div" if random.random() < 0.08 else "p"
            again = random.randrange(2, 9) if random.random() < 0.03 else 1
            markup.append(f"<{tag}>{inner}</{tag}>" * again)
        blocks.append(text)
    return "".join(markup), blocks


def sample_page(random: Random) -> tuple[str, set[str]]:
    """A page and the texts of its main blocks."""
    body, blocks = article(random)
    tag, names = random.choice(MAIN)
    names = names if random.random() < 0.7 else ""
    if tag and random.random() < 0.25:  # parts that stand inside the article's element
        body += around(random, random.choice(["comments", "advert", "sidebar", "form"]))
    pick = lambda kinds, chance: "".join(around(random, k) for k in kinds if random.random() < chance)
    before = pick(["notice", "header", "menu", "advert", "sidebar", "form"], 0.45)
    after = pick(["sidebar", "comments", "advert", "form", "menu", "notice", "footer"], 0.45)
    if tag == "td" or random.random() < 0.12:
        cell = element("td", names if tag == "td" else "", body, random)
        beside = "<br>".join(links(random)) if random.random() < 0.5 else around(random, random.choice(["menu", "sidebar"]))
        aside = f"<td>{beside}</td>" * (random.random() < 0.7)
        top = f"<tr><td colspan=2>{random.choice(['', ' ', '<br>', ' | ']).join(links(random))}</td></tr>" * (random.random() < 0.3)
        bottom = f"<tr><td colspan=2>{random.choice(['&copy;', 'Copyright'])} {words(random, 3)}</td></tr>" * (random.random() < 0.4)
        main = f"<table>{top}<tr>{aside}{cell}</tr>{bottom}</table>"
    else:
        main = element(tag, names, body, random)
    if random.random() < 0.3:
        main = f"<div class=\"{random.choice(['wrapper', 'page', 'container', 'row'])}\">{main}</div>"
    kind = random.choice(["home", "page", "single post", words(random, 2)]) if random.random() < 0.3 else ""
    html = "<html><head><title>x</title></head>" + element("body", kind, before + main + after, random) + "</html>"
    return OPTIONAL_END.sub("", html) if random.random() < 0.15 else html, set(blocks)
