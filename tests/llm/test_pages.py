"""URL rules against regular expressions, and article text of made-up pages."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np

from pitchlake.llm.html import extract_text, main_text
from pitchlake.llm.urls import GlobAutomaton, SiteRule, judge_urls

ARTICLE = "A sentence, with a comma and more words than a menu has. " * 3


def test_globs_match_like_regular_expressions():
    rng = random.Random(6)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**", "é"]) for _ in range(rng.randint(0, 40))) for _ in range(60)]
    texts = ["".join(rng.choice("aab/é") for _ in range(rng.randint(0, 12))) for _ in range(400)] + ["a" * 3000]
    as_regex = lambda g: re.compile("".join({"*": "[^/]*", "**": ".*"}.get(p, re.escape(p)) for p in re.split(r"(\*\*?)", g)))
    data = [t.encode() for t in texts]
    got = GlobAutomaton(globs).matches(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    for k, glob in enumerate(globs):
        pattern = as_regex(re.sub(r"\*{3,}", "**", glob))
        for r, text in enumerate(texts[:-1]):
            assert got[r, k] == bool(pattern.fullmatch(text)), (glob, text)


def test_longest_rule_wins_and_odd_urls(spark):
    rules = [SiteRule("allow", "com", "/"), SiteRule("block", "shop.com", "/x/"), SiteRule("allow", "www.shop.com", "/x/")]
    cases = {
        "http://shop.com/x/1?q=com/": ("shop.com", "/x/1", "shop.com/x/", "block"),
        "http://WWW.Shop.com/x/": ("www.shop.com", "/x/", "www.shop.com/x/", "allow"),
        "http://bigshop.com/x/": ("bigshop.com", "/x/", "com/", "allow"),
        "http://casino.com?x": ("casino.com", "", None, "block"),
        "http://a.org/casino.com/": ("a.org", "/casino.com/", None, "allow"),
        "http://a.org/b://c.com/": ("a.org", "/b://c.com/", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://ads-9.net": ("ads-9.net", "", None, "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*cases, None]], "url string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(cases) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar"><header>Site name, here.</header>
    <nav><a>One</a></nav><div class="cookie-notice">We use cookies, and more. {ARTICLE}</div><article><h1>Head &amp; line</h1>
    <p><b>Bold<br><p>{ARTICLE}</p><script>var t = "</p>";</script><p>Short.<!-- <p>no</p> --></p><div class="comments"><p>{ARTICLE}</p></div>
    <form><p>Send, please.</p></form></article><aside>{ARTICLE}</aside><footer>&copy; me</footer>"""
    assert main_text(page) == f"Head & line\nBold\n{ARTICLE.strip()}\nShort."


def test_page_without_an_article_element():
    page = f"<body><div><a>Home</a></div><div><p>{ARTICLE}</p><p>{ARTICLE}</p></div><div><span>x</span></div>"
    assert main_text(page) == f"{ARTICLE.strip()}\n{ARTICLE.strip()}"


def test_story_outside_of_a_teaser_and_sibling_articles():
    story = "".join(f"<p>{ARTICLE * 2}</p>" for _ in range(4))
    text = "\n".join([(ARTICLE * 2).strip()] * 4)
    teaser = "<article><h3>Next</h3><p>Read this too.</p></article>"
    assert main_text(f"<body><div>{story}</div>{teaser}") == text
    assert main_text(f"<body><article>{story}</article><article>{story}</article>{teaser}") == f"{text}\n{text}"


def test_words_about_the_surroundings_on_a_wrapper():
    page = f"""<body><div class="content NAME"><h2>Head</h2><p>{ARTICLE}</p><h3>Part</h3><ul><li>One</li><li>Two</li></ul>
    <p>{ARTICLE}</p><div class="sidebar"><p>{ARTICLE}</p></div></div><div>Home</div>"""
    for name in ("with-sidebar", "menu-open"):
        assert main_text(page.replace("NAME", name)) == "\n".join(["Head", ARTICLE.strip(), "Part", "One", "Two", ARTICLE.strip()])
    comments = f"<div class='comments'>{f'<p>{ARTICLE}</p>' * 9}</div>"
    assert main_text(f"<body><div><h1>Head</h1><p>{ARTICLE}</p></div>{comments}") == f"Head\n{ARTICLE.strip()}"


def test_odd_pages(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "<p>a &lt;b&gt;\n c", "x"), (2, "<p a='" + "<b " * 20000, "x"), (3, "<div>" * 5000 + "deep", "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got][:3] == [(1, "", 0), (1, "", 0), (None, "a <b> c", 7)]
    assert got[4].text == "deep"


def test_memory_of_deeply_nested_pages():
    tracemalloc.start()
    assert main_text("<div>" * 200_000 + "deep") == "deep"
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
