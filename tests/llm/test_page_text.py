"""Main text of pages: markup, shared boilerplate and odd pages. All pages are made up for the tests."""

import random

from comeback.llm import page_text
from comeback.llm.page_text import extract_pages, page_blocks, repeated_words

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- note --><div class="ad top">Buy {0}</div>
<article><h1>Title &amp; {0}</h1><p><b>First&nbsp; line<br>goes on.<p>Second<script>x</script> one
</p><div class="comments"><p>Reader says</p></div><ul><li>item<li>other</ul></article>
<aside>More</aside><form><label>Mail</label></form><footer>&copy; Us</footer></body></html>"""


def run(spark, rows):
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    return {r.page_id: r for r in extract_pages(pages).collect()}


def test_article_alone(spark):
    found = run(spark, [(i, "https://h.example/%d" % i, PAGE.format(i)) for i in range(5)])
    for i, row in found.items():
        assert row.text == f"Title & {i}\n\nFirst line goes on.\n\nSecond one\n\nitem\n\nother"
        assert row.n_chars == len(row.text)


def test_shared_runs_go_where_no_article_is_marked(spark, monkeypatch):
    rng = random.Random(1)
    notice = "we store small files on your device to make this site work better for you"
    bodies = [" ".join("w%d" % rng.randrange(9000) for _ in range(60)) for _ in range(40)]
    rows = [(i, f"http://H.example/{i}?q", f"<body><div>{notice}</div><div>{b}</div></body>") for i, b in enumerate(bodies)]
    rows.append((99, "http://other.example/", f"<p>{notice}</p>"))
    for pages in (2048, 8):
        monkeypatch.setattr(page_text, "CHUNK_PAGES", pages)
        found = run(spark, rows)
        assert [found[i].text for i in range(40)] == bodies
        assert found[99].text == notice


def test_runs_of_few_pages_go_on_large_hosts_too(spark, monkeypatch):
    rng = random.Random(2)
    words = lambda count: " ".join("w%d" % rng.randrange(9000) for _ in range(count))
    notices, bodies = [words(12) for _ in range(15)], [words(30) for _ in range(47)]
    rows = [(i, "http://h.example/%d" % i, f"<div>{notices[i // 3]}</div><div>{b}</div>") for i, b in enumerate(bodies[:45])]
    # Two pages are too few to share a run; an article keeps what others repeat.
    rows += [(i, "http://h.example/%d" % i, f"<div>only on two pages of this host and so not taken out</div><div>{bodies[i]}</div>") for i in (45, 46)]
    rows.append((47, "http://h.example/47", f"<article>{notices[0]}</article>"))
    for pages in (2048, 4):
        monkeypatch.setattr(page_text, "CHUNK_PAGES", pages)
        found = run(spark, rows)
        assert len(found) == 48 and [found[i].text for i in range(45)] == bodies[:45]
        assert found[45].text.startswith("only on two pages") and found[47].text == notices[0]


def test_layout_around_the_page_hides_nothing():
    aside = '<div class="sidebar"><p>More</p></div><form><p>Mail us</p></form>'
    text = "<p>The text of this page is longer than all that stands beside it.</p>"
    want = "The text of this page is longer than all that stands beside it."
    for page in (
        f'<div class="layout has-sidebar"><div class="content">{text}</div>{aside}</div>',
        f'<form id="page"><div class="has-sidebar">{text}{aside}</div></form>',
        f"<form><p>Before</p><article>{text}</article>{aside}</form>",
        f"<p>{want}</p>{aside}",
    ):
        assert [block for _, block in page_blocks(page)] == [want]
    assert [block for _, block in page_blocks(f'<article>Short</article><div class="comments">{text}</div>')] == ["Short"]


def test_odd_pages(spark):
    html = [None, "", "plain text", "<p>open", "<<>&bogus; </div></p>", "<article></article><p>after</p>", "<p>a" * 3000]
    found = run(spark, [(i, None if i else "", h) for i, h in enumerate(html)])
    assert [found[i].text for i in (0, 1, 2, 3, 5)] == ["", "", "plain text", "open", "after"]
    assert len(found) == len(html)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_pages(pages).count() == 0


def test_repeated_words_match_a_plain_search():
    rng = random.Random(3)
    for _ in range(40):
        pages = [[rng.choice("ab") for _ in range(rng.randrange(30))] for _ in range(5)]
        covers = repeated_words(pages, least_words=4, least_pages=3)
        runs = {}
        for page, words in enumerate(pages):
            for i in range(len(words) - 3):
                runs.setdefault(tuple(words[i : i + 4]), set()).add(page)
        for words, covered in zip(pages, covers):
            want = [any(0 <= i <= len(words) - 4 and len(runs[tuple(words[i : i + 4])]) >= 3 for i in range(k - 3, k + 1)) for k in range(len(words))]
            assert covered.tolist() == want
