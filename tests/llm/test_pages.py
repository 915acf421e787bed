"""URL filter and main text of pages."""
from difflib import SequenceMatcher

from hypothesis import given
from hypothesis import strategies as st

from orderlens.llm import page_text, url_filter

RULES = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow")]


def test_rules_cover_subdomains_and_the_longest_wins(spark):
    # Invented addresses; those with "bad" in the host are labelled unwanted.
    urls = ["http://A.Example.NET/en/1?x", "https://example.net/fr/", "http://myexample.net/en/", "x", None, "http://net", "http://h.org?a=/b"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    labelled = spark.createDataFrame([(f"http://{'bad-99-xx' if i % 2 else 'good'}{i}.org/{i}", i % 2 == 1) for i in range(60)] + [(None, True)],
                                     "url string, unwanted boolean")
    got = {r.page_id: r for r in url_filter.judge(pages, RULES, labelled).collect()}
    assert {k: (r.host, r.path, r.rule) for k, r in got.items()} == {
        0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("example.net", "/fr/", "net/"), 2: ("myexample.net", "/en/", "net/"),
        3: ("", "", None), 4: ("", "", None), 5: ("net", "", None), 6: ("h.org", "", None)}
    assert [got[i].verdict for i in range(3)] == ["allow", "block", "block"] and len(got) == 7
    unseen = spark.createDataFrame([(1, "http://bad-77-xx5.org/3"), (2, "http://good8.org/4")], "page_id int, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge(unseen, RULES, labelled).collect()} == {1: "block", 2: "allow"}
    assert {r.verdict for r in url_filter.judge(pages, [], labelled.where("unwanted")).collect()} == {"allow"}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Menu</a></ul></nav><div class="top ad">Buy <p>now</div><form>Name <input></form>{body}
<section id="comments"><p>First!</p></section><footer>&copy; me</footer>"""


def test_examples_are_the_addresses_with_the_lowest_hashes(spark):
    known = spark.range(20_000).selectExpr("concat('https://a.example/', id) AS url", "id % 100 = 0 AS unwanted")
    hashed = [(r.h, r.url, r.unwanted) for r in known.selectExpr("xxhash64(url) AS h", "*").collect()]
    for rows in (1, 50, 1000):
        lowest = {url for label in (True, False) for _, url, _ in sorted(x for x in hashed if x[2] == label)[:rows]}
        assert {r.url for r in url_filter.examples(known, rows).collect()} == lowest
    assert url_filter.examples(known.limit(0), 5).count() == 0


def test_article_text():
    inside, around = page_text.page_lines(PAGE.format(body="<article><h1>A &amp; B</h1><p><b>bold\n  text</b> &lt;i&gt;<p>x<br>y &#233;<!-- no --></article>Else"))
    assert (inside, around) == (["A & B", "bold text <i>", "x", "y é"], ["Else"])
    assert page_text.page_lines("1 < 2 <b>ok") == ([], ["1 < 2 ok"]) and page_text.page_lines("<p " + "a='" * 5000) is not None


@given(st.lists(st.sampled_from("abcdef"), max_size=12, unique=True), st.lists(st.sampled_from("abcdef"), max_size=12, unique=True))
def test_shared_lines_are_a_longest_common_subsequence(lines, other):
    def longest(a, b):
        return 0 if not a or not b else max(longest(a[1:], b), 1 + longest(a[1:], b[b.index(a[0]) + 1:]) if a[0] in b else 0)
    left = page_text.without_shared(lines, other)
    assert len(left) == len(lines) - (longest(lines, other) if lines != other else 0)
    assert SequenceMatcher(None, left, lines, autojunk=False).find_longest_match().size <= len(lines)


def test_frames_shared_with_the_nearest_page_go(spark):
    # Invented pages without an article element.
    frame = "<div>Our site</div><p>{}</p><p>{}</p><div>Write to us</div>"
    rows = [(i, f"http://h.org/a/{i}", frame.format(f"Story {i}", "it ends"[: 7 - i])) for i in range(4)]
    rows += [(9, "http://lone.org/", frame.format("Only", "one")), (10, None, "<p>x"), (11, "http://e.org/", None), (12, "http://c.org/1", "<p>copy"),
             (13, "http://c.org/2", "<p>copy")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").selectExpr("*", "1 AS text", "'h' AS host")
    for per_group in (5000, 2):
        got = {r.page_id: r.text for r in page_text.main_text(pages, per_group).collect()}
        assert len(got) == 9 and got[9] == "Our site Only one Write to us" and (got[10], got[11], got[12], got[13]) == ("x", "", "copy", "copy")
    got = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert [got[i] for i in range(4)] == ["Story 0 it ends", "Story 1 it end", "Story 2 it en", "Story 3 it e"]
    assert page_text.main_text(pages.where("false")).count() == 0


def test_words_in_ids_and_missing_end_tags_hide_no_article_text():
    page = """<article><section id="related-work"><h2 id="search-algorithms">Search</h2><p>one</section><div class="social-studies">two</div>
        <p class="ad">Buy<p>three<ul><li class="share">Send<ul><li>it</ul><li>four</ul><div><p class="promo">Now</div>five<div class="post related">No</div></article>"""
    assert page_text.page_lines(page) == (["Search", "one", "two", "three", "four", "five"], [])


def test_neighbours_are_the_same_in_ranges_of_any_size(spark):
    # Invented pages: each section of the host has its own menu.
    rows = [(s * 100 + i, f"http://h.org/{s}/{i:02}", f"<div>Menu of {s}</div><p>Story {s} {i}</p>") for s in range(6) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(5)
    for size in (None, 7, 50):
        got = {r.page_id: r.text for r in page_text.main_text(pages, size).collect()}
        # The first page of a section lies next to the last of the section before; the very first has its menu from the page after.
        assert got == {s * 100 + i: f"Menu of {s} " * (i == 0 and s > 0) + f"Story {s} {i}" for s in range(6) for i in range(20)}


def test_comments_sidebars_and_notices_inside_an_article_go():
    # An invented page: marks as blogs use them, and sections that are named after their headings.
    page = """<article><h2 id="comments">On comments</h2><section id="search-results">one</section><div id="cookie-recipes">two</div>
        <div class="post-content">three</div><section id="comments"><p>First!</p></section><div id="comments" class="comments-area">Me too</div>
        <div class="sidebar-widget">Links</div><div id="cookie-banner">We use cookies</div><ol class="comment-list"><li>Hi</ol></article>"""
    assert page_text.page_lines(page) == (["On comments", "one", "two", "three"], [])


def test_boxes_inside_articles_go_if_the_nearest_page_has_them(spark):
    # Invented pages; no mark tells which box belongs to the site.
    page = """<article><h1>Story {0}</h1><div class="c1"><p>It is told on day {0} by {0}.<p>As we say here.<div><p>Write to us<ul><li>by post</ul></div></div>
        <p>The end.</p><ul><li>Part {0}<li>More</ul><div>Site of H</div></article>"""
    rows = [(i, f"http://h.org/a/{i}", page.format("one two three four".split()[i] * 5)) for i in range(4)]
    # Copies under another title, and the only page of a host.
    copy = "<article><h1>{}</h1><div><p>The same long text on both pages.</div></article>"
    rows += [(10, "http://c.org/1", copy.format("A")), (11, "http://c.org/2", copy.format("B")), (12, "http://lone.org/", page.format("x"))]
    pages = spark.createDataFrame(rows + rows[:1], "page_id int, url string, html string")
    for size in (None, 2):
        got = sorted((r.page_id, r.text) for r in page_text.main_text(pages, size).collect())
        texts = [(i, f"Story {w} It is told on day {w} by {w}. As we say here. The end. Part {w} More")
                 for i, w in enumerate(w * 5 for w in "one two three four".split())]
        assert got == [texts[0], *texts, (10, "A The same long text on both pages."), (11, "B The same long text on both pages."),
                       (12, "Story x It is told on day x by x. As we say here. Write to us by post The end. Part x More Site of H")]
