"""Jobs over web pages, on small made-up pages."""

from __future__ import annotations

from issueflow.llm import main_text, url_filter

PAGES = "page_id long, url string, html string, text string"


def _page(body: str) -> str:
    return f"<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body>{body}</body></html>"


def test_articles_without_their_surroundings(spark):
    plain = "<nav><ul><li>Home</ul></nav><article><h1>One &amp; two</h1><p>First\n  <b>text</b>.<p>Second<br>line.</article><footer>Foot</footer>"
    divs = "<div class='menu'>Menu</div><div id=site>Our site</div><div class=body><p>Long story number {0} about things {0}.</p><p>More {0}.</p></div><div class='comments'><p>Nice {0}!</p></div>"
    rows = [(1, "http://a.example/1", _page(plain), "clash"), (2, "http://a.example/2", None, None), (3, None, "", None),
            *[(10 + i, f"http://b.example/{i}", _page(divs.format(i)), None) for i in range(4)]]
    found = {r.page_id: r for r in main_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[1].text == "One & two\n\nFirst text.\n\nSecond line."
    assert (found[2].text, found[3].text, found[3].n_chars) == ("", "", 0)
    assert [found[10 + i].text for i in range(4)] == [f"Long story number {i} about things {i}.\n\nMore {i}." for i in range(4)]
    assert main_text.main_texts(spark.createDataFrame([], PAGES)).isEmpty()


def _articles(spark, pages: list[tuple[str | None, str]]) -> list[str]:
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    found = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_names_around_an_article_do_not_empty_it(spark):
    story = "<article><p>Story.</p></article>"
    bodies = [f'<body class="no-sidebar has-banner">{story}</body>', f'<div class="sidebar">{story}</div>',
              '<div class="content with-sidebar"><p>Story.</p></div><div class="sidebar"><p>Aside.</p></div>',
              f'{story}<div id="comments"><article><p>Nice!</p></article></div>', '<body class="banner"><div><p>Story.</p></div></body>']
    assert _articles(spark, [(f"http://{i}.example/", body) for i, body in enumerate(bodies)]) == ["Story."] * 5


def test_pages_of_several_templates_keep_their_texts(spark):
    new, old = "<article><p>New {0}.</p></article><div><p>Teaser {0}, longer than any of the old posts.</p></div>", "<div class=content><p>Old {0}.</p></div>"
    other = "<section><p>Other {0}.</p></section>"
    pages = [("http://a.example/", t.format(i)) for i, t in enumerate([new, new, new, old, old])]
    pages += [(None, t.format(i)) for i, t in enumerate([new, old, other])]
    assert _articles(spark, pages) == ["New 0.", "New 1.", "New 2.", "Old 3.", "Old 4.", "New 0.", "Old 1.", "Other 2."]


def test_only_texts_of_most_pages_are_fixed(spark):
    bodies = ["<h1>One</h1><p>A.</p><p>B.</p><h2>Part</h2><p>C.</p>", "<h1>Two</h1><p>D.</p>"]
    assert _articles(spark, [("http://a.example/", f"<div>{b}</div>") for b in bodies]) == ["One\n\nA.\n\nB.\n\nPart\n\nC.", "Two\n\nD."]
    pages = [("http://b.example/", f"<div><h1>Our site</h1><p>Story {i}.</p></div>") for i in range(3)]
    assert _articles(spark, pages) == ["Story 0.", "Story 1.", "Story 2."]
    pages = [("http://c.example/", body) for body in ("<div><p>Old 0.</p></div>", "<div><p>Old 1.</p></div>", "<section><p>Other.</p></section>")]
    assert _articles(spark, pages) == ["Old 0.", "Old 1.", "Other."]


def test_wrappers_fold_repeats_and_mark_what_is_optional():
    one = main_text.wrapper_of([("h", "A"), ("q", "x"), ("p", "1"), ("q", "x"), ("p", "2")])
    assert [(p["labels"], p["repeated"]) for p in one] == [(["h"], False), (["q"], True), (["p"], True)]
    both = main_text.aligned(one, main_text.wrapper_of([("h", "A"), ("p", "3")]))
    assert [(p["labels"], p["optional"], p["texts"]) for p in both] == [
        (["h"], False, {"h": "A"}), (["q"], True, {"q": "x"}), (["p"], False, {"p": None})]


def test_longest_rule_wins_and_links_judge_the_rest(spark):
    link = '<a href="https://{}/x">more</a>'
    rules = {("com", "/"): "allow", ("shop.com", "/en/"): "block", ("www.shop.com", "/en/"): "allow", ("bad.org", "/"): "block"}
    rows = [(1, "http://WWW.shop.com/en/a?q", ""), (2, "http://m.shop.com/en/a#x", ""), (3, "http://shop.com", None), (4, "no url", ""), (5, None, ""),
            (6, "http://bad.org/", ""), (7, "http://fan.org/a", link.format("bad.org")), (8, "http://fine.org/a", ""),
            (9, "http://good.com/a", link.format("fine.org"))]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert found == {
        1: ("www.shop.com", "/en/a", "www.shop.com/en/", "allow"), 2: ("m.shop.com", "/en/a", "shop.com/en/", "block"),
        3: ("shop.com", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("bad.org", "/", "bad.org/", "block"),
        7: ("fan.org", "/a", None, "block"), 8: ("fine.org", "/a", None, "allow"), 9: ("good.com", "/a", "com/", "allow")}


def test_stories_beside_articles_that_are_comments(spark):
    story = "<main><h1>Story</h1><p>Long enough to be one.</p></main><div><article><p>Nice!</p></article></div>"
    within = "<main><p>Long enough to be one.</p><section><article><p>Nice!</p></article></section></main>"
    clutter = ('<article class="no-sidebar"><p>Story.</p><div class="newsletter-box"><p>Join us</p></div><ul class="share-buttons"><li>Share</ul>'
               '<div class="advert-wide">Buy</div><div class="with-banner"><p>End.</p></div></article>')
    assert _articles(spark, [(f"http://{i}.example/", body) for i, body in enumerate([story, within, clutter])]) == [
        "Story\n\nLong enough to be one.", "Long enough to be one.", "Story.\n\nEnd."]


def test_long_groups_fold():
    group = [(f"l{i}", "x") for i in range(9)]
    assert [(p["labels"], p["repeated"]) for p in main_text.wrapper_of(group * 4)] == [([label], True) for label, _ in group]


def test_many_good_links_outweigh_a_bad_one(spark):
    link = '<a href="https://{}/x">more</a>'
    rows = [(i, f"http://good{i}.com/", link.format("hub.org")) for i in range(40)]
    rows += [(100, "http://hub.org/", link.format("bad.org")), (101, "http://bad.org/\n?a", ""), (102, "\nhttp://bad.org/a", "")]
    found = url_filter.judged_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {("com", "/"): "allow", ("bad.org", "/"): "block"})
    assert {row.page_id: row.verdict for row in found.where("page_id >= 100").collect()} == {100: "allow", 101: "block", 102: "block"}


def test_wrappers_tell_site_texts_inside_articles(spark):
    post = '<article><h1>{0}</h1><p>Story {0}.</p><div class="end">Read on in our app</div></article>'
    pages = [("http://a.example/", post.format(i)) for i in range(4)] + [("http://b.example/", post.format(9))]
    pages += [("http://c.example/", "<main><p>Closed today.</p></main>")] * 3
    assert _articles(spark, pages) == [*(f"{i}\n\nStory {i}." for i in range(4)), "9\n\nStory 9.\n\nRead on in our app", *["Closed today."] * 3]
