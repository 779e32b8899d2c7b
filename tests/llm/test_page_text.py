"""Extracted text against the article's own markup, templates, and odd pages."""

from __future__ import annotations

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tidemark.llm.page_text import Page, extract_text, main_texts, match_trees
from tidemark.sources.inputs import read_input


def article(source):
    """Blocks of the <article> element of these pages, whose markup is known."""
    inner = re.search(r"<article>(.*?)</article>", source or "", re.S)
    blocks = re.split(r"</?(?:p|h1)>", inner[1]) if inner else []
    plain = [" ".join(html.unescape(re.sub(r"<[a-z/][^>]*>", " ", b)).split()) for b in blocks]
    return "\n".join(b for b in plain if b)


def test_all_pages(spark):
    for scale in ("sf0.01", "odd", "sf0.1"):
        pages = {r.page_id: r.html for r in read_input(spark, data_dir(scale), "pages").collect()}
        rows = main_texts(spark, data_dir(scale)).collect()
        assert len(rows) == len(pages)
        for r in rows:
            assert r.text == article(pages[r.page_id]) and r.n_chars == len(r.text)


def test_constant_containers_are_template(spark):
    # made-up pages: an unnamed box says the same everywhere, the article varies or repeats
    def page(i, text):
        return (i, f"http://h.example/{i}", f"<body><div>Powered by boxes</div><div><h1>{text}</h1><p>{text} and "
                f"so on for a while</p></div><div class='comments'><p>first {i}!</p></div></body>", i)
    varied = spark.createDataFrame([page(i, f"Story {i}") for i in range(20)],
                                   "page_id long, url string, html string, text int")
    assert {r.text for r in extract_text(varied).collect()} == {
        f"Story {i}\nStory {i} and so on for a while" for i in range(20)}
    copies = spark.createDataFrame([page(i, "Story") for i in range(20)],
                                   "page_id long, url string, html string, text int")
    assert all("Story and so on" in r.text for r in extract_text(copies).collect())


def test_few_pages_are_enough(spark):
    # made-up pages: hosts with three different pages, two, and two copies of one
    def page(i, host, story, inner=""):
        return (i, f"http://{host}.example/{i}", f"<div>Powered by boxes</div><article><p>{story} goes on for a while and then some more</p>"
                f"{inner}</article>")
    box = "<div>Read on</div>"
    rows = [page(i, "three", f"Story {i}", box) for i in range(3)] + [page(i, "two", f"Tale {i}") for i in (3, 4)] + [
        page(i, "copies", "Tale") for i in (5, 6)]
    got = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == ({i: f"Story {i} goes on for a while and then some more\nRead on" for i in range(3)}
                   | {i: f"Tale {i} goes on for a while and then some more" for i in (3, 4)}
                   | {i: "Powered by boxes\nTale goes on for a while and then some more" for i in (5, 6)})


def test_first_page_of_another_layout_does_not_hide_the_template(spark):
    # made-up pages: an empty one and one of another layout come first
    rows = [(0, "http://h.example/0", None), (1, "http://h.example/1", "<table><tr><td>Index</table>")]
    rows += [(i, f"http://h.example/{i}", f"<body><div>Powered by boxes</div><div><p>Story {i} goes on for a while"
              "</p></div></body>") for i in range(2, 22)]
    got = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "", 1: "Index"} | {i: f"Story {i} goes on for a while" for i in range(2, 22)}


def test_odd_pages(spark):
    cases = {None: "", "": "", "plain &amp; simple": "plain & simple", "<p>a<b>b</b>\n c<br>d</p>e": "ab c d\ne",
             "<p>1 < 2 &lt;p&gt;<p>x": "1 < 2 <p>\nx", "<script>var t='</p>'</script>t": "t", "<p>cut off <a hre": "cut off",
             "<article><aside>no</aside>yes</article></div>": "yes", "<!-- <p>no</p> -->yes<!-- no": "yes",
             "<nav>a</nav>" + "<div>" * 3000 + "deep": "deep", "<" * 50_000: "<" * 50_000}
    for source, text in cases.items():
        assert Page(source).text() == text, source
    pages = spark.createDataFrame([(i if i else None, None, s) for i, s in enumerate(cases)],
                                  "page_id long, url string, html string")
    assert sorted(r.text for r in extract_text(pages).collect()) == sorted(cases.values())
    assert extract_text(pages.limit(0)).count() == 0


def largest_matching(one, two, a=0, b=0):
    """Size of the best matching below two nodes, by trying every pair of first children."""
    if one[a][0] != two[b][0]:
        return 0
    ours, theirs = ([i for i, n in enumerate(tree) if n[1] == at] for tree, at in ((one, a), (two, b)))

    def forest(i, j):
        return max((largest_matching(one, two, ours[x], theirs[y]) + forest(x + 1, y + 1)
                    for x in range(i, len(ours)) for y in range(j, len(theirs))), default=0)
    return 1 + forest(0, 0)


@settings(max_examples=150, deadline=None)
@given(*[st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 5)), max_size=6)] * 2)
def test_tree_matching_is_the_largest(first, second):
    one, two = ([["", -1]] + [[label, min(parent, i)] for i, (label, parent) in enumerate(shape)]
                for shape in (first, second))
    pairs = match_trees(one, two)
    assert len(pairs) == len(set(pairs)) == largest_matching(one, two)


def test_tree_matching_keeps_order():
    one = [["", -1], ["a", 0], ["b", 0], ["c", 2], ["a", 0]]
    two = [["", -1], ["b", 0], ["c", 1], ["a", 0]]
    assert sorted(match_trees(one, two)) == [(0, 0), (2, 1), (3, 2), (4, 3)]
