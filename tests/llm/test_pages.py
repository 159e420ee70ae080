"""Page text on small made-up pages."""

import random
import time

import pytest

from linkrank.llm.pages import Line, extract_main_text, main_text, page_lines, shared_lines


def _lcs(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rnd = random.Random(1)
    for _ in range(300):
        a, b = (rnd.choices("abcd", k=rnd.randrange(12)) for _ in range(2))
        found = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == _lcs(a, b) and all(x in rest for x in found)


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain &amp;amp; text", "plain &amp; text"),
        ("<head><title>no</title></head><nav><a>no</a></nav><article><h1>A</h1><p><b>one\n two<br>three<p>x<i>y</i></article><footer>no", "A one two three xy"),
        ('<div class="ad">no</div><main>yes <script>var t="</p>";</script>too<!-- no --></main> outside', "yes too"),
        ('<article>a<div id="comments"><div>no</div></div>b<form>no</form></article>', "a b"),
        ("<article><header>kept</header>1 < 2 and 3 > 2</article>", "kept 1 < 2 and 3 > 2"),
        ('<article title="a > b">c<a href="unclosed>d</a></article>', "cd"),
        ('<div class="shadow address">kept</div>', "kept"),
        ("<head><meta charset=utf-8><title>no</title><style>no</style><body><article>kept</article>", "kept"),
        ('<head class="nav"><title>no</title><link href=x><p>kept', "kept"),
        ("<article>a<svg>b<p>c</article>", "ab c"),
        ("<p>a<script>no<p>no", "a"),
    ],
)
def test_markup(html, text):
    assert main_text(page_lines(html), []) == text


def test_copy_is_no_partner():
    page, other = [Line("frame", False), Line("own", False)], [Line("frame", False), Line("else", False)]
    assert main_text(page, [page, other]) == "own"
    assert main_text(page, [page]) == "frame own"


@pytest.mark.parametrize("parts", [1, 8])
def test_frame_lines_go_by_the_nearest_page(spark, parts):
    rows = []
    for i in range(60):
        section = i // 20
        html = f"<div>Site</div><div>Section {section}</div><p>Text {i}<p>Tail &copy; {section}"
        rows.append((i, f"http://Host.example/s{section}/{i:02}.html?x=1", html, "x"))
    rows += [(100, "http://alone.example/", "<p>all <p>kept", "x"), (101, None, None, "x"), (None, "http://alone.example/a", "", "x")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, range string")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = extract_main_text(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = {i: f"Text {i}" for i in range(60)} | {100: "all kept", 101: "", None: ""}
    assert {r.page_id: r.text for r in got} == want and len(got) == len(rows)
    assert all(r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize("parts", [1, 8])
def test_copies_in_a_row_meet_the_nearest_page_that_differs(spark, parts):
    rows = [(i, f"http://host.example/{i:03}", f"<div>Site</div><p>{'Copy' if 5 <= i < 75 else f'Text {i}'}") for i in range(80)]
    rows += [(100 + i, f"http://copies.example/{i}", "<div>Site</div><p>Same") for i in range(3)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = {i: "Copy" if 5 <= i < 75 else f"Text {i}" for i in range(80)} | dict.fromkeys(range(100, 103), "Site Same")
    assert {r.page_id: r.text for r in got} == want and len(got) == len(rows)


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


@pytest.mark.parametrize(
    "html",
    [
        '<div class="content has-sidebar"><article>text</article></div>',
        '<html class="js nav-fixed"><body class="menu-open"><article>text</article>',
        '<div id="page-with-banner"><nav>menu</nav><article>text</article></div>',
        '<form id="whole"><header>site</header><article>text<form>search</form></article></form><p>c</p>',
        '<article>text</article><div class="sidebar"><article>a teaser that is longer</article></div>',
        '<div>text</div><aside><article>teaser</article></aside><div class="related-posts"><article>see</article></div>',
        "<p>text</p><script>open('x')",
        "<p>text</p><!-- never closed",
    ],
)
def test_wrappers_do_not_hide_the_text(html):
    assert main_text(page_lines(html), []) == "text"


def test_broken_markup_takes_little_time():
    start = time.process_time()
    for part in ("<a ", "<div>", "<script>", "<!--", "<a '", "</p>"):
        page_lines("<p>x</p>" + part * 20_000)
    assert time.process_time() - start < 5
