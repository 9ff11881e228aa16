"""Main texts of web pages. All pages are made up for the tests."""

import itertools
import random

from tidepool.llm.dom import parse
from tidepool.llm.wrappers import align, content, shape, with_main_text


def text(html):
    return content(html, None)


def test_blocks_and_markup():
    assert text(None) == text("") == text("<html><body></body></html>") == text("<script>if (a < b) x('</p>')</script>") == ""
    assert text("plain  words") == "plain words"
    assert text("<p>a&amp;b &lt;i&gt; &#233;&nbsp;x<p>second <b>bold</i> it<br>goes</b>on") == "a&b <i> é x\nsecond bold it goeson"
    assert text("<h1>T</h1><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>") == "T\none\ntwo\na\nb\nc"
    assert text("before<div>in<!-- no <p> -->side</div>after<hr>end") == "before\ninside\nafter\nend"
    assert text("<![CDATA[x]]><![odd]><p>ok</p") == "ok"


def test_what_markup_marks_as_no_article_goes():
    page = """<!doctype html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header><nav><a>Menu</a></nav>
    <div id="cookieNotice">We use cookies</div><div class="page with-sidebar"><article class="post"><header><h1>Title</h1></header><p>Text <span class="ad">buy</span>more</p>
    <div class="AD-box">Buy</div><form><label>Mail</label><p>x</form><section class="post-comments"><p>First!</p></section><p hidden>no</p>
    <p style="display: none">no</p><p>End</article><aside>See also</aside></div><div role="contentinfo">Imprint</div><footer>&copy; us"""
    assert text(page) == "Title\nText more\nEnd"


def plain_match(a, b):
    """Size of the best match by trying all choices of children."""
    if a[0] != b[0]:
        return 0
    best, (x, y) = 0, (a[2], b[2])
    for k in range(1, min(len(x), len(y)) + 1):
        for i in itertools.combinations(x, k):
            for j in itertools.combinations(y, k):
                best = max(best, sum(map(plain_match, i, j)))
    return 1 + best


def test_alignment_is_the_best_match():
    rng = random.Random(1)

    def tree(depth):
        return [rng.choice("ab"), 1, [tree(depth - 1) for _ in range(rng.randrange(4))] if depth else []]

    for _ in range(150):
        a, b = ["r", 1, [tree(1) for _ in range(3)]], ["r", 1, [tree(1) for _ in range(4)]]
        size, pairs = align(a, b)
        assert size == plain_match(a, b) == len(pairs) and all(x[0] == y[0] for x, y in pairs)


def test_template_texts_go_and_slots_stay(spark):
    rng, rows, want = random.Random(2), [], {}

    def words():
        return " ".join(rng.choices("abcdefghij", k=12))

    for i in range(60):
        body = [words() for _ in range(rng.choice([1, 3, 8]))]
        if i % 4 == 0:
            body.append("A passage that some articles share")
        notice = "" if i % 10 == 9 else "<div>Please read our terms</div>"
        rows.append((i, "https://a.example/%d" % i, f"<body><div>The Daily Page</div>{notice}<div><h2>{words()}</h2>"
                     + "".join(f"<p>{p}</p>" for p in body) + "<p>Written by our staff</p></div><div>All rights reserved</div>", "x", 1))
        want[i] = "\n".join([rows[-1][2].split("<h2>")[1].split("</h2>")[0], *body])
    copy = "<body><div>Only here</div><p>the same article everywhere</p>"
    rows += [(100 + i, "http://b.example:80/%d?x" % i, copy, "x", 1) for i in range(5)]
    rows += [(200, None, copy, "x", 1), (201, "https://a.example/none", None, "x", 1), (202, "not a url", "", "x", 1), (202, "not a url", "", "x", 1)]
    want |= {i: "Only here\nthe same article everywhere" for i in [*range(100, 105), 200]} | {201: "", 202: ""}
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string, part int").repartition(5)  # clashing names
    got = with_main_text(frame).collect()
    assert len(got) == len(rows) and {r.page_id: r.main_text for r in got} == want and got[0].host == "x"
    assert with_main_text(frame.limit(0)).count() == 0


def test_shape_keeps_the_order_of_texts():
    assert [c[0] for c in shape(parse("<p>a</p>b<div>c<p>d"))[2]][0] == "p"
