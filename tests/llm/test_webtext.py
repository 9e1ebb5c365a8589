import time

from erpstar.llm.webtext import Page, extract_articles

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body class="x1">
<header><p>Site name</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice"><p>We use cookies and a lot of further words about them, more than the article has, in fact</p></div>
<div id="post-{n}" class="content"><h1>Head&amp;line {n}</h1><p>First <b>part
 of</b>&nbsp;it<br>goes on<p>Second &lt;b&gt; &copy part<div class="ad">Buy</div><ul><li>One<li>Two</ul></div>
<div class="comments"><p>A reader says a great many things here that nobody else would ever want to read again</p></div>
<aside>Side</aside><form><p>Name</p><input></form><footer>Foot</footer></body></html>"""
TEXT = "Head&line {n}\nFirst part of it goes on\nSecond <b> © part\nOne\nTwo"


def pages(spark, rows):
    return spark.createDataFrame([(i, *r, "extra") for i, r in enumerate(rows)],
                                 "page_id long, url string, html string, text string").repartition(3)


def test_articles_of_one_template(spark):
    rows = [(f"http://site.example/{n}", PAGE.format(n=n)) for n in range(8)]
    # A page of few words whose own best container is another one.
    rows += [("http://site.example/s", '<html><body class="x2"><div id="post-9" class="content"><p>Tiny</p></div>'
              "<div><p>Something longer that is no part of the article</p></div></body></html>")]
    got = {r.page_id: r for r in extract_articles(pages(spark, rows)).collect()}
    assert [got[n].text for n in range(8)] == [TEXT.format(n=n) for n in range(8)]
    assert got[8].text == "Tiny" and got[8].n_chars == 4


def test_class_words_on_what_wraps_the_page(spark):
    story = "<h1>Head</h1><p>A story with a good many words in it</p>"
    aside = '<div class="sidebar"><p>Other things</p></div>'
    talk = f'<div class="comments">{"<p>A reader says a great many things here</p>" * 9}</div>'
    rows = [f'<body class="no-sidebar"><div>{story}</div>{aside}</body>', f'<body><div class="has-navbar">{story}{aside}</div><p>End</p></body>',
            f'<body><article class="post comments-open">{story}</article>{aside}</body>', f"<body><div>{story}{talk}</div></body>"]
    got = extract_articles(pages(spark, [(f"http://{i}.example/", html) for i, html in enumerate(rows)])).collect()
    assert [r.text for r in sorted(got, key=lambda r: r.page_id)] == ["Head\nA story with a good many words in it"] * 4


def test_forms_that_wrap_the_page(spark):
    story = "<h1>Head</h1><p>A story with a good many words in it</p>"
    search = '<form action="/find"><p>Search for</p><input></form>'
    rows = [f"<body><form>{search}<div>{story}</div></form></body>", f"<body><dialog open><div>{story}</div></dialog><p>x</p></body>",
            f"<body><div>{story}</div>{search}</body>", f"<body><form id='aspnetForm'><nav>Menu</nav><div>{story}<div class='ad'>Buy</div></div></form></body>"]
    got = extract_articles(pages(spark, [(f"http://{i}.example/", html) for i, html in enumerate(rows)])).collect()
    assert [r.text for r in sorted(got, key=lambda r: r.page_id)] == ["Head\nA story with a good many words in it"] * 4


def test_deep_nesting_takes_seconds():
    start = time.monotonic()
    for html in ("<div>" * 100_000, "<b>" * 100_000 + "</i>" * 100_000, "<div>" * 50_000 + "</p>" * 50_000, "<ul><li>" * 50_000):
        assert Page(html + "deep").text_below(Page(html + "deep").best_path()) == "deep"
    assert time.monotonic() - start < 60


def test_long_class_lists(spark):
    utility = " ".join(f"pad{c}-x" for c in "abcdefghijklmnopqrstuvwxyz" * 3) + " " + " ".join(a + b for a in "klmnopqr" for b in "abcdefghijklmnopqrst")
    html = (f'<body><div class="{utility}"><div class="near"><p>Some neighbour</p></div><article class="text"><header><h1>Head</h1></header>'
            "<p>A story with a good many words in it</p><p>And more of them here</p></article></div></body>")
    assert [r.text for r in extract_articles(pages(spark, [("http://a.example/", html)])).collect()] == [
        "Head\nA story with a good many words in it\nAnd more of them here"]


def test_odd_pages(spark):
    rows = [(None, None), ("", ""), ("http://a.example", "plain text"), ("http://a.example", "<p>cut <b"), (None, "<script>x"),
            ("x", "<p>one</div></p>two<a href='>three"), ("http://b.example", "<p>" * 3000 + "deep"), ("http://b.example", "< 3 & &#x41;")]
    got = {r.page_id: r.text for r in extract_articles(pages(spark, rows)).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 4, 6, 7)] == ["", "", "plain text", "cut", "", "deep", "< 3 & A"]
    assert got[5].startswith("one\ntwo")
    assert extract_articles(pages(spark, rows).limit(0)).count() == 0
