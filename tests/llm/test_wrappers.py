"""Wrappers on small pages made up for the test."""

import random
import time

from marquee.llm.wrappers import align, extract_text, fold, infer_wrappers, read_page

PAGE = """<!DOCTYPE html><html><head><title>T</title></head><body><header>Site</header><nav><ul><li>Home</li></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>One
 two<br>three <b>four</b></p>{more}<form>Name</form></article><aside>Also</aside><div id="comments"><p>First!</p></div>
<script>var x = "<p>no</p>";</script><footer>&copy; Site</footer></body></html>"""
ROWS = [
    (1, "http://a.org/1", PAGE.format(more=""), "A & B\nOne two three four"),
    (2, "http://a.org/2", PAGE.format(more="<p>five<!-- x --> six<p>a < b &lt; c"), "A & B\nOne two three four\nfive six\na < b < c"),
    (3, "http://A.org:80/3", PAGE.format(more="<div class=ad>Buy</div><div><p>deep</div>"), "A & B\nOne two three four\ndeep"),
    (4, "http://b.org/", "<body><div><p>plain</p></div><nav>menu</nav></body>", "plain"),
    (5, None, None, ""),
    (6, "", "", ""),
    (7, "http://c.org/", "<article><p>cut off &amp; do", "cut off & do"),
    (8, "http://a.org/1", PAGE.format(more=""), "A & B\nOne two three four"),
]


def test_main_text(spark):
    pages = spark.createDataFrame([(i, u, h, "x") for i, u, h, _ in ROWS], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()}
    assert got == {i: (text, len(text)) for i, _, _, text in ROWS}
    assert extract_text(pages.limit(0)).count() == 0
    wrapper = {r.host: r.wrapper for r in infer_wrappers(pages).collect()}["a.org"]
    assert "body/article#+" in wrapper.split() and "body/article/div#?" in wrapper.split()


def test_repeats_fold_and_mismatches_become_optional():
    assert fold(list("abcbcbcd")) == ["a", "b+", "c+", "d"]
    assert align(["a", "b+", "d"], ["a", "c", "d"]) == ["a", "b+?", "c?", "d"]
    assert align(["a+", "b"], ["a?", "b"]) == ["a+?", "b"]


def test_text_after_an_open_head_or_an_empty_drawing_stays():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style>"
    for start in (head + "<body>", head, head + "</head><body>", "<head><title>T</head><body>", "<head><title>T<body>"):
        assert [x.text for x in read_page(start + "<article><p>one</p></article>")] == ["one"]
    assert [x.text for x in read_page('<p>a <svg class="x>y" /> b <svg><path d="M0"/><text>no</text></svg> c</p>')] == ["a b c"]


def test_pages_without_an_article_keep_what_varies(spark):
    plain = "<body><div><div>Home</div><div>Shop</div></div><div>Sale ends soon</div><div><p>{0} one</p><p>{0} two</p></div></body>"
    rows = [(i, "http://d.org/", plain.format(f"text {i}"), f"text {i} one\ntext {i} two") for i in range(4)]
    rows += [(9, "http://d.org/9", "<body><div>Home</div><article><p>news</p></article></body>", "news")]
    rows += [(i, "http://e.org/", f"<body><form><div>Menu</div><div>long text {i}</div></form></body>", f"long text {i}") for i in (10, 11)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")).collect()}
    assert got == {i: text for i, _, _, text in rows}


def test_layout_names_do_not_hide_the_article(spark):
    bodies = [
        '<div class="site has-sidebar"><article><p>text</p></article><div class="sidebar">Also</div></div>',
        '<div class="no-sidebar"><p>text</p></div>',
        '<article><section id="related-work"><p>text</p></section><div class="wide related-posts">More</div></article>',
        '<div class="sidebar"><article><p>text</p></article></div><div id="comments"><article>Hi</article></div>',
    ]
    rows = [(i, f"http://h{i}.org/", f"<body>{x}</body>") for i, x in enumerate(bodies)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(range(4), "text")


def plain_fold(stream):
    """Folding that compares every run with the one before it."""
    out = []
    for item in stream:
        out.append(item)
        for size in range(1, len(out) // 2 + 1):
            last = [x.rstrip("+") for x in out[-size:]]
            if last == [x.rstrip("+") for x in out[-2 * size : -size]]:
                out[-2 * size :] = [x + "+" for x in last]
                break
    return out


def test_long_irregular_pages_fold_fast():
    random.seed(5)
    for n in range(60):
        stream = random.choices("abc"[: 1 + n % 3], k=n)
        assert fold(stream) == plain_fold(stream)
    stream, start = [f"{random.randrange(40)}" for _ in range(20_000)], time.process_time()
    fold(stream)
    assert time.process_time() - start < 5


def test_the_wrapper_finds_content_on_generated_hosts(spark):
    random.seed(8)

    def words(n):
        return " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(n))

    layouts = {
        "main": '<body><main><div>{menu}</div><div>{sale}</div><div>{text}</div><div>{foot}</div></main></body>',
        "article": '<body><div>{menu}</div><article><div>{sale}</div>{text}</article><div>{foot}</div></body>',
        "plain": '<body><div><div>{menu}</div><div>{sale}</div></div><div>{text}</div><div>{foot}</div></body>',
    }
    rows = []
    for host, layout in layouts.items():
        own = {x: words(3) for x in ("menu", "sale", "foot")}
        shared = words(12)
        for i in range(12):
            texts = [words(random.randrange(4, 12)) for _ in range(random.randrange(1, 5))] + [shared] * (i < 2)
            rows.append((len(rows), f"http://{host}.org/{i}", layout.format(text="".join(f"<p>{x}</p>" for x in texts), **own), "\n".join(texts)))
    two = words(9)
    for i in range(2):  # two pages are too few to call what they share a template
        rows.append((len(rows), f"http://two.org/{i}", f"<body><div><p>{two}</p><p>text {i}</p></div></body>", f"{two}\ntext {i}"))
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string").repartition(5)
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {i: text for i, _, _, text in rows}
