"""Main-text extraction on small made-up pages."""

import time

from encore.llm.extraction import ContentWeights, extract_text, fit_content_weights, main_text

BODY = "A long first paragraph with many words in it &amp; more. "
PAGE = ("<!DOCTYPE html><html><head><title>T</title><style>p</style><script>var t='</p>';</script></head><body>"
        "<nav><ul><li><a href='/a'>Home</a></li><li><a>About</a></li></ul></nav><!-- <p>no</p> -->"
        "<div class=\"ad\">Buy this now today please everyone.</div>{open}<h1>The title</h1><p>" + BODY +
        "<b>Bold</b>\n text<br>after<p>Second para&shy;graph &#233; x.</p><aside>Aside words</aside><p>Third one ends it.</p>"
        "<section id='comments'><p>I am a reader and I like this page very much.</p></section>{close}"
        "<footer>&copy; site &middot; words words words words words words words</footer></body></html>")
WANT = ("The title A long first paragraph with many words in it & more. Bold text after Second para­graph é x. "
        "Third one ends it.")


def test_marked_and_unmarked_pages():
    weights = ContentWeights.fit([PAGE.format(open="<article>", close="</article>")] * 3)
    for marks in (("<article>", "</article>"), ("<main>", "</main>"), ("", ""), ("<div>", "</div>")):
        assert main_text(PAGE.format(open=marks[0], close=marks[1]), weights) == WANT
    assert main_text(PAGE.format(open="<article>", close="</article>").split("<footer>")[0], weights) == WANT


def test_odd_pages():
    weights = ContentWeights()
    assert main_text("", weights) == main_text("<nav>menu</nav>", weights) == main_text("<script>x", weights) == ""
    assert main_text("just words 1 < 2 here", weights) == "just words 1 < 2 here"
    assert main_text("<p>unclosed <b>bold", weights) == "unclosed bold"


def test_table(spark):
    page = PAGE.format(open="<article>", close="</article>")
    pages = spark.createDataFrame([(1, page, "u"), (1, page, "u"), (2, None, None), (None, "", "v")],
                                  "page_id long, html string, url string")
    weights = fit_content_weights(pages)
    got = extract_text(pages, weights)
    assert got.columns == ["page_id", "url", "text"]
    assert [r.text for r in got.collect()] == [WANT, WANT, "", ""]
    assert extract_text(pages.limit(0), weights).count() == 0


def test_elements_without_a_closing_tag_do_not_swallow_the_page():
    weights, text = ContentWeights(), "<p>The text of the page is here."
    assert main_text(f"<html><head><title>T</title><meta charset=utf-8><body>{text}", weights) == "The text of the page is here."
    assert main_text(f"<svg width='1'/>{text}<svg><text>no</text></svg>", weights) == "The text of the page is here."
    assert main_text(f"<button>{text}", weights) == "The text of the page is here."


def test_layout_labels_do_not_remove_the_text():
    weights = ContentWeights.fit([PAGE.format(open="<article>", close="</article>")] * 3)
    page = PAGE.format(open="<article class='post comments-open'>", close="</article>")
    assert main_text(page.replace("<body>", "<body class='has-sidebar'>"), weights) == WANT
    assert main_text(PAGE.format(open="<div class='right-sidebar'>", close="</div>"), weights) == WANT


def test_teasers_marked_as_articles_do_not_replace_the_text():
    weights = ContentWeights.fit([PAGE.format(open="<article>", close="</article>")] * 3)
    teasers = "<div class='related'><article><h2>Another page</h2><p>Read this too.</p></article></div>"
    assert main_text(PAGE.format(open="<div>", close="</div>" + teasers), weights) == WANT


def _weights():
    """Learned from pages whose lists lie in menus only."""
    return ContentWeights.fit([PAGE.format(open="<article>", close="</article>")] * 3)


def test_labelled_blocks_within_the_text_are_left_out():
    advert = "<div class='ad'>Buy one now and get another one of them for free today.</div>"
    signup = "<div class='newsletter'><form><p>Read us every week.</p><input><button>Go</button></form></div>"
    page = f"<body><h1>Title</h1><p>The first part of the text.</p>{advert}<p>More of it.</p>{signup}<p>The end.</p></body>"
    for weights in (_weights(), ContentWeights()):
        assert main_text(page, weights) == "Title The first part of the text. More of it. The end."


def test_lists_tables_and_quotes_belong_to_the_text():
    page = ("<nav><ul><li><a>Home</a></li></ul></nav><h1>Title</h1><p>Intro short.</p><ul><li>One thing</li><li>Another</li></ul>"
            "<p>Ends.</p><table><tr><th>Year</th><td>1999</td></tr></table><blockquote>So it was.</blockquote><ol><li>A</li><li>B</li></ol>"
            "<p>Done.</p><footer>Site</footer>")
    want = "Title Intro short. One thing Another Ends. Year 1999 So it was. A B Done."
    assert main_text(page, _weights()) == main_text(page, ContentWeights()) == want


def test_a_form_around_the_whole_page_is_its_layout():
    form = "<form><input><p>Your name, please</p></form>"
    page = f"<body><form action='/'><nav>Menu</nav><h1>Title</h1><p>All of the text of this page.</p>{form}<p>More text.</p></form></body>"
    assert main_text(page, _weights()) == "Title All of the text of this page. More text."


def test_broken_pages_take_time_in_proportion():
    broken = {"<li>": "", "<a href=\"x": "", "<b '": "", "<svg>": "x ", "<div class=ad>": "word ", "</p": "", "<!-": "", "<p class='": "a>"}
    for start, rest in broken.items():
        times = []
        for size in (20_000, 80_000):
            page = "<p>Text.</p>" + (start + rest) * (size // len(start + rest))
            began = time.process_time()
            main_text(page, ContentWeights())
            times.append(time.process_time() - began)
        assert times[1] < max(10 * times[0], 0.5), start
