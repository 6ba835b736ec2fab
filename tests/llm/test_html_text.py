import pytest

from feedlake.llm import html_text
from feedlake.llm.html_text import main_text, page_texts, structure


def page(paragraphs, extra="", end="</article><footer>&copy; us</footer></body></html>"):
    return ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href='/a'>Menu</a></li>"
            f"</ul></nav><!-- <p>no</p> --><div class=\"ad top\">Buy this.</div>{extra}<article><h1>Head&amp;line</h1>"
            + "".join(f"<p>{p}</p>" for p in paragraphs) + end)


def test_alignment_yields_optional_and_repeated_groups():
    first = structure(page(["one"]))
    first.align(structure(page(["one", "two", "three"], extra="<div class='cookie'>We use them</div>")))
    expression = first.expression()
    assert "(<div.cookie></div>)?" in expression and "<h1>#</h1>(<p>#</p>)+" in expression
    assert first.main() == ["html", "body", "article"]


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_headings_beside_the_content_stay(outer):
    source = f"<body><{outer}><h1>Title</h1><p>Lead.</p><div class=content><p>{'word ' * 50}</p></div></{outer}></body>"
    assert main_text(source, structure(source).main()).startswith("Title\nLead.\nword")


@pytest.mark.parametrize("source, text", [
    ("<div class='content has-sidebar'><article><p>Story</p></article><div class=sidebar><p>Links</p></div></div>", "Story"),
    ("<div id=page-with-comments><h1>Title</h1><p>A longer story.</p><div class=comments><p>First!</p></div></div>", "Title\nA longer story."),
    ("<article><p>Story</p></article><div id=comments><article class=comment><p>A comment longer than it</p></article></div>", "Story"),
])
def test_layout_around_the_article_is_no_aside(spark, source, text):
    pages = spark.createDataFrame([(1, "https://a.example.com/1", f"<body>{source}</body>")], "page_id long, url string, html string")
    assert page_texts(pages).first().text == text


def test_pairs_of_elements_are_repeated_groups():
    found = structure("<dl>" + "<dt>a</dt><dd>b</dd>" * 4 + "</dl>")
    assert found.expression() == "<dl>(<dt>#</dt><dd>#</dd>)+</dl>"


@pytest.mark.parametrize("source, text", [
    (None, ""), ("", ""), ("plain & simple", "plain & simple"), ("<p>a<p>b", "a\nb"), ("<p><b>bold<br><p>next  \n line", "bold\nnext line"),
    ("<p>x<i>y</i>z &lt;b&gt;&nbsp;&#233;</p>", "xyz <b> é"), ("<div>a<div>b</div>c</div>", "a\nb\nc"),
    ("<form><p>no</p></form><p>yes</p><div class='comments'><p>no</p></div>", "yes"), ("<p>cut <b", "cut"), ("1 < 2 <p>x", "1 < 2\nx"),
])
def test_texts_of_small_pages(source, text):
    assert main_text(source, []) == text


def test_long_broken_pages_take_linear_time():
    for source in ("<p>" * 20_000, "<a b='" * 20_000, "<!--" * 50_000, "< " * 100_000, "<script>" * 20_000):
        main_text(source, [])


def test_pages_of_a_host_share_a_wrapper(spark):
    wanted = [(i, f"https://Host.example.com/{i}", [f"text {i} {k}" for k in range(i % 5 + 1)]) for i in range(30)]
    rows = [(i, url, page(p, extra="<section><p>teaser</p></section>" * (i % 2)), 1) for i, url, p in wanted]
    rows += [(100, None, "<p>alone</p>", 1), (101, "https://other.example.com", None, 1), (None, "x", "", 1),
             (102, "https://host.example.com/cut", page(["whole", "cut"], end=""), 1), (102, "https://host.example.com/cut", page(["whole", "cut"], end=""), 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    out = page_texts(pages).collect()
    found = {r.page_id: r for r in out}
    assert len(out) == len(rows)
    for i, url, paragraphs in wanted:
        assert found[i].text == "\n".join(["Head&line", *paragraphs]) and found[i].url == url and found[i].n_chars == len(found[i].text)
    assert [found[i].text for i in (100, 101, None, 102)] == ["alone", "", "", "Head&line\nwhole\ncut"]
    assert page_texts(pages.limit(0)).count() == 0


def texts_of_a_host(spark, bodies):
    rows = [(i, "https://a.example.com/", f"<body>{body}</body>") for i, body in enumerate(bodies)]
    return [r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_classes_of_single_pages_do_not_hide_the_article(spark):
    topics = ["travel", "food", "art", "music", "film", "home"]
    for classes in ([f"post tag-{t}" for t in topics], topics, ["post"] * 6, ["post x", "post", "", "post", "y", "post"]):
        bodies = [f"<div><article class='{c}'><h1>Head {c}</h1><p>{'word ' * 30}</p></article></div><div><p>Read also: other story</p></div>" for c in classes]
        assert texts_of_a_host(spark, bodies) == [f"{f'Head {c}'.strip()}\n{'word ' * 30}".strip() for c in classes]


@pytest.mark.parametrize("block", [
    "<div class='share-price'>Text</div>", "<h2 id=search>Text</h2>", "<section id='menu'><p>Text</p></section>", "<p title=\"a\"b\">Text</p>",
    "<p title='1 > 0' data-id=\"ad\">Text</p>", f"<p {' '.join(f'a{i}=\"{i}\"' for i in range(900))}>Text</p>", "<title-card>Text</title-card>"])
def test_blocks_of_the_article_stay(spark, block):
    assert texts_of_a_host(spark, [f"<article><p>One</p>{block}<p>Two</p></article>"]) == ["One\nText\nTwo"]


@pytest.mark.parametrize("block", ["<div class='share-buttons'>No</div>", "<div class='ad'>No</div>", "<section id=comments><p>No</p></section>",
                                   "<ul class='related-posts'><li>No</li></ul>", "<aside>No</aside>", "<div role=navigation>No</div>"])
def test_other_things_inside_the_article_go(spark, block):
    assert texts_of_a_host(spark, [f"<article><p>One</p>{block}<p>Two</p></article>"]) == ["One\nTwo"]


def test_many_pages_with_classes_of_their_own_align_in_linear_time():
    whole, shared = structure(""), frozenset(["post"])
    for i in range(10_000):
        whole.align(structure(f"<div class='p-{'abcdefghij'[i % 10]}{chr(97 + i // 10 % 26)}x{chr(97 + i // 260)}'><p>a</p></div><article class='post t{i}'>b</article>", shared))
    assert len(whole.parts) == 2
