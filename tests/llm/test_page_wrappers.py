"""Main texts of made-up pages, and wrappers against the streams that they must describe."""

import random
import re

import pytest

from riskframe.llm import page_wrappers
from riskframe.llm.page_wrappers import Wrapper, blocks_of

PAGES = "page_id long, url string, html string, menus int, host string"


def extracted(spark, pages):
    found = page_wrappers.main_text(spark.createDataFrame([(i, url, html, 1, "x") for i, (url, html) in enumerate(pages)], PAGES))
    assert found.columns == ["page_id", "url", "html", "menus", "host", "text"]
    return [row["text"] for row in found.orderBy("page_id").collect()]


def test_surroundings_go_and_the_article_stays(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="nav-open">
      <header>Site</header><nav><ul><li><a href="/a">A</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
      <article><header><h1>Caf&eacute; &amp; Bar</h1></header><p>One<br>and <b>two</b>\n  <p class="cookie-notice">OK?<p>x &lt; y&#33;
      <ul><li>first<li>second</ul><form><label>Mail</label><input></form><aside>More</aside><table><tr><td>1<td>2</table>tail
      <section id="comments"><article>Nice!</article></section></article><div class="sidebar">S</div><footer>&copy; me</footer>"""
    texts = extracted(spark, [("http://A.org/1", page), ("http://a.org/2", None), (None, ""), ("x", "plain text"), ("http://b.org", "<p>cut off <a hre")])
    assert texts == ["Café & Bar\nOne and two\nx < y!\nfirst\nsecond\n1\n2\ntail", "", "", "plain text", "cut off"]


def test_template_texts_and_menus_are_learnt_from_the_host(spark):
    """These pages name nothing, so that only the host's other pages tell what belongs to the template."""
    rng = random.Random(2)
    words = lambda n: " ".join(rng.choice(["sun", "rain", "wind", "snow"]) + str(rng.randrange(99)) for _ in range(n))
    pages, expected = [], []
    for i in range(30):
        lines = [words(3), *(words(20) for _ in range(rng.randint(1, 4)))]
        menu = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in words(4).split())
        body = f"<h2>{lines[0]}</h2>" + "".join(f"<p>{line}</p>" for line in lines[1:])
        pages.append((f"https://plain.example/{i}", f"<body><ul>{menu}</ul><div>{body}<p>Call us at any time</p></div></body>"))
        expected.append("\n".join(lines))
    pages += [pages[0], pages[0]]
    assert extracted(spark, pages) == expected + [expected[0]] * 2


def test_copies_of_one_page_are_no_template(spark):
    page = "<article><h1>Title</h1><p>Only text</p></article>"
    assert extracted(spark, [("http://a.example/", page)] * 40) == ["Title\nOnly text"] * 40


def test_empty_table_and_very_long_or_deep_pages(spark):
    assert extracted(spark, []) == []
    deep, long = "<div>" * 5000 + "in" + "</div>" * 5000, "<p>" + "word " * 300_000
    assert extracted(spark, [("http://a.example/", deep), ("http://a.example/", long)]) == ["in", ("word " * 300_000).strip()]


@pytest.mark.parametrize("seed", range(30))
def test_a_wrapper_describes_all_its_streams(seed):
    rng = random.Random(seed)
    streams = [[rng.choice("abcdef"[: rng.randint(1, 6)]) for _ in range(rng.randint(0, 6))] for _ in range(8)]
    wrappers = [Wrapper.of_page([(name, 1, 0) for name in stream]) for stream in streams]
    for wrapper in wrappers[1:4] + wrappers[5:]:
        wrappers[0 if wrapper in wrappers[1:4] else 4].align(wrapper)
    wrappers[0].align(Wrapper.loads(wrappers[4].dumps()))
    names = [name for group, _ in wrappers[0].groups for name in group]
    assert len(names) == len(set(names)) and set(names) == set("".join(map("".join, streams)))
    # A repeated group's slots may come in any order over its repetitions.
    pattern = "".join(f"[{''.join(group)}]*" if repeated else f"{group[0]}?" for group, repeated in wrappers[0].groups)
    assert all(re.fullmatch(pattern, "".join(stream)) for stream in streams), (wrappers[0].expression(), streams)


def test_blocks_keep_the_chain_of_elements():
    assert [(b.slot, b.text, b.linked) for b in blocks_of("<div><p>a <a>b</a></div>c")] == [("/div/p", "a b", 1), ("", "c", 0)]
