"""Main text: exact marginals, labelled pages left out of training, the given pages and odd markup."""

from __future__ import annotations

import html
import math
import re
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from marketlake.llm import main_text as mt
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model():
    return mt.train(mt.PAGES)


def test_marginals_equal_enumeration(model):
    nodes = mt.parse("<body><nav><p>Home</p></nav><article><h1>A</h1>text</article></body>")
    total, single = 0.0, [0.0] * len(nodes)
    for labels in product((0, 1), repeat=len(nodes)):
        score = sum(y * sum(model.nodes.get(f, 0) for f in n.features) for y, n in zip(labels, nodes, strict=True))
        score += sum(model.edges[2 * labels[n.parent] + y] for y, n in list(zip(labels, nodes, strict=True))[1:])
        total += math.exp(score)
        single = [s + y * math.exp(score) for s, y in zip(single, labels, strict=True)]
    assert mt.marginals(nodes, model)[0] == pytest.approx([s / total for s in single])


def test_pages_left_out_of_training():
    right = every = 0
    for i, page in enumerate(mt.PAGES):
        model = mt.train(mt.PAGES[:i] + mt.PAGES[i + 1:])
        nodes = mt.parse(page)
        for n, p in zip(nodes, mt.marginals(nodes, model)[0], strict=True):
            every += len(n.text)
            right += len(n.text) * (n.main == (p >= 0.5))
    assert right / every > 0.85


def test_given_pages(spark, model):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    for r in pages.select("html", mt.main_text(F.col("html"), model).alias("text")).collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:h1|p)>", re.sub(r"</?b>", "", article))]
        assert r.text == "\n\n".join(b for b in blocks if b)


def test_odd_markup(model):
    text = lambda page: mt.extract(page, model)
    assert text(None) == text("") == text("<p>") == ""
    body = "<article><h1>T&eacute;a &lt;b&gt;</h1><p title='a > b'>one\n two<br>three<script>'</p>'</script> <i>fo</i>ur<p>1 < 2 &amp; 3<!-- no --></article>"
    assert text(body) == "Téa <b>\n\none two three four\n\n1 < 2 & 3"
    assert text("<article>" + "<div>" * 3000 + "deep" + "<p>x" * 3000).count("x") == 3000
    assert text("<article><p class='a>open quote " + "word " * 100000).count("word") in (0, 100000)


@pytest.mark.parametrize(("markup", "kept"), [
    ("<svg class='icon'/>", ""), ("<svg/>", ""), ("<svg><svg/><text>no</text></svg>", ""), ("<svg>no<svg>no</svg>no</svg>", ""), ("<svg><path d='M0'>", ""),
    ("<math/>", ""), ("<math><mi>x</mi><mo>=</mo><mn>2</mn></math>", "x=2"), ("<object data='a'><param name='b'>chart</object>", "chart"),
    ("<button>no</button>", ""), ("<button>", ""), ("<select>", ""), ("<select><option>no</select>", ""), ("<title>", ""), ("<title>no</title >", ""),
    ("<textarea><!-- no</textarea>", ""), ("<iframe src='a'/>", ""), ("<script src='a'/>", ""), ("<script>'<script>'</script>", ""), ("<template/>", "")])
def test_text_after_elements_without_text(model, markup, kept):
    for rest in ("", f"<footer>{markup}</footer>", "<footer><svg><title>no</title></svg><button>no</button><script>no</script></footer>"):
        page = f"<body>{markup}<article><h1>River</h1><p>one {markup} two</p><p>three</p></article>{rest}</body>"
        text = mt.extract(page, model)
        assert " ".join(f"one {kept} two".split()) + "\n\nthree" in text and "River" in text and "no" not in text


def test_text_after_custom_elements(model):
    for tag in ("svg-icon", "button-row", "title-bar", "select-box", "script-note"):
        text = mt.extract(f"<body><article><h1>River</h1><{tag}></{tag}><p>one</p><p>two</p></article></body>", model)
        assert text == "River\n\none\n\ntwo"


@pytest.mark.parametrize("page", [
    "<a" * 500_000, "<a " * 350_000, "<" + "x" * 1_000_000, "text a <b c " * 80_000, "<div>" * 100_000 + "</p></li>" * 60_000, "<a \"x>" * 150_000, "<!--" * 250_000,
    "<title>" * 140_000, "<script" * 140_000, "<p" + " class='" * 120_000 + ">", "<li><ul>" * 100_000, "<div><p>" * 100_000 + "</div>" * 100_000, "</x" * 300_000 + ">", "<svg>" * 200_000])
def test_time_grows_with_the_length_of_broken_pages(page):
    started = time.monotonic()
    mt.parse(page)
    assert time.monotonic() - started < 20


@pytest.mark.parametrize(("page", "text"), [("Only text,  no tag", "Only text, no tag"), ("<b>Some</b> bold &amp; plain", "Some bold & plain"), ("a < b", "a < b"),
                                            ("", ""), ("x <!-- never closed", "x"), ("<i>x</i> <!-- a > b", "x"), ("<i>x</i><script>y > z", "x")])
def test_pages_without_blocks(page, text):
    assert mt.extract(page, mt.train(mt.PAGES, rounds=1)) == text
