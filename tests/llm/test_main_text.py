"""Main text of web pages: parsing, learning and accuracy on pages that training never saw."""

import numpy as np
import pytest

from salarium.llm import main_text as network
from salarium.llm.html_blocks import text_blocks
from salarium.llm.main_text import block_vectors, fit_main_text, labelled_blocks, main_text, train_labeller
from salarium.llm.page_layouts import KEEP, Layouts

#: A page made up for the test, with broken markup.
PAGE = """<!DOCTYPE html><html><head><title>x</title><style>p{}</style></head><body><script>var t="</p>";</script>
<nav><ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul></nav><!-- <p>no --><div class="ad">Buy this now</div>
<article><h1>Big &amp; new</h1><p>One
 two&nbsp;three<br>four <b>five</b>.<p>Six &lt;b&gt; seven.<div class="advert">Buy that</div></article>
<div class="comments"><p>I do not agree with this at all.</p></div><footer>&copy; us</footer>"""


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")


@pytest.fixture(scope="module")
def model(pages):
    return fit_main_text(pages)


def test_blocks():
    assert [block.text for block in text_blocks(PAGE)] == [
        "Home", "About us", "Buy this now", "Big & new", "One two three four five.", "Six <b> seven.", "Buy that",
        "I do not agree with this at all.", "© us",
    ]
    assert text_blocks(PAGE)[1].path == ("html", "body", "nav", "ul", "li") and text_blocks(PAGE)[1].links == 1
    assert [b.text for b in text_blocks("a < b<p>c<script>x</script>d</p></div>e<p title='>'>f<script>g")] == ["a < b", "cd", "e", "f"]
    assert text_blocks("") == text_blocks("<p> </p><script>x") == []
    assert len(text_blocks("<div>" * 50_000 + "deep" + "</b></p>" * 50_000)[0].path) == 12


def test_gradients_match_differences():
    layouts = Layouts(["a text of some words", "another text with other words"])
    parsed = [text_blocks(layouts.page()) for _ in range(6)]
    model = train_labeller([layouts.page()], epochs=0)
    seen, sizes = np.concatenate([block_vectors(blocks) for blocks in parsed]), np.array([len(blocks) for blocks in parsed])
    labels = np.array([block.text.startswith(KEEP) for blocks in parsed for block in blocks], float)

    def loss():
        score = network._outputs(model, seen, sizes) @ model.label
        return np.mean(np.logaddexp(0, score) - labels * score)

    for weights, found in zip(model, network._gradients(model, seen, sizes, labels)):
        at = np.unravel_index(np.abs(found).argmax(), found.shape)
        kept, losses = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = kept + step
            losses.append(loss())
        weights[at] = kept
        assert found[at] != 0 and abs((losses[0] - losses[1]) / 0.02 - found[at]) < 0.02 * abs(found[at])


def test_accuracy_on_new_layouts(pages, model):
    texts = [block.text for row in pages.collect() for block in text_blocks(row["html"])]
    layouts = Layouts(texts, seed=7)
    drawn = [layouts.page() for _ in range(400)]
    truth = [block.text.startswith(KEEP) for page in drawn for block in text_blocks(page)]
    found = [kept for page in labelled_blocks(model, [page.replace(KEEP, "") for page in drawn]) for _, kept in page]
    assert np.mean(np.array(truth) == np.array(found)) > 0.995


def test_main_text_of_pages(spark, pages, model):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<nav><a href=x>Home</a></nav>"), (5, "<article>" + "<p>Words of a long page.</p>" * 30_000)]
    found = spark.createDataFrame(rows, "page_id long, html string").select("page_id", main_text(model, "html").alias("t")).collect()
    texts = {row["page_id"]: row["t"] for row in found}
    assert texts[1] == "Big & new\n\nOne two three four five.\n\nSix <b> seven."
    assert texts[2] == texts[3] == texts[4] == "" and texts[5].count("Words of a long page.") == 30_000
    articles = pages.select("html", main_text(model, "html").alias("t")).collect()
    for row in articles:
        assert row["t"] == "\n\n".join(block.text for block in text_blocks(row["html"]) if "article" in block.path)


def test_no_pages(spark, pages):
    none = pages.where("false")
    assert none.select(main_text(fit_main_text(none), "html")).collect() == []
