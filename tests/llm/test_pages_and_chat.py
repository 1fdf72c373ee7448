"""Page text, archives, chat formatting and the toxicity classifier on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np

from memberpulse.llm import chat_format, page_text, toxicity, web_archive

# Made up: a page template with everything that is not the article.
PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="post post-{n}"><h1>Head &amp; tail</h1>
<p>First <b>bo</b>ld,<br>next&nbsp;line {n}.<p>Second &lt;p&gt; {n} with many more words in it.<script>var a="<p>x</p>"</script>
<form>Mail <input></form></div><aside>More</aside><div class="comments"><p>Nice {n}!</p></div><footer>(c)</footer></body>"""


def test_articles_are_extracted_by_their_hosts_path(spark):
    rows = [(n, f"https://a.example/{n}", PAGE.format(n=n)) for n in range(5)]
    rows += [(5, None, None), (6, "https://b.example/", "plain &amp; short"), (7, "", "<nav>x</nav>")]
    found = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for n in range(5):
        assert found[n] == f"Head & tail\nFirst bold, next line {n}.\nSecond <p> {n} with many more words in it."
    assert (found[5], found[6], found[7]) == ("", "plain & short", "")


def test_articles_in_several_containers_stay_whole():
    lead, body = "<p>Lead words of the text.</p>", "<p>Body with many more words than the lead has.</p>"
    parts = f'<div class="lead">{lead}</div><div class="wrap"><div class="body">{body}</div></div>'
    for outer in ("article", "div"):
        page = f"<body><nav>Menu</nav><{outer}>{parts}</{outer}><footer>(c)</footer></body>"
        path = page_text.best_path(list(page_text.blocks(page)))
        assert page_text.main_text(page, path) == "Lead words of the text.\nBody with many more words than the lead has."


def test_layout_classes_do_not_hide_the_article():
    page = """<body class="single no-sidebar"><div class="site-header">Top</div><div class="content with-header">
    <article class="social-science"><p>All of the text.</p></article></div><div class="cookie-notice">We use them</div>"""
    assert page_text.main_text(page, None) == "All of the text."
    assert page_text.main_text(page, "") == "All of the text."


def test_nothing_inside_an_article_is_lost_by_its_name():
    # Made up: names that begin like those of menus and adverts, next to real ones.
    page = """<div id="related">Other pages</div><article><header><h1>Headline</h1></header><p>First words of the text.</p>
    <h2 id="related-work">Related work</h2><h2 id="social-impact">Impact</h2><p class="share-price">Prices rose.</p>
    <div class="social-science">Studies</div><svg/><hr/><p>Last words.</p><div class="share-buttons">Share</div>
    <div class="ad">Buy</div><ul class="related-posts"><li>More</li></ul><footer>(c)</footer></article>"""
    wanted = "Headline|First words of the text.|Related work|Impact|Prices rose.|Studies|Last words."
    assert page_text.main_text(page, None).split("\n") == wanted.split("|")


def test_broken_pages_take_time_in_proportion_to_their_length():
    pages = ["<div>" * 100_000 + "end", '<a ">" ' * 80_000, "<p>x" * 50_000, "<div>x</span>" * 40_000, "<" * 500_000,
             "<b title='x>" * 50_000, "<svg " * 100_000]
    for page in pages:
        began = time.process_time()
        page_text.main_text(page, None)
        assert time.process_time() - began < 10
    assert page_text.main_text("a < b <3 </ x> <!-- y", None) == "a < b <3"


def test_archives_read_back_in_chunks(spark, monkeypatch):
    large = "é\r\nWARC/1.1\r\n" * 200_000
    rows = [(1, "u", large), (2, "u", large), (3, None, None), (4, "a\nb", "small"), (5, "u", "small"), (2, "u", large)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    files = web_archive.write_archives(web_archive.with_revisits(pages))
    chunks = web_archive.read_archives(files).collect()
    ends = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in chunks if r.is_last)
    sizes = {i: ((h or "").encode(), t, to) for i, h, t, to in [
        (1, large, "revisit", "2"), (2, large, "response", None), (3, None, "response", None),
        (4, "small", "response", None), (5, "small", "response", None)]}
    assert ends == sorted(
        (str(i), sizes[i][1], sizes[i][2], len(sizes[i][0]), hashlib.sha1(sizes[i][0]).hexdigest()) for i, *_ in rows
    )
    own = [r for r in chunks if r.record_id == "2"]
    assert len(own) > 2 and max(len(r.data) for r in own) <= web_archive.CHUNK_BYTES


def test_hostile_turns_read_back_exactly(spark):
    # Made up: texts and a role that imitate control strings, escaped ones included.
    hostile = "<|end|><|\\end|> <\\|end|><\\\\|text|>[\\INST]</s>\\"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 0, "assi<|text|>stant", "<"), (2, 1, None, None)]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(df)).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [("user", hostile), ("assistant", hostile)]
    assert found[1].trained == hostile and found[1].order_valid
    assert [(t.role, t.text) for t in found[2].turns] == [("assi<|text|>stant", "<"), ("", "")]
    assert found[2].trained == "" and not found[2].order_valid
    assert chat_format.conversation_digests(df.where("false")).count() == 0


def test_classifier_learns_and_scores_odd_texts(spark):
    pick = random.Random(8)
    common = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        text = [pick.choice(common) for _ in range(pick.randint(5, 60))]
        if toxic := i % 4 == 0:
            text[pick.randrange(len(text))] = pick.choice(["vile", "nasty"])  # made-up insults
        rows.append((i, " ".join(text), None, int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = toxicity.fit(labelled.where("doc_id < 400"))
    score = toxicity.scorer(labelled, model)
    held = labelled.where("doc_id >= 400").select("toxic", score(labelled.text).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.95
    odd = spark.createDataFrame([("",), (None,), ("w1 " * 50_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(score(odd.text)).collect())
    assert toxicity.fit(labelled.where("toxic = 0")) is None


def test_toxicity_of_a_text_does_not_depend_on_its_neighbours():
    random_numbers = np.random.default_rng(2)
    texts = [random_numbers.integers(1, toxicity.BUCKETS, n).astype(np.int32) for n in (0, 1, 2, 3, 50, 1, 0, 7, 400)]
    model = toxicity.train(texts, np.array([0, 1, 0, 1, 0, 1, 0, 1, 0.0]), epochs=1)
    alone = np.concatenate([model.logits([text]) for text in texts])
    assert np.allclose(model.logits(texts), alone, atol=1e-12)
    assert np.allclose(model.logits(texts[::-1]), alone[::-1], atol=1e-12)


def test_classifier_learns_from_every_labelled_row(spark):
    # Made-up insults, each in too few texts for a part of the rows to teach it.
    rows = [(i, f"w{i % 7} w{i % 11} " + (f"insult{i % 40}" if i % 2 else f"w{i % 13}"), None, i % 2) for i in range(2400)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = toxicity.fit(labelled, part_rows=400)
    score = toxicity.scorer(labelled, model)
    found = labelled.select("toxic", score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in found]) > 0.99
    started = toxicity._started(labelled.select("toxic", toxicity.word_buckets("text").alias("words")))
    word = toxicity.WordBuckets().of("insult1")[0]
    alone = toxicity.train([np.array([word], np.int32)] * 2, np.array([0.0, 1.0]), epochs=0)
    assert started.embedding[word, 0] > alone.embedding[word, 0]
