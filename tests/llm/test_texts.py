"""Encoding, quality, languages, mixing, shards, addresses and page texts on made-up rows."""

from __future__ import annotations

import base64
import os
import random
import time
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from nilometer.llm import (byte_bpe, classifier, jobs, language, main_text, mixing, quality,
                           sharding, url_filter)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "a", "  a  b\n\n c\t", "don't we'll 12345 ...", "é😀中文 x\x1c\x85y", "a" * 5000,
       " " * 300 + "x", "<|endoftext|>", "x\xa0\xa0y"]


def test_encoding_equals_the_reference_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(2)
    texts = ODD + ["".join(rnd.choices("abcdefgh etaoin'é中 \n0.", k=rnd.randint(1, 200)))
                   for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = byte_bpe.encode_table(docs, byte_bpe.load_ranks(spark, path)).collect()
    for row in rows:
        assert row.ids == own.encode_ordinary(texts[row.doc_id] or "")
        assert row.decoded == (texts[row.doc_id] or "")


def test_decoding_across_blocks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        encoder = byte_bpe.Encoder(byte_bpe.read_ranks(file.read()))
    single = [encoder.ranks[bytes([b])] for b in "a😀é".encode()]
    assert encoder.decode(single, block=1) == "a😀é"
    assert encoder.decode(single[:3]) == "a�"


def _labelled(spark):
    rnd = random.Random(4)
    good, junk = [f"word{i}" for i in range(50)], [f"$%{i}" for i in range(50)]
    rows = [(i, " ".join(rnd.choices(junk if i % 5 == 0 else good, k=80)), int(i % 5 > 0))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    return docs, docs.where("doc_id < 150").select("doc_id", "quality", F.lit(0).alias("toxic"))


def test_quality_statistics(spark):
    texts = [None, "", "a b", "x # y\nx # y\n\n \n", " ".join("abcdefghij" * 3),
             " ".join(f"w{i}" for i in range(30)) + " $5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([], "doc_id int, quality int, toxic int")
    got = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1
                   for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(covered))
    assert (got[3].n_dup_lines, got[3].n_symbols, got[5].n_symbols) == (1, 2, 1)
    assert got[4].base_failed and not got[5].base_failed and got[5].kept


def test_quality_verdicts_on_unseen_documents(spark):
    docs, labels = _labelled(spark)
    unseen = quality.judge(docs, labels).where("doc_id >= 150").collect()
    assert {r.doc_id for r in unseen if r.kept} == {i for i in range(150, 300) if i % 5}
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_quality_threshold_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
                    for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    judged = quality.judge(docs, labels.where(~held_out)).where("not base_failed")
    known = judged.join(labels.where(held_out), "doc_id")
    share = {r.quality: r.kept for r in known.where("quality = 0 or toxic = 0").groupBy("quality")
             .agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.995 and share[0] < 0.06


def test_quality_learns_from_every_labelled_document(spark):
    n = 24_000
    docs = spark.range(n).selectExpr("id AS doc_id", "concat('w', id) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 12 > 0) AS quality", "0 AS toxic")
    known = quality.labelled_documents(docs, labels)
    assert known.count() == known.select("text").distinct().count() == n
    counted = quality.count_ngrams(known.where("good"), F.col("half"))
    assert sum(map(sum, counted)) == n * 11 // 12


def test_quality_threshold_is_the_best_of_all_cuts(spark):
    rnd = random.Random(8)
    rows = [(round(rnd.gauss(0.6 if i % 3 else -0.6, 0.3), 3), i % 3 > 0) for i in range(12_000)]
    scores = sorted({score for score, _ in rows})
    n_good = sum(good for _, good in rows)
    good, junk = (Counter(s for s, g in rows if g == kind) for kind in (True, False))
    best, threshold, lost, kept = 1.0, float("-inf"), 0, len(rows) - n_good
    for score, following in zip(scores, scores[1:]):
        lost, kept = lost + good[score], kept - junk[score]
        cost = quality.COST_OF_LOSS * lost / n_good + kept / (len(rows) - n_good)
        if cost < best:
            best, threshold = cost, (score + following) / 2
    table = spark.createDataFrame(rows, "score double, good boolean")
    assert quality.choose_threshold(table) == threshold > float("-inf")
    assert quality.choose_threshold(table.where("good")) == float("-inf")


def _speech(language_words, rnd, n=40):
    return " ".join(rnd.choices(language_words, k=n))


WORDS = {"de": "der die und nicht ist ein zu haus mit auf".split(),
         "en": "the and not is a to house with on of".split()}


def _model(spark):
    rnd = random.Random(6)
    return classifier.train(spark.createDataFrame(
        [(_speech(w, rnd), name) for name, w in WORDS.items() for _ in range(30)],
        "text string, label string"))


def test_rare_labels_are_in_the_sample(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "concat('word ', id) text",
                                          "if(id = 77, 'rare', if(id % 9 = 0, 'b', 'a')) lang")
    sizes = {r.label: r["count"] for r in classifier.labelled_sample(docs, "lang", 500)
             .groupBy("label").count().collect()}
    assert sizes["rare"] == 1 and all(400 < sizes[x] < 600 for x in "ab")


def test_mixing_reaches_its_targets(spark):
    rnd, model = random.Random(7), _model(spark)
    rows = [(i, _speech(WORDS["de" if i % 5 == 0 else "en"], rnd)) for i in range(500)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id int, text string")
    mixed = mixing.mix(docs, model, {"de": 0.5, "en": 0.5})
    de, en = mixed.agg(*[F.sum(F.get("members", F.lit(i)) * F.col("n_words") * F.col("rate"))
                         for i in range(2)]).first()
    assert abs(de / (de + en) - 0.5) < 0.01
    assert mixed.where("copies < 1").count() == 0 and mixed.count() == 502
    repeated = mixing.repeat_to_targets(docs, model)
    assert repeated.columns == docs.columns
    assert repeated.select("doc_id").distinct().count() == 502


def test_languages_of_pages(spark):
    rnd = random.Random(8)
    rows = [(i, f"https://{name}.example/{i}",
             f'<html lang="{"en" if i % 7 == 0 else name}"><p>{_speech(WORDS[name], rnd)}</p>')
            for i in range(200) for name in ["de" if i % 2 else "en"]]
    rows += [(500, "https://de.example/x", '<html lang="de"></html>'), (501, None, None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.lang for r in language.identify(pages, _model(spark)).collect()}
    assert len(got) == 202 and got[500] == "de" and got[501] in WORDS
    assert all(got[i] == ("de" if i % 2 else "en") for i in range(200))


def test_character_references_are_decoded(spark):
    html = "<p>f&uuml;r&nbsp;&#100;&#x69;e <b>A&amp;B</b> 1 &lt; 2</p>"
    pages = spark.createDataFrame([(html,), (None,)], "html string")
    got = [r[0] for r in pages.select(language.visible_words(F.col("html"))).collect()]
    assert got[0].split() == ["für", "die", "A&B", "1", "<", "2"] and got[1] is None


def test_documents_without_id_are_spread_over_shards(spark, tmp_path):
    docs = spark.range(500).selectExpr("cast(null as bigint) doc_id", "concat('text ', id) text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placed = jobs.shard_assignment(spark, str(tmp_path))
    assert placed.columns == ["doc_id", "slot", "shard"]
    assert placed.select("shard").distinct().count() > 50


def test_shards_are_even_and_few_rows_move(spark):
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.claim_slots(names), sharding.claim_slots(names[:-1])
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.1 * len(before)
    rows = spark.range(1000).union(spark.createDataFrame([(None,)], "id long"))
    placed = sharding.place(rows, F.col("id"), names).collect()
    assert len(placed) == 1001 and all(r.shard == names[before[r.slot]] for r in placed)


def test_address_verdicts(spark):
    urls = {None: "allow", "no address": "allow", "https://A.org": "allow",
            "https://x.Bad.org/es/1": "block", "https://bad.org/en": "allow",
            "http://www.shop.net/a/?utm_source=x#top": "block", "https://shop.net/ab": "allow",
            "https://notbad.org/es/": "allow"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    blocked = spark.createDataFrame([("https://shop.net/a",), (None,)], "url string")
    rules = {"org/": "allow", "bad.org/es/": "block"}
    got = {r.page_id: r for r in url_filter.judge(pages, rules, blocked).collect()}
    assert [got[i].verdict for i in range(len(urls))] == list(urls.values())
    assert got[3].rule == "bad.org/es/" and got[3].host == "x.bad.org" and got[7].rule == "org/"


# A made-up page: only its article is main text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul>
</nav><div class="cookie-notice">We use cookies on this site to make it work for all of you.</div>
<main><article><h1>Big &amp; small</h1><p>First   <b>part</b><br>of the text.<p>Second.
<aside>Also read this other long story about something else entirely.</aside>
<form><label>Your name</label></form></article>
<section id="comments"><p>I liked it very much, thank you for writing this long text.</p></section>
</main><div class="sidebar"><p>Popular posts of this week and last week.</p></div>
<footer>&copy; Site</footer>"""


def test_main_text_of_pages(spark):
    tree = main_text.train(main_text.labelled_blocks(spark))
    assert main_text.main_text(PAGE, tree) == "Big & small\n\nFirst part of the text.\n\nSecond."
    plain = "word " * 60
    soup = f"<div><a href=x>Home</a></div><div>{plain}</div><div><a href=y>Next page</a></div>"
    assert main_text.main_text(soup, tree) == plain.strip()
    divs = ["A title", plain.strip(), "A heading", "Short.", plain.strip()]
    bare = "<div><a href=x>Home</a></div>" + "".join(f"<div>{x}</div>" for x in divs)
    assert main_text.main_text(bare + "<div>All rights reserved</div>", tree) == "\n\n".join(divs)
    named = ('<div class="layout has-sidebar"><div class="widget"><h1>Title</h1>'
             '<article class="post tag-politics tag"><p>Text of it.</p></article></div>'
             '<div class="comment-list"><article class="comment">I agree.</article></div>'
             '<div class="site-footer">All about this site and the people who make it</div></div>')
    assert [block[0] for block in main_text.blocks(named) if not block[3]] == [
        "Title", "Text of it."]
    for start, item in (("select", "<option>A land"), ("nav", "<div>A link"), ("form", "<b>x")):
        page = f"<{start}>{item * 300}</{start}><article><p>Text of it.</article>"
        assert main_text.main_text(page, tree) == "Text of it."
    odd = spark.createDataFrame([(None,), ("",), ("<p",), ("</p></div><b>",)], "html string")
    assert [r[0] for r in odd.select(main_text.extract(F.col("html"), tree)).collect()] == [""] * 4


def test_encoding_in_small_steps(monkeypatch):
    """Long texts are cut, and the machine is made anew within long words, without a trace."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(byte_bpe, "TOGETHER", 50)
    monkeypatch.setattr(byte_bpe, "TRANSITIONS", 200)
    rnd = random.Random(6)
    texts = ODD[1:] + ["".join(rnd.choices("dlmrstv'e é中\n 0.", k=rnd.randint(1, 400))) for _ in range(100)]
    texts += ["".join(rnd.choices("abé中", k=500)) for _ in range(5)]
    for text, ids in zip(texts, byte_bpe.Encoder(ranks).encode_all(texts), strict=True):
        assert ids.tolist() == own.encode_ordinary(text)


@pytest.mark.parametrize("part", ["<", "<a ", "<a b='", "<a b='>", "<!--", "<![CDATA[", "<?", "</a",
                                  "<head><body>", "<p><li>", "<div class=menu>"])
def test_broken_pages_take_time_in_proportion(part):
    # Made up: a megabyte of the same piece of broken markup, which once took hours.
    started = time.process_time()
    found = main_text.blocks("<p>Before the fault</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - started < 30
    assert found[0][0] == "Before the fault"


def test_unclosed_markup_ends_the_page():
    def texts(html):
        return [block[0] for block in main_text.blocks(html)]

    assert texts("<p>one</p><p>two <a href='x") == ["one", "two"]
    assert texts("<p>one</p><!-- two <p>three</p>") == ["one"]
    assert texts("<p>one</p><![if IE]><p>two</p><![endif]>") == ["one", "two"]
    assert texts("<body><p>one</p><head><p>two</p>") == ["one", "two"]
