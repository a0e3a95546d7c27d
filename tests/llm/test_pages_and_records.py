"""Web archives, main text, chat records and licence notices. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import json
import time

import pytest
from pyspark.sql import functions as F

from streamtally.llm import chat, licenses, main_text, warc

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><script>var t="</p>";</script>
<div class="cookie-notice">We use cookies, yes, a lot of them, sure.</div><div class=ad>Buy, buy, buy</div>
%s<div id="comments"><p>Nice, really nice, so nice, very nice, thanks, bye</div><form><p>Name, mail</form><footer>&copy; me</footer></body></html>"""


@pytest.mark.parametrize("article, text", [
    ("<article><h1>A &amp; B</h1><p><b>One,\n two<br>three<p>Four</article>", "A & B\nOne, two three\nFour"),
    ("<div class=wrap><h2>T</h2><div><p>One, two, three and more</p><ul><li>a<li>b</ul>tail</div></div>", "T\nOne, two, three and more\na\nb\ntail"),
    ("<main><p>x<!-- <p>no --></p></main>", "x"),
    ("", ""),
])
def test_article_without_its_surroundings(article, text):
    assert main_text.main_text(PAGE % article) == text


PROSE = "<p>The results hold for every sample, as the long series of trials in the second part shows, and they agree with theory.</p>"


@pytest.mark.parametrize("page, paragraphs", [
    (PAGE % f'<article class="post category-social tag-search">{PROSE * 3}</article>', 3),
    (PAGE % f'<article><section id="methods">{PROSE * 4}</section><section id="discussion">{PROSE * 2}</section></article>', 6),
    (f'<body><form id="page"><div id="menu"><a href=/>Home</a></div><div>{PROSE * 3}</div><form class="search">Go</form></form></body>', 3),
    (PAGE % f'<article>{PROSE * 3}<div class="share">Share it, like it</div><section class="related"><a href=/>More</a></section></article>', 3),
])
def test_names_and_forms_alone_cut_no_article(page, paragraphs):
    assert main_text.main_text(page).split("\n") == [PROSE[3:-4]] * paragraphs


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "text, only <"), (3, "u", "text, only <"), (None, None, "<p>" * 3000 + "x")]
    df = spark.createDataFrame([(*r, 7) for r in rows], "page_id long, url string, html string, n_chars int")
    assert sorted((r.text, r.n_chars) for r in main_text.extract(df).collect()) == [("", 0), ("", 0), ("text, only <", 12), ("text, only <", 12), ("x", 1)]


def test_archives_read_back(spark):
    long = "é\r\n\r\n" * 40
    rows = [(4, "http://a.b.com/x?q=1", long), (2, "https://A.b.com:8080", long), (3, None, None), (None, "bad\r\nX: y", long), (5, "http://[bad", "s"), (6, "http://A.b.com/x?q=1", "s"), (2, "z", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = warc.write_archives(pages)
    index = warc.build_index(captures)
    got = warc.read_records(warc.all_captures(index)).collect()
    size, digest = len(long.encode()), hashlib.sha256(long.encode()).hexdigest()
    assert sorted(tuple(r) for r in got if r.payload_bytes == size and r.page_id) == [
        (2, size, digest, "response", None), (2, size, digest, "response", None), (4, size, digest, "revisit", 2),
    ]
    assert len(got) == len(rows)
    found = warc.read_records(warc.find_captures(index, ["http://a.b.com/x?q=1", "http://none.org"])).collect()
    assert sorted(r.page_id for r in found) == [4, 6]
    assert warc.find_captures(index, []).count() == 0
    assert warc.read_records(warc.all_captures(warc.build_index(warc.write_archives(pages.limit(0))))).count() == 0
    place = captures.where("page_id = 5").first()
    with open(place.archive.removeprefix("file:"), "rb") as file:
        file.seek(place.offset)
        assert gzip.decompress(file.read(place.length)).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_search_for_many_urls_equals_a_full_scan(spark, monkeypatch):
    """A third of the captures share one URL, which then fills several blocks and shelves."""
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 50)
    urls = [None if i % 50 == 1 else "http://hot.org/" if i % 3 == 0 else f"http://h{i % 7}.org/p{i % 400}" for i in range(3000)]
    made = [(warc.url_key(url), i, "a", i, 1) for i, url in enumerate(urls)]
    index = warc.build_index(spark.createDataFrame(made, warc.CAPTURE).repartition(3))
    assert index.select("shelf").distinct().count() > 1 and index.count() >= 60
    for wanted in (urls, urls[:40] + ["http://none.org", "zzz", ""], [None], []):
        keys = {warc.url_key(url) for url in wanted}
        found = warc.find_all_captures(index, spark.createDataFrame([(url,) for url in wanted], "url string")).collect()
        assert sorted(tuple(r) for r in found) == sorted(row for row in made if row[0] in keys)


def test_archived_pages_equal_their_definition(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "html").collect()
    payloads = {p.page_id: (p.html or "").encode() for p in pages}
    first = {}
    for page_id in sorted(payloads):
        first.setdefault(payloads[page_id], page_id)
    want = set()
    for page_id, payload in payloads.items():
        again = len(payload) >= 100 and first[payload] != page_id
        digest = hashlib.sha256(payload).hexdigest()
        want.add((page_id, len(payload), digest, "revisit" if again else "response", first[payload] if again else None))
    got = [tuple(r) for r in warc.archived_pages(spark, sf0001).collect()]
    assert len(got) == len(pages) and set(got) == want


@pytest.mark.parametrize("url, key", [
    ("http://www.a.org/p?x=1#f", "org,a,www)/p?x=1"), ("https://A.org:443", "org,a)/"), ("ftp://a.org:21/", "org,a:21)/"), (None, ""), ("no url", "no url"),
])
def test_url_keys(url, key):
    assert warc.url_key(url) == key


RECORDS = [
    ({"prompt": "a", "completion": "b"}, [("user", "a"), ("assistant", "b")]),
    ({"instruction": "do", "input": None, "output": "y"}, [("user", "do"), ("assistant", "y")]),
    ({"instruction": "do", "input": "x", "output": "y"}, [("user", "do\n\nx"), ("assistant", "y")]),
    ({"prompt": "q", "response": "r", "system": "s"}, [("system", "s"), ("user", "q"), ("assistant", "r")]),
    ({"messages": [{"role": "tool", "content": "[/ROLE] \\ [\\/INST]"}, {"role": "assistant", "content": "</s><\\s> <\\\\s>[TEXT]"}]},
     [("tool", "[/ROLE] \\ [\\/INST]"), ("assistant", "</s><\\s> <\\\\s>[TEXT]")]),
    ({"conversations": [{"from": "human", "value": None}, {"from": "gpt", "value": "g"}]}, [("user", ""), ("assistant", "g")]),
]


def test_layouts_become_turns_and_read_back(spark):
    rows = [(i, json.dumps(record)) for i, (record, _) in enumerate(RECORDS)] + [(99, '{"what": 1}')]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "id long, json string"), F.col("id"), F.parse_json("json"))
    assert [r.conversation for r in turns.where("layout is null").collect()] == ["99"]
    whole = chat.format_turns(turns.where("layout is not null"))
    back = whole.select("conversation", chat.read_turns(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {int(r.conversation): r for r in back.collect()}
    for i, (_, want) in enumerate(RECORDS):
        assert [tuple(t) for t in got[i].turns] == want
        assert got[i].loss == "".join(text for role, text in want if role == "assistant")


def test_digests_of_turn_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, None, None), (2, 0, "user", "x"), (2, 0, "user", "x")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].n_turns, got[1].turns_sha256, got[1].loss_chars) == (2, hashlib.sha256(b"\n\nassistant\nb\n").hexdigest(), 1)
    assert (got[2].n_turns, got[2].loss_chars) == (2, 0)


def test_licences(spark):
    texts = [
        None, "", "a b", "The MIT License. See the mit-license", "Licensed under the Apache License, Version 2.0.", "submit license",
        "under the terms of the GNU General Public License as published by the Free Software Foundation", "All rights reserved.", "license " * 3000,
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = [tuple(r)[1:7] for r in licenses.scan(df).orderBy("doc_id").collect()]
    assert got == [
        (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (2, 0, None, None, "", ""), (7, 2, 1, 5, "mit", "mit"),
        (8, 1, 3, 3, "apache", "apache,apache-2.0"), (2, 0, None, None, "", ""), (16, 1, 6, 6, "gpl", "gpl"),
        (3, 0, None, None, "", "all-rights-reserved"), (3000, 0, None, None, "", ""),
    ]
    assert licenses.scan(df.limit(0)).count() == 0


def test_every_notice_of_one_document_is_found(spark):
    text = " x ".join(notice for _, notice, _ in licenses.TEMPLATES)
    found = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.labels == ",".join(sorted({label for label, _, _ in licenses.TEMPLATES} | {"apache"}))


# Made-up article and reader comments of equal length.
ARTICLE, COMMENTS = PROSE * 2, PROSE.replace("<p>", "<p>Reader: ") * 9


@pytest.mark.parametrize("page", [
    f'<article>{ARTICLE}<section id="comments">{COMMENTS}</section></article>',
    f'<article>{ARTICLE}<section class="newsletter"><p>Get our letter, free, weekly, and more.</p></section></article>',
    f'<article>{ARTICLE}</article><div class="comments-area">{COMMENTS}</div>',
    f'<div id="post">{ARTICLE}</div><ol class="comment-list"><li><article class="comment">{COMMENTS}</article></li></ol>',
    f'<div class="page comments-open category-newsletter"><article class="post tag-comments">{ARTICLE}</article></div>',
    f'<div class="comments"><article>{ARTICLE}</article></div>',
])
def test_reader_comments_and_notices_are_left_out(page):
    assert main_text.main_text(f"<html><body>{page}</body></html>").split("\n") == [PROSE[3:-4]] * 2


@pytest.mark.parametrize("unit", ["<a ", "<div>", "<p><b>", "</i>", "<li><div>", "<!-- ", "<td>x"])
def test_long_broken_pages_take_seconds(unit):
    began = time.monotonic()
    main_text.main_text(f"<p>{PROSE}</p>" + unit * (1_000_000 // len(unit)))
    assert time.monotonic() - began < 30


def test_every_key_phrase_holds_an_anchor(spark):
    texts = [(" -- ".join(keys[0].upper().split()),) for _, _, keys in licenses.TEMPLATES] + [("This text is CC BY-SA 4.0 and free.",)]
    found = licenses.tokens(spark.createDataFrame(texts, "text string"))
    assert found.where("words IS NULL").count() == 0


def test_weights_count_every_document(spark):
    texts = [("free software",)] * 3 + [("All rights reserved",), (None,)]
    weights = licenses.word_weights(licenses.tokens(spark.createDataFrame(texts, "text string")))
    assert weights["software"] < weights["reserved"] < weights["mozilla"]
