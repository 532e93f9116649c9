"""Ranked search, phrases and web archives against plain Python, on small tables with odd rows."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import random

import brute
import numpy as np
import pytest

from tillflow.llm import phrases, search, warc
from tillflow.session import new_work_dir

WORDS = [a + b for a in ("ba", "Ko", "mi", "té", "ru") for b in ("la", "NE", "ßi", "x1")]
SCHEMA = "doc_id bigint, text string, lang string, n string, query string, key string, size string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two languages: common words and phrases, copies, and empty, NULL and long ones."""
    rng = random.Random(3)

    def text(size):
        words = [rng.choice(WORDS[:4 + rng.randrange(16)]) + rng.choice(["", "", "", ".", ", ", "\n"]) for _ in range(size)]
        return " ".join(words) + rng.choice(["", " New York City", " new\tyork city hall", " new york. City"])

    texts = [text(rng.randrange(60)) for _ in range(150)] + [None, "", " \t\n", "?!", text(20_000)]
    texts += texts[:5]
    out = [(key, text, rng.choice(["en", "de", None])) for key, text in enumerate(texts)]
    return out + [out[0], (None, texts[1], "en"), (None, texts[2], "en")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*row, "n", "query", "key", "size") for row in rows], SCHEMA).repartition(3)


# --- search ----------------------------------------------------------------------------------

def test_ranking_matches_brute_force(spark, documents, rows):
    items = [("a", "Bala new york"), ("a", "Bala new york"), ("b", "tété unknown"), (None, rows[3][1]), ("c", None), ("d", ""),
             ("e", "CITY hall city hall " + rows[7][1]), ("e", "hall")]
    queries = spark.createDataFrame([(*item, 1) for item in items], "item_id string, text string, score int")
    got = search.ranked_search(documents, queries)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    want = brute.ranking([row[:2] for row in rows], items)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("short", [0, 0.05, 1])
def test_skipping_finds_the_same_documents_as_adding_up_all_lists(short):
    rng = np.random.default_rng(7)
    for _ in range(200):
        size = int(rng.integers(1, 400))
        lists = []
        for part in rng.random(rng.integers(0, 8)) ** 3:
            listed = np.flatnonzero(rng.random(size) < part)
            lists.append(search.Scored(listed, rng.integers(0, 9, len(listed)) * int(rng.integers(1, 50))))
        total = np.zeros(size, dtype=np.int64)
        for one in lists:
            total[one.documents] += one.scores
        want = [(int(total[i]), i) for i in np.lexsort((np.arange(size), -total))[:5].tolist() if total[i] > 0]
        got = search.best_documents(lists, size, 5, short, stretch=17)
        assert list(zip(got.scores.tolist(), got.documents.tolist(), strict=True)) == want


def test_empty_tables_give_no_ranks(spark, documents):
    queries = spark.createDataFrame([("a", "bala")], "item_id string, text string")
    assert search.ranked_search(documents.limit(0), queries).isEmpty()
    assert search.ranked_search(documents, queries.limit(0)).isEmpty()


# --- phrases ---------------------------------------------------------------------------------

@pytest.mark.parametrize("bits", [60, 8])
def test_phrases_match_brute_force_even_where_fingerprints_collide(documents, rows, bits):
    shape = phrases.Collocations(least=8, top=150, bits=bits)
    got = phrases.collocations(documents, shape)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute.phrases([(text, lang) for _, text, lang in rows], shape.least, shape.covered, shape.top)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_no_documents_have_no_phrases(documents):
    assert phrases.collocations(documents.limit(0)).isEmpty()
    assert phrases.collocations(documents.filter("text is null")).isEmpty()


# --- archives --------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def pages():
    """Made-up pages: repeated, short, empty and NULL ones, and one that looks like a record itself."""
    page = "<html>" + "é" * 60 + "</html>"
    tricky = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" + "x" * 100
    return [(5, "http://a.example/1", page), (3, "http://a.example/2", page), (9, None, page), (4, "http://b\r\nX: y", tricky),
            (8, "", tricky), (1, "u", "short"), (2, "u", "short"), (6, "u", None), (7, "u", ""), (None, "u", page),
            (None, "u", "y" * 200), (10, "u", "z" * 200 + "\n"), (10, "u", "z" * 200 + "\n"), (11, "u", "z" * 200 + "\n")]


def _written(spark, records):
    folder = new_work_dir(spark, "t-archives")
    warc.write_archives(records, folder, dt.datetime(2024, 5, 1))
    return folder


def test_archives_give_back_every_page_and_keep_each_payload_once(spark, pages):
    frame = spark.createDataFrame([(*page, "x", 1) for page in pages],
                                  "page_id int, url string, html string, digest string, size int")
    found = warc.read_archives(spark, _written(spark, warc.page_records(frame)), "int").collect()
    least = {}
    for key, _, html in pages:
        if key is not None:
            least[html] = min(key, least.get(html, key))
    want = []
    for key, url, html in pages:
        data = (html or "").encode()
        again = len(data) >= 100 and least.get(html) not in (None, key)
        want.append((key, url and url.replace("\r", "%0D").replace("\n", "%0A"), None if again else data,
                     hashlib.sha256(data).hexdigest(), len(data), "revisit" if again else "response",
                     least[html] if again else None))
    got = [tuple(bytes(value) if isinstance(value, bytearray) else value for value in row) for row in found]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_archives_can_be_written_again_from_what_was_read(spark, pages):
    frame = spark.createDataFrame(pages, "page_id int, url string, html string")
    first = warc.read_archives(spark, _written(spark, warc.page_records(frame)), "int")
    again = warc.read_archives(spark, _written(spark, first), "int")
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
    # A record with a smaller id and the same payload takes over; revisits follow it.
    more = first.union(warc.page_records(frame.filter("page_id = 5").selectExpr("0 AS page_id", "url", "html")).selectExpr(
        "id", "url", "payload", "digest", "size", "'response'", "NULL"))
    merged = {row["id"]: row for row in warc.read_archives(spark, _written(spark, more), "int").collect()}
    assert merged[0]["type"] == "response"
    assert {merged[key]["refers_to"] for key in (3, 5, 9)} == {0}


def test_an_empty_table_gives_archives_without_records(spark, pages):
    frame = spark.createDataFrame(pages, "page_id int, url string, html string").limit(0)
    assert warc.read_archives(spark, _written(spark, warc.page_records(frame))).isEmpty()


def test_damaged_payloads_are_noticed():
    # A made-up record whose digest is wrong.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:00\r\nWARC-Record-ID: <x>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\nabc"
    with pytest.raises(ValueError, match="differs from its digest"):
        list(warc.records_of(gzip.compress(record % (len(block), block))))
