"""The corpus operators against brute force and round trips, on small tables with odd rows."""

from __future__ import annotations

import base64
import gzip
import os
import random
import re
import zlib
from collections import Counter

import brute
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import (decontamination, line_templates, near_duplicates, packing, quality_rules, secret_scan, sharding,
                          substring_dedup, token_counts, url_filter)
from tillflow.llm.components import connected_components
from tillflow.llm.fm_index import FMIndex

SCHEMA = "doc_id bigint, text string, source string, n_words string, shard string"


def sentence(rng, size):
    return " ".join(rng.choice(WORDS) for _ in range(size))


WORDS = [a + b for a in ("ba", "Ko", "mi", "té", "ru", "zo") for b in ("la", "ne", "ßi", "po", "da.", "fu,", "x1")]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, repeated lines, and empty, NULL and long ones."""
    rng = random.Random(5)
    base = [sentence(rng, 80) + "\n" + sentence(rng, 40) for _ in range(12)]
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in text.split(" ")) for text in base for _ in range(3)]
    shared = sentence(rng, 30)
    mixed = [sentence(rng, 25) + " " + shared + " " + sentence(rng, 25) for _ in range(10)]
    lines = [sentence(rng, 20) + f"\nPosted on day {i} by the editors of this site\n" + sentence(rng, 9) for i in range(12)]
    odd = [None, "", " \n\t ", "one", "two words", "one", "a b c d e", "# | $ % < >\n# | $ % < >", sentence(rng, 30_000)]
    texts = base + base[:3] + near + mixed + lines + odd
    keys = list(range(100, 100 + len(texts)))
    rng.shuffle(keys)
    out = [(key, text, f"s{key % 3}" if key % 7 else None, "other", "other") for key, text in zip(keys, texts, strict=True)]
    return out + [out[0], out[20], (None, base[0], "s1", "other", "other")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return packing.default_tokenizer()


def pairs(rows):
    return [(row[0], row[1]) for row in rows]


def test_quality_measures_match_brute_force(documents, rows):
    got = quality_rules.judge_documents(documents).collect()
    assert Counter((r["doc_id"], *r[1:6]) for r in got) == Counter((key, *brute.measures(text)) for key, text in pairs(rows))
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])


def test_quality_rules_keep_prose_and_reject_symbol_lists(spark):
    rng = random.Random(1)
    prose = "\n".join(sentence(rng, 30) + "." for _ in range(4))
    junk = "\n".join(" | ".join(sentence(rng, 30).split()) for _ in range(4))
    frame = spark.createDataFrame([(1, prose + "\nAll rights reserved."), (2, junk)], "doc_id int, text string")
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(frame).collect()}
    assert got[1]["kept"] and got[1]["clean_text"] == prose
    assert not got[2]["kept"]


def test_template_lines_go_but_for_the_first(documents, rows):
    got = line_templates.drop_repeated_lines(documents).filter("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    texts = dict(pairs(rows))
    holders = sorted(key for key, text in texts.items() if text and "Posted on day" in text)
    left = [r["doc_id"] for r in got if r["text"] and "Posted on day" in r["text"]]
    assert left == holders[:1]
    for r in got:
        if r["doc_id"] in holders[1:]:
            assert r["n_lines_dropped"] == 1 and len(r["text"].split("\n")) == r["n_lines"] - 1
        elif not r["n_lines_dropped"]:
            assert r["text"] == texts[r["doc_id"]]


def test_equal_lines_go_however_short_or_full_of_numbers(spark):
    # Made-up lines.
    repeated = ["Share this article", "Tel 030 1234567 Fax 030 1234568"]
    texts = ["\n".join([f"only here {i}", "", *repeated]) for i in range(9)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(frame).collect()}
    assert got == {0: texts[0]} | {i: f"only here {i}\n" for i in range(1, 9)}


def test_secrets_are_found_through_layers():
    # The credentials here are made up for the test.
    secret = "password: hunter2hunter2"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    twice = base64.b64encode(packed.encode()).decode()
    for hidden in (secret.replace(":", "%3A").replace(" ", "%20"), packed, twice, secret.replace("p", "\\u0070", 1)):
        text = f"é before {hidden} after"
        plain, spans, _ = secret_scan.find_secrets(text)
        assert not plain
        kind, start, end = spans[0]
        assert kind == "assign" and text[start:end].strip() in (hidden, hidden.strip())
    assert secret_scan.find_secrets("token=abc") == ([], [], 0)
    assert secret_scan.find_secrets("") == ([], [], 0)


def test_secrets_are_found_in_wrapped_prefixed_and_large_layers(monkeypatch):
    # The credentials here are made up for the test.
    secret = b"some words before it, password: hunter2hunter2, and others after it to fill a line or two of text"
    noise = random.Random(3).randbytes(150)
    wrapped = [base64.encodebytes(data).decode().strip() for data in (secret, gzip.compress(noise + secret))]
    code = base64.b64encode(secret).decode()
    prefixed = [f"{before}{code}" for before in ("https://x.io/u/", "id_", "ab-", "abc")]
    prefixed.append("https://x.io/u/" + base64.b64encode(zlib.compress(secret * 2)).decode())
    for hidden in [*wrapped, *prefixed, "https://x.io/?q=%FC&password%3Dhunter2hunter2"]:
        text = f"é before {hidden}\nand after"
        _, spans, oversized = secret_scan.find_secrets(text)
        assert {kind for kind, _, _ in spans} == {"assign"} and not oversized
        assert all(text[start:end] in hidden for _, start, end in spans)
    monkeypatch.setattr(secret_scan, "MAX_LAYER_BYTES", 1000)
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 100)
    large = base64.b64encode(gzip.compress(b"." * 1980 + b" password: hunter2hunter2 " + b"." * 3000)).decode()
    assert secret_scan.find_secrets(large) == ([], [("assign", 0, len(large))], 1)


def test_plain_finds_stay_and_rows_are_complete(documents, rows):
    got = secret_scan.scan_documents(documents).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(row[0] for row in rows)
    assert all(set(r["plain"]) <= set(r["spans"]) for r in got)


def test_repeated_passages_match_brute_force(documents, rows):
    got = substring_dedup.drop_repeated_passages(documents).collect()
    assert Counter(map(tuple, got)) == Counter(brute.without_repeated_passages(pairs(rows)))


def test_backward_search_counts_patterns():
    text = np.append(np.random.default_rng(3).integers(1, 5, 500), 0)
    index = FMIndex(text, 5)
    patterns = np.lib.stride_tricks.sliding_window_view(text[:-1], 4)
    low, high = index.search(patterns)
    found = Counter(map(tuple, patterns.tolist()))
    assert (high - low).tolist() == [found[tuple(p)] for p in patterns.tolist()]


def test_benchmark_leaks_match_brute_force(spark, documents, rows):
    words = brute.ALPHANUMERIC.findall(rows[2][1])
    items = [(1, " ".join(words[5:30]).upper()), (2, "two words"), (3, None), (4, "..."), (1, "one"), (5, "not in any text")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.find_contamination(documents, benchmark).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got) == Counter(
        (*r[:3], tuple(r[3])) for r in brute.leaks(pairs(rows), items))


def test_url_rules_and_parts(spark):
    urls = ["https://WWW.Example.com/en/a?b#c", "http://x.example.com/en/", "http://a.org", None, "no address",
            "http://b.net/es/x", "http://com/", "http://example.com"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(frame, url_filter.UrlModel(None, None, url_filter.Training()))
           .collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(len(urls))] == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("x.example.com", "/en/", "example.com/en/", "block"),
        ("a.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("b.net", "/es/x", "net/es/", "block"),
        ("com", "/", "com/", "allow"), ("example.com", "", None, "allow")]


def test_url_trees_are_right_on_held_out_addresses(spark):
    rng = random.Random(2)
    hosts = [(f"{a}-{b}.test", 1.0) for a in ("free", "cheap", "best") for b in ("win", "pay", "gold", "deal")]
    hosts += [(f"{a}{b}.test", 0.0) for a in ("news", "city", "book") for b in ("site", "land", "page", "club")]
    made = [(f"http://{host}/{rng.randrange(10**6)}", bad) for host, bad in hosts for _ in range(30)]
    rng.shuffle(made)
    train, held = (spark.createDataFrame(part, "url string, bad double") for part in (made[:500], made[500:]))
    scored = url_filter.train(train, url_filter.Training(trees=5)).score(held)
    right = scored.select(F.avg(((F.col("bad_probability") >= 0.5) == (F.col("bad") == 1)).cast("int"))).first()[0]
    assert right >= 0.95


def test_suffixes_are_counted_over_all_labelled_addresses(spark):
    # Made-up addresses, each with a suffix of its own; the trees see about a tenth of them.
    made = [(f"http://{'x' * 300}.{i}.{'bad' if i % 2 else 'good'}.test/", float(i % 2)) for i in range(400)]
    model = url_filter.train(spark.createDataFrame(made, "url string, bad double"), url_filter.Training(max_rows=40, trees=2))
    got = {r["url"]: r for r in model.score(spark.createDataFrame([*made, ("http://ab" + "x" * 251 + "y", 0.0)],
                                                                  "url string, bad double")).collect()}
    assert all(got[url]["suffix_bad_share"] == bad and got[url]["suffix_log_count"] > 0 for url, bad in made)
    shares = (1 / 254, 1 / 254, 1 / 254, 251 / 254)
    assert got["http://ab" + "x" * 251 + "y"]["entropy"] == pytest.approx(-sum(p * np.log2(p) for p in shares))


def test_packing_is_a_round_trip_with_full_windows(documents, rows, tokenizer):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer)
    got = packing.pack(documents, tokenizer, window=256).collect()
    ids = {text: encoder.encode(text or "", add_special_tokens=False).ids + [1] for _, text in pairs(rows)}
    texts = dict(pairs(rows))
    by_document = {}
    for r in got:
        found = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert found == ids[texts[r["doc_id"]]][r["start"]:r["start"] + r["length"]]
        by_document[r["doc_id"]] = by_document.get(r["doc_id"], 0) + r["length"]
    copies = Counter(key for key, _ in pairs(rows))
    assert by_document == {key: n * len(ids[texts[key]]) for key, n in copies.items()}
    windows = {}
    for r in got:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for number, parts in windows.items():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        assert sum(n for _, n in parts) == 256 or number == len(windows) - 1


def test_every_window_has_its_share_of_each_source():
    totals = [0, 5000, 8000, 10_000]
    counts = Counter()
    for queue in range(3):
        for sequence, _, _, length in packing.pieces_of(0, totals[queue + 1] - totals[queue], queue, totals, 1000):
            counts[sequence, queue] += length
    assert counts == {(s, q): n for s in range(10) for q, n in enumerate((500, 300, 200))}


def test_small_sources_and_targets_get_their_shares(spark, tokenizer):
    # Made-up texts: 100 sources of eight documents each, too small for a token in every window of 32.
    made = [(100 * k + s, "one two three", f"s{s}") for s in range(100) for k in range(8)]
    frame = spark.createDataFrame(made, "doc_id int, text string, source string")
    got = packing.pack(frame, tokenizer, window=32).filter("start = 0").collect()
    last = max(r["sequence_id"] for r in got) + 1
    counts = Counter((r["doc_id"] % 100, 4 * r["sequence_id"] // last) for r in got)
    assert len(got) == 800 and all(1 <= counts[s, quarter] <= 3 for s in range(100) for quarter in range(4))
    hot = frame.withColumn("source", F.when(F.col("doc_id") < 600, "hot").otherwise("cold"))
    pieces = packing.pack(hot, tokenizer, window=32, shares={"hot": 0.5}).collect()
    filled = Counter()
    for r in pieces:
        filled[r["sequence_id"], r["doc_id"] < 600] += r["length"]
    windows = sum(r["length"] for r in pieces) // 32
    assert all(filled[k, True] == filled[k, False] == 16 for k in range(windows // 2 - 1))
    assert all(filled[k, True] + filled[k, False] == 32 for k in range(windows))


def test_token_counts_match_a_unigram_tokenizer(rows):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    unused = [(f"<0x{i:02X}>", -1e12) for i in range(256)]
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces, *unused], unk_id=0, byte_fallback=True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
    counter = token_counts.UnigramCounter(pieces)
    texts = [text for _, text in pairs(rows) if text] + ["  two  spaces ", "tab\tand\nline", "☃☃ 漢字 \U0001F600", "aaaaaaaab"]
    assert [counter.count(t) for t in texts] == [len(exact.encode(t, add_special_tokens=False).ids) for t in texts]


def test_near_duplicate_groups_match_brute_force(documents, rows):
    got = near_duplicates.near_duplicate_groups(documents).collect()
    assert Counter(tuple(r)[:3] for r in got) == Counter(brute.groups(pairs(rows)))


def test_large_buckets_are_dealt_out_whole(documents, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 3)
    got = near_duplicates.near_duplicate_groups(documents).collect()
    assert Counter(tuple(r)[:3] for r in got) == Counter(brute.groups(pairs(rows)))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501)]
    random.Random(4).shuffle(edges)
    frame = spark.createDataFrame([(b"%04d" % a, b"%04d" % b) for a, b in edges], "a binary, b binary").repartition(7)
    got = {bytes(r["node"]): bytes(r["root"]) for r in connected_components(frame).collect()}
    assert got == {b"%04d" % i: b"0000" for i in range(1, 201)} | {b"0501": b"0500"}


def test_shards_are_even_gapless_and_repeatable(documents, rows):
    got = sharding.shuffled(documents, shards=4, bucket_bytes=20_000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(pairs(rows))
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffled(documents.repartition(5), shards=4, bucket_bytes=20_000).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id int, text string")
    frames = [
        quality_rules.judge_documents(none), line_templates.drop_repeated_lines(none), secret_scan.scan_documents(none),
        substring_dedup.drop_repeated_passages(none), decontamination.find_contamination(none, items),
        packing.pack(none, tokenizer), near_duplicates.near_duplicate_groups(none), sharding.shuffled(none)]
    assert [frame.count() for frame in frames] == [0] * len(frames)
    urls = spark.createDataFrame([], "page_id int, url string")
    assert url_filter.judge_urls(urls, url_filter.train(url_filter.host_word_labels(urls))).count() == 0


def test_checksums_and_word_patterns_agree_with_the_standard_library(spark):
    frame = spark.createDataFrame([("é\x1c a\x0bb",)], "text string")
    row = quality_rules.judge_documents(frame.withColumn("doc_id", F.lit(1))).first()
    assert row["n_words"] == len(re.findall(r"[^\x20\x09-\x0D]+", "é\x1c a\x0bb"))
    assert frame.select(F.crc32(F.col("text").cast("binary"))).first()[0] == zlib.crc32("é\x1c a\x0bb".encode())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_tokenizers_own_ids(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 2000)  # so small that words are forgotten all the time
    encoder = packing.TextEncoder(path)
    rng = random.Random(2)
    for text in ["Hello big World", "don't\u00a0DON'T", " \n\t ", "", "\u00e9e\u0301 12,5% \u4e16\u754c", *[sentence(rng, 60) for _ in range(50)]]:
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_encoder_looks_up_each_word_once_for_many_texts(tokenizer, monkeypatch):
    encoder, looked_up = packing.TextEncoder(tokenizer), []
    word_ids = encoder._word
    monkeypatch.setattr(encoder, "_word", lambda word: looked_up.append(word) or word_ids(word))
    texts = ["The tea, the\ttea", None, "", "tea,\nThe tea"]
    found = [ids.tolist() for ids in encoder.encode_all(pa.array(["left out", *texts])[1:])]
    plain = Tokenizer.from_file(tokenizer)
    assert found == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert sorted(word for word in looked_up if word) == ["The", "tea", "tea,", "the"]
