"""Corpus operators against plain Python on small, odd tables."""

import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorpane.llm import byte_bpe, exact_copies, ngram_join, packing, quality, toxicity, url_rules
from sensorpane.llm.components import connected_components
from sensorpane.llm.words import hashed_words

RANKS = "byte_bpe_50k.tiktoken"
DOCS = "doc_id long, text string, copies long, listed_id long, bands string"


def made_texts(rng, count=120):
    """Invented texts with copies, near copies, odd characters and empty ones."""
    words = [a + b for a in ("ka", "lo", "mi", "ze", "tu", "ön") for b in ("ra", "sen", "dor", "pi", "qu")]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 5, 30, 80]))) for _ in range(count)]
    for k in range(0, count // 2, 3):
        near = texts[k].split()
        near[rng.randrange(len(near))] = "changed"
        texts += [texts[k], " ".join(near), texts[k].upper()]
    return texts + ["", None, None, "   ", " \n\t ", "x" * 300_000, "<|endoftext|> it's 12 'll", "日本語 текст"]


@pytest.fixture(scope="module")
def texts():
    return made_texts(random.Random(3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, 1, 2, "x") for k, t in enumerate(texts)] + [(None, "lost", 1, 2, "x")]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_components(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(k, k + 1) for k in range(300, 330)]
    low = list(range(400))
    for _ in low:
        for a, b in edges:
            low[a] = low[b] = min(low[a], low[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert {r.node: r.component for r in found} == {x: low[x] for x in linked} and len(found) == len(linked)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("digest", [exact_copies.text_digest, lambda text: F.lit(b"same")])
@pytest.mark.parametrize("broadcast_rows", [1_000, 0])
def test_exact_copies(docs, texts, digest, broadcast_rows):
    found = {r.doc_id: r for r in exact_copies.mark_copies(docs, digest, broadcast_rows).collect()}
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(text or "", []).append(k)
    assert len(found) == len(texts) + 1 and found[None].kept and found[None].group_size == 1
    for same in groups.values():
        for k in same:
            assert (found[k].keep_id, found[k].group_size, found[k].kept) == (max(same), len(same), k == max(same))


def test_exact_copies_state_survives_a_restart(spark, docs, scratch_dir):
    feed, folder = f"{scratch_dir}/feed", f"{scratch_dir}/copies"
    texts = docs.where("text IS NOT NULL").selectExpr("unhex(sha2(text, 256)) digest", "1L bytes", "doc_id", "'f' file")
    texts.write.parquet(feed)
    first = exact_copies.update_state(spark, feed, folder).agg({"copies": "sum"}).first()[0]
    texts.selectExpr("digest", "bytes", "doc_id + 1000 doc_id", "file").write.mode("append").parquet(feed)
    again = exact_copies.update_state(spark, feed, folder)
    assert again.agg({"copies": "sum"}).first()[0] == 2 * first
    assert again.where("keep_id < 1000").count() == 0


def gram_set(text, n=5):
    words = re.findall(r"[0-9a-z_\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("block", [512, 3])
def test_near_duplicates_match_brute_force(docs, texts, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block)
    found = {r.doc_id: r for r in ngram_join.link_texts(docs).collect()}
    sets, low = [gram_set(t) for t in texts], list(range(len(texts)))
    links = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    for _ in range(20):
        low = [min([low[i], *(low[j] for j in near)]) for i, near in enumerate(links)]
    assert [found[k].n_links for k in range(len(texts))] == [len(near) for near in links]
    assert [found[k].component_id for k in range(len(texts))] == low
    assert found[None].kept and len(found) == len(texts) + 1


def test_words_end_at_any_punctuation_and_white_space():
    plain = ["say vile now", "a b c", None, "日 本 語 x", "snake_case ön"]
    marked = ["say “vile”\u00a0now…", "a—b！\u3000c", None, "日本語、x", "snake_case\u2028«ön»"]
    (want, ends), (found, bounds) = hashed_words(pa.array(plain)), hashed_words(pa.array(marked))
    assert found.tolist() == want.tolist() and bounds.tolist() == ends.tolist() == [0, 3, 6, 6, 10, 12]


def test_near_copies_without_spaces_are_alike():
    text = "".join(chr(0x4E00 + 7 * k) for k in range(300))
    one, two = ngram_join.gram_sets(pa.array([text, text[:150] + "字" + text[151:]]), 5)
    assert len(np.intersect1d(one, two)) > 0.9 * len(np.union1d(one, two))


def test_long_texts_of_large_groups_come_in_small_batches():
    text = " ".join(f"w{k}" for k in range(20_000))
    grams = ngram_join.gram_sets(pa.array([text]), 5)[0]
    places = [{"bucket": bucket, "band": 0, "blocks": 500} for bucket in (1, 2)]
    row = {"text": text, "rep": 7, "set_id": ngram_join._set_id(grams), "copies": 1, "bands": [1, 2], "places": places}
    found = set()
    for batch in ngram_join._members(iter([pa.RecordBatch.from_pylist([row])]), 5):
        assert batch.nbytes < 1 << 26 and set(batch.column("grams").to_pylist()) == {grams.tobytes()}
        found |= {(r["bucket"], r["left"] + r["right"]) for r in batch.select(["bucket", "left", "right"]).to_pylist()}
    assert len(found) == 1000


@pytest.mark.parametrize("drop", [exact_copies.drop_copies, ngram_join.keep_one_of_each_group])
def test_repeated_identifiers_lose_no_text(spark, drop):
    rows = [(1, "only here", "a"), (1, "twice", "b"), (2, "twice", "b"), (0, "twice", "b"), (3, "whole row", "c"), (3, "whole row", "c"), (None, "x", "d")]
    found = drop(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert found.columns == ["doc_id", "text", "source"]
    assert sorted((r.text, r.source) for r in found.collect()) == [("only here", "a"), ("twice", "b"), ("whole row", "c"), ("x", "d")]


def test_packing_and_encoding(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    want = {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    ids = byte_bpe.encode_documents(docs, ranks)
    for row in ids.select("doc_id", "ids", byte_bpe.decoded(ids["ids"], ranks).alias("decoded")).collect():
        if row.doc_id is not None:
            assert np.frombuffer(row.ids, "<u4").tolist() == want[row.doc_id]
            assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()

    pieces = packing.pack_documents(docs, ranks, length=64).orderBy("sequence_id", "offset").collect()
    place, parts = 0, {}
    for row in pieces:
        assert row.sequence_id * 64 + row.offset == place and len(row.ids) == 4 * row.length
        assert row.start == len(parts.setdefault(row.doc_id, []))
        parts[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        place += row.length
    assert {k: v for k, v in parts.items() if k is not None} == {k: v + [0] for k, v in want.items()}


def test_long_texts_are_cut_safely():
    encoder = byte_bpe.encoding(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))
    text = " ".join(t or "  \n " for t in made_texts(random.Random(8)) if len(t or "") < 999)
    pieces = list(byte_bpe.safe_pieces(text, 50))
    assert len(pieces) > 50 and "".join(pieces) == text
    assert [i for p in pieces for i in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 1_500_000, "it's" + " " * 1_500_000 + "abc  d", "a" + " \n\u3000" * 9000 + ".\t" + "\n" * 12_000 + "\nx"])
def test_long_white_space_is_encoded_whole(text):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    want = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(byte_bpe.encode_text(byte_bpe.read_ranks(os.path.join(folder, RANKS)), text), "<u4").tolist() == want


def test_classifiers_learn_and_survive_odd_rows(spark):
    """Invented texts: 'vile' marks a toxic one, shouting a bad one."""
    rng, rows = random.Random(1), []
    for k in range(900):
        words = rng.choices(["stone", "river", "cloud", "lamp", "green", "over"], k=25) + ["vile"] * (k % 4 == 0)
        rng.shuffle(words)
        text = " ".join(words)
        rows.append((k, text.upper() + "!!" if k % 3 == 0 else text, int(k % 4 == 0), int(k % 3 != 0), None))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int, score string")
    odd = spark.createDataFrame([(5000, None), (None, ""), (5001, "VILE " * 60_000)], "doc_id long, text string")
    for model, label in ((toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")):
        labels = data.select("doc_id", label).union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, label int"))
        found = {r.doc_id: r for r in model(data.select("doc_id", "text", "score").unionByName(odd, True), labels).collect()}
        held = [r for r in rows if found[r[0]].held_out]
        right = sum(found[r[0]].predicted == r[2 if label == "toxic" else 3] for r in held)
        assert len(held) > 200 and right / len(held) > 0.97 and len(found) == len(rows) + 3
        assert all(0 <= r.score <= 1 for r in found.values())
        assert {r.score for r in model(odd, labels.limit(0)).collect()} == {0.5}
    assert toxicity.drop_toxic(data, data.select("doc_id", "toxic")).where("text ILIKE '%vile%'").count() == 0


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_url_rules(spark, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(url_rules, "BROADCAST_BYTES", broadcast_bytes)
    urls = [
        "http://A.Example.net/en/x?q", "https://example.net/fr/", "http://net", "http://notexample.net/en/", "http://example.com/de",
        "http://x.example.com/de/1#a", "http://example.org/fr/a/b//c", "//no", "", None, "http://a.example.net/en/x?q", "http://example.com/design/9",
        "http://" + "a." * 50_000 + "net" + "/b" * 200_000,
    ]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/a/b//", "block"), ("example.com", "/des", "block"), ("com", "/design/9", "allow")]
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls + urls)], "page_id long, url string, verdict string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(found) == 2 * len(urls)
    for k, url in enumerate(urls + urls):
        host, path = re.match(r"(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups("")
        host = host.lower()
        fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        assert (found[k].host, found[k].path, found[k].rule, found[k].verdict) == (host, path, *best[2:])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    for result in (exact_copies.mark_copies(none), ngram_join.link_texts(none), packing.pack_documents(none, ranks)):
        assert result.count() == 0
