"""Corpus audits and whole-document packing against plain Python on small, odd tables."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from sensorpane.llm import byte_bpe, filter_audit, source_divergence, whole_packing

DOCS = "doc_id long, text string, lang string, source string, kept long, letter string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: long and short, copied, shouted, with symbols, foreign letters and none."""
    rng, found = random.Random(4), []
    words = ["stone", "River", "été", "lamp", "ÖL", "日本", "a", "over", "x_y", "it's"]
    for k in range(260):
        text = rng.choice([" ", "\n", "\x0b "]).join(rng.choices(words[: rng.randrange(1, 11)], k=rng.choice([0, 3, 40, 199, 200, 420])))
        text = rng.choice([text, text, text.upper(), text + " #1", " " + text])
        found.append((k, text, rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", None]), 1, "x"))
    found += [(300 + k, row[1], "en", "s1", 1, "x") for k, row in enumerate(found[:60])]
    return found + [(500, None, "en", "s9", 1, "x"), (501, "", "xx", "only", 1, "x"), (None, found[0][1], "en", "s1", 1, "x")]


def faults(rows):
    """Part, failed filters and doc_id of each row."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc_id is not None and first[text] < doc_id,
        }
        yield lang or "", {letter for letter, fails in failed.items() if fails}, doc_id


def test_filter_orders(spark, rows):
    labels = {row[0]: (row[0] % 2, int(row[0] % 5 == 0)) for row in rows[:200]}
    table = spark.createDataFrame([(k, *v, "x") for k, v in labels.items()] + [(None, 1, 1, "x"), (7, None, None, "x")],
                                  "doc_id long, quality int, toxic int, text string")
    cells = filter_audit.count_faults(spark.createDataFrame(rows, DOCS), table)
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_orders(cells, "ABCDE").collect()}
    by_part, every_order = defaultdict(list), Counter()
    for part, failed, doc_id in faults(rows):
        by_part[part].append((failed, *labels.get(doc_id, (0, 0))))
    want = {}
    for part, docs in by_part.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                redundant = sum(letter in d[0] for d in docs) - len(gone)
                left = [d for d in left if letter not in d[0]]
                alone = sum(d[0] == {letter} for d in docs)
                want[part, order, step] = (len(left), len(gone), redundant, alone, sum(d[1] for d in gone), sum(d[2] for d in gone))
                every_order[part, letter] += len(gone)
    assert found.keys() == want.keys() and len(want) == 600 * len(by_part)
    for key, row in found.items():
        assert (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.toxic_lost) == want[key]
        assert row.shapley == every_order[key[0], key[1][key[2] - 1]]


def test_filter_orders_of_very_many_parts(spark):
    """More rows than a recursive query returns without an explicit limit."""
    cells = spark.range(3500).selectExpr("CAST(id AS STRING) part", "CAST(id % 32 AS INT) mask", "1L docs", "0L good", "0L toxic")
    assert filter_audit.audit_orders(cells, "ABCDE").count() == 3500 * 600


@pytest.mark.parametrize("least_docs", [10, 1, 10_000])
def test_source_divergence(spark, rows, least_docs, monkeypatch):
    monkeypatch.setattr(source_divergence, "BYTES_AT_ONCE", 2_000)
    found = source_divergence.compare_sources(spark.createDataFrame(rows, DOCS), least_docs).collect()
    groups, langs, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        docs[lang or ""].update(set(terms))
    want = set()
    for lang in langs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        sources = {source: shares(counts) for (where, source), counts in groups.items() if where == lang}
        usual = shares(langs[lang])
        for source, p in sources.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), item.encode()) for item, q in sources.items() if item != source]
            own = [(-gap(p[t], usual[t]), t.encode()) for t in kept if groups[lang, source][t] and p[t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(own)[:10])):
                want |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    assert {tuple(row) for row in found} == want and len(found) == len(want)


def test_whole_packing(spark, rows):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    ids = {r.doc_id: bytes(r.ids) + bytes(4) for r in byte_bpe.encode_documents(docs, ranks).collect()}
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in whole_packing.pack_whole(docs, ranks, length=256).collect():
        assert len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32
        pieces[row.doc_id][row.piece] = row
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == ids.keys()
    for doc_id, parts in pieces.items():
        parts = [parts[k] for k in range(len(parts))]
        assert b"".join(p.ids for p in parts) == ids[doc_id] and all(p.length == 256 for p in parts[1:])
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert len(parts) == -(-len(ids[doc_id]) // 1024)
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 256
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 1024) + 3


@pytest.mark.parametrize("low, high", [(1, 257), (50, 140), (80, 180), (129, 200)])
def test_plans_use_every_length_and_few_sequences(low, high):
    counts = np.bincount(np.random.default_rng(low).integers(low, high, 5000), minlength=257)
    plan, used = whole_packing.whole_plan(counts), np.zeros(257, int)
    for members, uses in plan.items():
        assert sum(members) <= 256
        np.add.at(used, list(members), uses)
    assert (used == counts).all()
    greedy = whole_packing.best_fit(counts)
    assert sum(plan.values()) <= sum(greedy.values()) * 1.001 + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.count_faults(none, labels), "ABCDE").count() == 0
    assert source_divergence.compare_sources(none).count() == 0
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert whole_packing.pack_whole(none, ranks).count() == 0
