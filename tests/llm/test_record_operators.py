"""Vectors, web captures and tool calls against plain Python."""

import json
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from sensorpane.llm import embedding_groups
from sensorpane.llm.embedding_groups import link_vectors
from sensorpane.llm.revisits import resolve_revisits
from sensorpane.llm.tool_chats import format_tool_chats, violations


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 10))
    vectors = np.concatenate([base, base[:30] + rng.normal(size=(30, 10)) * 0.05, base[:20], base[:20] * 3])
    rows = [(k, v.tolist(), k % 30 % 3) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 10, [1.0, None], [float("nan")] * 10, [float("inf")] * 10, vectors[0].tolist() + [0.0]]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None), (None, vectors[0].tolist(), 0)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    by_id = {r.vec_id: r for r in found}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    links = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    low = np.arange(len(vectors))
    for _ in low:
        low = np.minimum(low, np.where(links, low, 10**6).min(1))
    assert len(found) == len(rows) and links.any()
    assert [by_id[k].n_links for k in range(len(vectors))] == links.sum(1).tolist()
    assert [by_id[k].component_id for k in range(len(vectors))] == low.tolist()
    assert all(by_id[k].n_links == 0 and by_id[k].kept for k in (*range(1000, 1000 + len(odd)), 2000))


def test_links_of_correlated_vectors_are_found_and_counted_on_both_sides(spark, monkeypatch):
    """Pairs just above the threshold, which differ as the vectors themselves do."""
    monkeypatch.setattr(embedding_groups, "VECTORS_PER_CELL", 8)
    rng, scale = np.random.default_rng(3), np.arange(1, 97) ** -0.7
    base = rng.normal(size=(1500, 96)) * scale
    base /= np.linalg.norm(base, axis=1)[:, None]
    aside = rng.normal(size=base.shape) * scale
    aside -= (aside * base).sum(1)[:, None] * base
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    vectors = np.concatenate([base, 0.981 * base + (1 - 0.981**2) ** 0.5 * aside])
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    links = {r.vec_id: r.n_links for r in found}
    wanted = (vectors @ vectors.T >= 0.98 * np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(vectors, axis=1)).sum(1) - 1
    assert sum(links.values()) >= 0.99 * wanted.sum() and all(links[k] <= n for k, n in enumerate(wanted))
    alone = [k for k in range(1500) if wanted[k] == wanted[k + 1500] == 1]
    assert len(alone) > 1000 and all(links[k] == links[k + 1500] for k in alone)


def test_revisits_take_the_latest_earlier_response(spark):
    """Invented captures of two addresses; one has most of them."""
    rng, start, rows = random.Random(4), datetime(2024, 1, 1), []
    for k in range(400):
        full = rng.random() < 0.4
        url = rng.choice(["http://www.Site.example/a", "https://site.example:443/a#x", "http://b.example/"])
        headers = {"ETag": f"W/{k % 3}", "Content-Length": "9", "X-Age": str(k)}
        rows.append((f"r{k:03}", url, start + timedelta(minutes=rng.randrange(300)), "response" if full else "revisit", headers, f"body {k}" if full else None))
    rows += [("n1", None, start, "revisit", None, None), ("n2", "http://b.example/", None, "revisit", {}, None), ("n3", "http://b.example/", start, None, {}, None)]
    schema = "record_id string, url string, captured_at timestamp, record_type string, headers map<string,string>, payload string"
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    site = lambda url: url and "b." in url
    asked = [r for r in rows if r[3] == "revisit"]
    assert len(found) == len(asked) and found["n1"].status == found["n2"].status == "no response"
    for r in asked[:-2]:
        earlier = [(x[2], x[0], x) for x in rows if x[3] == "response" and site(x[1]) == site(r[1]) and x[2] < r[2]]
        got = found[r[0]]
        if not earlier:
            assert got.status == "no response" and got.response_id is None
            continue
        stored = max(earlier)[2]
        same = stored[4]["ETag"] == r[4]["ETag"]
        assert (got.response_id, got.status, got.payload) == (stored[0], "resolved" if same else "changed", stored[5] if same else None)
        assert got.headers["x-age"] == r[4]["X-Age"]


def test_revisits_without_or_with_repeated_identifiers_are_resolved_each(spark):
    """Invented captures of one address."""
    at = lambda hour: datetime(2024, 1, 1, hour)
    rows = [("a", at(1), "response", "one"), ("b", at(3), "response", "two")]
    rows += [(name, at(hour), "revisit", None) for name in (None, "same") for hour in (0, 2, 4)]
    captures = spark.createDataFrame(rows, "record_id string, captured_at timestamp, record_type string, payload string")
    found = resolve_revisits(captures.selectExpr("*", "'http://a.example/' url", "map('ETag', '1') headers")).collect()
    want = {0: ("no response", None), 2: ("resolved", "one"), 4: ("resolved", "two")}
    assert len(found) == 6 and all((r.status, r.payload) == want[r.captured_at.hour] for r in found)


def test_tool_calls_are_linked_and_ordered(spark):
    """Invented chat turns."""
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}, "additionalProperties": False}}
    rows = [
        (1, 0, "user", "hi", None, None, None, None),
        (1, 1, "assistant", None, "late", "add", '{"a": 1}', ["first"]),
        (1, 2, "assistant", None, "first", "add", '{ "a" : 2 }', None),
        (1, 3, "tool", "2", "first", None, None, None),
        (1, 4, "tool", "1", "late", None, None, None),
        (1, 5, "assistant", None, "bad", "add", '{"b": true}', []),
        (1, 6, "tool", "?", "bad", None, None, None),
        (1, 7, "assistant", None, "circle", "add", '{"a": 1}', ["circle"]),
        (1, 8, "tool", "?", "unasked", None, None, None),
        (1, 9, "assistant", None, "open", "add", '{"a": "\\ud800"}', None),
        (2, None, None, None, None, None, None, None),
    ]
    schema = "conv_id long, turn long, role string, text string, call_id string, name string, arguments string, uses array<string>"
    found = format_tool_chats(spark.createDataFrame(rows, schema), schemas).where("conv_id = 1").orderBy("place", "depth", "call_id", "part").collect()
    order = [(r.call_id, r.part) for r in found]
    assert len(found) == 10 and order.index(("first", 0)) < order.index(("late", 0)) < order.index(("late", 1))
    status = {(r.call_id, r.part): r.status for r in found}
    assert status[("late", 0)] == status[("first", 1)] == "ok" and status[("bad", 0)] == "invalid arguments"
    assert status[("circle", 0)] == "no order" and status[("unasked", 1)] == "no call" and status[("open", 0)] == "no result"
    lines = {(r.call_id, r.part): r.line for r in found}
    assert lines[("first", 0)] == '{"arguments":{"a":2},"call":"first","name":"add","role":"assistant"}'
    assert json.loads(lines[("bad", 0)])["errors"] == ["$.a: missing", "$.b: unknown"]


def test_random_call_graphs_keep_their_order_and_lose_nothing(spark):
    """Invented calls that use each other at random, some in circles, unanswered, repeated or without identifier."""
    rng, rows, want = random.Random(6), [], {}
    for conv in range(25):
        ids = [f"c{k}" for k in range(rng.randrange(1, 9))]
        turns = rng.sample(range(100), 2 * len(ids))
        uses = {c: [u for u in ids if u != c and rng.random() < 0.2] + ["unknown"] * (rng.random() < 0.05) for c in ids}
        placed, answered = set(), {c for c in ids if rng.random() < 0.8}
        while more := {c for c in ids if c not in placed and set(uses[c]) <= placed}:
            placed |= more
        for k, c in enumerate(ids):
            rows.append((conv, turns[2 * k], "assistant", None, c, "f", f'{{"x": {k}}}', uses[c]))
            want[conv, c, 0] = ["no order" if c not in placed else "ok" if c in answered else "no result"]
            if c in answered:
                rows.append((conv, turns[2 * k + 1], "tool", "done", c, None, None, None))
                want[conv, c, 1] = ["ok" if c in placed else "no order"]
        rows += [(conv, 200, "assistant", None, None, "f", '{"x": 7}', None), rows[-1]]
        want.setdefault((conv, rows[-1][4], int(rows[-1][5] is None)), []).append("repeated")
        want[conv, None, 0] = ["no identifier"]
        want[conv, "uses"] = {c: uses[c] for c in placed}
    schema = "conv_id long, turn long, role string, text string, call_id string, name string, arguments string, uses array<string>"
    found = format_tool_chats(spark.createDataFrame(rows, schema), {"f": {"properties": {"x": {"type": "integer"}}}}).collect()
    assert len(found) == len(rows)
    status, order = {}, {}
    for place, r in enumerate(sorted(found, key=lambda r: (r.conv_id, r.place, r.depth, r.call_id or "", r.part))):
        status.setdefault((r.conv_id, r.call_id, r.part), []).append(r.status)
        if r.status != "repeated":
            order[r.conv_id, r.call_id, r.part] = place
        if r.part == 0:
            assert json.loads(r.line)["name"] == "f" and "x" in json.loads(r.line)["arguments"]
    assert {k: sorted(v) for k, v in status.items()} == {k: sorted(v) for k, v in want.items() if len(k) == 3}
    for conv in range(25):
        for c, used in want[conv, "uses"].items():
            assert order.get((conv, c, 1), 10**9) > order[conv, c, 0]
            assert all(order[conv, c, 0] > order.get((conv, u, 1), order[conv, u, 0]) for u in used)


def test_schemas_with_unchecked_keywords_are_refused(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string, call_id string, name string, arguments string, uses array<string>")
    assert format_tool_chats(none, {"f": {"title": "F", "items": {"type": "string"}}}).count() == 0
    with pytest.raises(ValueError, match=r"f \$\.a: minimum"):
        format_tool_chats(none, {"f": {"properties": {"a": {"minimum": 1}}}})


def test_schema_violations():
    schema = {"type": "array", "items": {"type": "number", "enum": [1, 2.5]}}
    assert violations([1, 2.5], schema) == []
    assert violations([True, 3, "x"], schema) == ["$[0]: not of type number", "$[1]: not an allowed value", "$[2]: not of type number"]
    assert violations([None, 2.0, 2.5], {"items": {"type": ["integer", "null"]}}) == ["$[2]: not of type integer or null"]
