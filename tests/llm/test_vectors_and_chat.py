"""Vector operators against brute force, and chat windows by reading them back."""

import math
import re
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from feedyard.llm import chat, vector_dedup, vector_search
from feedyard.llm.components import components


def vectors(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((40, 16))
    rows = [(i, i % 3, (centres[i % 40] + 0.15 * random.standard_normal(16)).tolist()) for i in range(400)]
    rows += [(400 + i, 1, centres[0].tolist()) for i in range(30)]
    rows += [(500, 1, None), (501, 1, [0.0] * 16), (502, 1, [math.nan] * 16), (503, 1, [None] * 16), (504, None, centres[0].tolist()), (505, 1, [1.0])]
    whole = [r for r in rows if r[0] < 500 or r[0] == 504]
    return spark.createDataFrame(rows, "id long, label int, vector array<double>"), whole


def test_nearest_equals_brute_force(spark):
    df, whole = vectors(spark)
    found = {}
    for row in vector_search.nearest(df, df.where("id % 20 = 0"), count=5, block_rows=100, block_queries=7).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    data, ids = np.array([r[2] for r in whole]), np.array([r[0] for r in whole])
    hits = 0
    for i, query in zip(ids, data):
        if i % 20 == 0:
            scores = (data * query).sum(1)
            best = [int(ids[k]) for k in np.lexsort((ids, -scores)) if ids[k] != i][:5]
            hits += len(set(best) & set(found.pop(int(i))))
    assert not found
    assert hits >= 0.95 * 5 * sum(i % 20 == 0 for i in ids)


def test_near_duplicate_vectors(spark):
    df, whole = vectors(spark)
    data = np.array([r[2] for r in whole])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    labels = np.array([-1 if r[1] is None else r[1] for r in whole])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & (labels[:, None] >= 0)
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(df).collect()}
    assert len(found) == df.count()
    assert sum(found[r[0]].n_links == n for r, n in zip(whole, near.sum(1))) >= 0.98 * len(whole)
    assert all(found[i].n_links == 0 and found[i].kept for i in (500, 501, 502, 503, 504, 505))


def test_links_of_a_dense_cell_take_little_memory():
    random = np.random.default_rng(1)
    rows = (np.ones(64) + 0.05 * random.standard_normal((2000, 64))).tolist() + [[1.0] + [0.0] * 63, [0.0] * 63 + [1.0]]
    cell = pd.DataFrame({"leaf": 1, "first": 0, "second": 0, "own": 0, "id": range(len(rows)), "copies": 2, "vector": rows, "leaves": [[0, 1] if i < 2 else [1] for i in range(len(rows))]})
    tracemalloc.start()
    found = vector_dedup.cell_links(cell, 0.93).set_index("id")
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100e6
    # An earlier leaf has the link between the first two.
    assert found.others.to_dict() == {i: 2 * (1998 if i < 2 else 1999) for i in range(2000)}
    assert set(found.least) == {0}


def test_chain_over_blocks_is_one_component(spark):
    angles = [0.3 * i for i in range(8)]
    rows = [(i, 1, [math.cos(a), math.sin(a)]) for i, a in enumerate(angles)] + [(50, 1, [0.0, -1.0])]
    df = spark.createDataFrame([(i, label, vector, 1) for i, label, vector in rows], "id long, label int, vector array<double>, copies long")
    links = vector_dedup.near_links(df, block_rows=3)
    assert {r.id: r.n for r in links.groupBy("id").agg(F.sum("others").alias("n")).collect()} == {i: 1 if i in (0, 7) else 2 for i in range(8)}
    assert {(r.node, r.component) for r in components(links.select("id", "least")).collect()} == {(i, 0) for i in range(8)}


def test_no_vectors(spark):
    none = spark.createDataFrame([], "id long, label int, vector array<double>")
    assert vector_search.nearest(none, none).count() == 0
    assert vector_dedup.near_duplicates(none).count() == 0


def test_chat_windows_hold_every_turn_once(spark):
    # Turns made up for the test; some hold control strings of chat templates.
    turns = [("system", "Be brief. <|end|>")] + [(("user", "assistant")[i % 2], f"</s>[INST] turn {i} [/INST] \\[n <|turn|>x\n" + "word " * (7 * i % 40)) for i in range(40)]
    rows = [(1, i, role, body) for i, (role, body) in enumerate(turns)] + [(2, None, None, None), (2, 0, "assistant", "a\nb")]
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=120).orderBy("conv_id", "window").collect()
    first = [w for w in windows if w.conv_id == 1]
    assert len(first) > 3
    assert [turn for w in first for turn in chat.read_turns(w.text)] == turns
    assert all(w.text.startswith("<|again|>system\n") for w in first[1:])
    assert all(w.tokens <= 120 or w.over_budget for w in windows)
    loss = [chat.unescape(w.text[s.start:s.end]) for w in first for s in w.loss]
    assert loss == [body for role, body in turns if role == "assistant"]
    assert [turn for w in windows if w.conv_id == 2 for turn in chat.read_turns(w.text)] == [("", ""), ("assistant", "a\nb")]


def test_late_system_turn_leads_later_windows(spark):
    # Turns made up for the test.
    turns = [("user", "hi"), ("system", "Be brief."), ("system", "Be kind.")] + [(("user", "assistant")[i % 2], f"{i} " + "word " * 30) for i in range(20)]
    rows = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(rows, budget=120).orderBy("window").collect()
    assert [turn for w in windows for turn in chat.read_turns(w.text)] == turns
    assert len(windows) > 3 and all(w.tokens <= 120 for w in windows)
    assert all(w.text.startswith("<|again|>system\nBe brief.") and w.text.count("Be brief.") == 1 for w in windows[1:])
    counted = [sum(len(re.findall(r"\w+|[^\w\s]", body)) + 3 for body in re.findall(r"<\|(?:turn|again)\|>\w*\n(.*?)<\|end", w.text, re.DOTALL)) for w in windows]
    assert counted == [w.tokens for w in windows]


def test_digests_count_turns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello")], "conv_id long, turn long, role string, text string")
    row = chat.transcript_digests(chat.chat_windows(rows)).select("n_turns", "loss_chars", F.length("turns_sha256").alias("digits")).first()
    assert tuple(row) == (2, 5, 64)
