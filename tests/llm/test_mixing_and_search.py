"""Word budgets, vector search and chat repair against plain versions."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm import chat, mixing, topk

from .conftest import prose


def plain_targets(sizes: dict) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    out, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        if not over:
            return out | {s: weight[s] * level for s in open_}
        out |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        open_ -= over
    return out


def test_budgets_are_spent_exactly(spark, odd_documents):
    more = spark.createDataFrame([(100 + i, prose(i, 40 + i * 7), f"s{i % 4}" if i % 9 else "tiny") for i in range(60)], "doc_id long, text string, source string")
    docs = odd_documents.select("doc_id", "text", "source").unionByName(more)
    rows = mixing.mix_sources(docs.withColumn("s", F.col("source")), ["doc_id", "s"]).collect()
    assert len(rows) == docs.count()
    sizes: dict = {}
    for r in rows:
        sizes[r["s"]] = sizes.get(r["s"], 0) + r["size"]
    want = plain_targets(sizes)
    for source in sizes:
        own = [r for r in rows if r["s"] == source]
        assert own[0]["target"] == pytest.approx(want[source]) and own[0]["source_size"] == sizes[source]
        assert sum(r["taken"] for r in own) == round(own[0]["target"]) and all(r["taken"] <= 3 * r["size"] for r in own)
    again = mixing.mix_sources(docs.repartition(5).withColumn("s", F.col("source")), ["doc_id", "s"]).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mixed_documents_hold_the_words_taken(odd_documents, no_documents):
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    taken = mixing.mix_sources(odd_documents, ["doc_id"]).agg(F.sum("taken")).first()[0]
    assert mixed.agg(F.sum(mixing.word_count())).first()[0] == taken
    assert mixing.mixed_documents(no_documents).count() == 0 and mixing.mix_sources(no_documents, ["doc_id"]).count() == 0


def test_first_words():
    assert mixing.first_words(" a  b\tc ", 2) == " a  b" and mixing.first_words("a", 0) == ""


@pytest.mark.parametrize("block", [8, 4096])
def test_search_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block)
    draw = np.random.default_rng(2)
    values = draw.normal(0, 0.1, (120, 6)).round(1)  # coarse, so that many scores tie
    rows = [(i, list(map(float, v))) for i, v in enumerate(values)] + [(500, [0.0] * 6), (600, [1.0] * 3), (601, [2.0] * 3)]
    odd = [(700, None), (701, [None] * 6), (702, [float("nan")] * 6), (703, [float("inf")] * 6)]
    vectors = topk.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = topk.nearest(vectors, vectors.where("vec_id % 50 = 0"), 10).collect()
    whole = {i: np.floor(1024 * np.float32(v).astype(float)).astype(int) for i, v in rows}
    for query in (0, 50, 100, 500, 600):
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query and len(v) == len(whole[query]))[:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert got == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert topk.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def cheapest(roles: list[str]) -> float:
    """The least cost of a repair by trying every new role for every turn."""
    best = float("inf")
    for way in product(range(3), repeat=len(roles)):
        state, cost = chat.START, 0.0
        for role, to in zip(roles, way):
            number = chat._number(role)
            price = chat.INSERT * len(chat.INSERTS[state, to]) if (state, to) in chat.INSERTS else chat.NEVER
            price = min(price, chat.MERGE) if state == to else price
            cost += price + (0 if number == to else chat.NAME if number == 3 else chat.RELABEL)
            state = to
        best = min(best, cost)
    return best


def test_repairs_cost_the_least_and_are_legal(spark):
    # Turns made up for the test.
    chats = [["user", "assistant"], ["user", "user", "assistant"], ["assistant", "user"], ["user", "system", "user"], ["bot", None, "user", "assistant", "assistant"],
             ["system", "assistant", "assistant", "user", "user", "user"]]
    rows = [(i, t, role, f"text {t}") for i, roles in enumerate(chats) for t, role in enumerate(roles)] + [(None, None, None, None)]
    found = chat.render_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(found) == len(rows)
    for i, roles in enumerate(chats):
        own = sorted((r for r in found if r["conv_id"] == i), key=lambda r: r["turn"])
        text = "".join(r["rendered"] for r in own)
        order = [x.split("|>")[0] for x in text.split("<|") if x.split("|>")[0] in chat.ROLES]
        assert order[0] in ("system", "user") and "system" not in order[1:] and all(a != b for a, b in zip(order, order[1:]))
        assert text.count("<|end|>") == len(order) and all(f"text {t}" in text for t in range(len(roles)))
        cost, state = 0.0, chat.START
        for r in own:
            role, to = chat._number(roles[r["turn"]]), chat.ROLES.index(r["role"])
            cost += chat.STEPS[role][0][state, to]
            state = to
        assert cost == cheapest(roles)


def test_a_conversation_over_many_partitions(spark):
    draw = np.random.default_rng(5)
    rows = [(1, i, str(draw.choice(["user", "assistant", "system", "x"])), "t") for i in range(400)] + [(0, 0, "user", "a"), (2, 0, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")

    def cost() -> float:
        """What the repair of the long conversation cost; repairs that cost the same may differ."""
        total, state = 0.0, chat.START
        own = sorted((r for r in chat.render_chats(turns).collect() if r["conv_id"] == 1), key=lambda r: r["turn"])
        for row, (_, _, role, _) in zip(own, rows):
            to = chat.ROLES.index(row["role"])
            total += chat.STEPS[chat._number(role)][0][state, to]
            state = to
        text = "".join(r["rendered"] for r in own)
        assert text.count("<|end|>") == sum(text.count(f"<|{role}|>") for role in chat.ROLES)
        return total

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        results.append(cost())
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert results[0] == results[1]
    assert chat.render_chats(turns.limit(0)).count() == 0
