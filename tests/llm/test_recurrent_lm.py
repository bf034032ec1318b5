import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierlake.llm import recurrent_lm as lm


def small_network(seed=1):
    rng = np.random.default_rng(seed)
    net = lm.untrained(rng.integers(1, 50, lm.CLASSES * lm.MEMBERS).astype(float))
    net.to_class += rng.normal(0, 0.3, net.to_class.shape).astype(np.float32)
    net.to_member += rng.normal(0, 0.3, net.to_member.shape).astype(np.float32)
    return net


def test_outputs_form_a_distribution():
    net = small_network()
    states = np.repeat(np.random.default_rng(2).normal(0, 1, (1, lm.HIDDEN)).astype(np.float32), 1024, axis=0)
    assert np.exp(net.log_probability(states, np.arange(1024))).sum() == pytest.approx(1, abs=1e-4)


def test_state_is_carried_through_the_whole_document():
    net, rng = small_network(), np.random.default_rng(3)
    documents = [np.append(rng.integers(0, 1024, n), lm.END) for n in (0, 1, 5, 31, 32, 33, 200, 700)]
    got = lm.likelihoods(net, documents)
    for outputs, total in zip(documents, got):
        state, read, alone = np.zeros((1, lm.HIDDEN), np.float32), np.array([lm.END]), 0.0
        for output in outputs:
            state = net.step(state, read)[0]
            alone += net.log_probability(state, np.array([output]))[0]
            read = np.array([output])
        assert total == pytest.approx(alone, rel=1e-4)


def test_scores_of_a_language_with_order(documents, monkeypatch):
    monkeypatch.setattr(lm, "UPDATES", 150)
    rng = random.Random(4)
    follow = {w: [f"w{(i * 7 + k) % 60}" for k in (1, 2)] for i, w in enumerate(f"w{i}" for i in range(60))}

    def text():
        words = [f"w{rng.randrange(60)}"]
        for _ in range(rng.randrange(10, 80)):
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    rows = [(i, text()) for i in range(400)] + [(500, None), (501, ""), (502, "NEW words w1"), (503, "w1 " * 20_000)]
    training = F.col("doc_id") % 4 != 0
    got = {r.doc_id: r for r in lm.score_documents(documents(rows), training).collect()}
    assert len(got) == len(rows)
    counts, ends = Counter(), 0
    for i, t in rows:
        if i % 4:
            counts.update((t or "").lower().split())
            ends += 1
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    for i, t in rows:
        words = (t or "").lower().split()
        base = sum(math.log10((c + 1) / (total + distinct + 1)) for c in [*(counts[w] for w in words), ends])
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known) == (len(words) + 1, sum(w in counts for w in words) + 1)
        assert got[i].train_tokens == total and got[i].score < 0
    held_out = [r for i, r in got.items() if i % 4 == 0 and i < 400]
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > 0.3


def test_no_training_rows(documents):
    got = lm.score_documents(documents([(1, "a b"), (2, None)]), F.lit(False)).collect()
    assert {(r.doc_id, r.n_known, r.train_tokens, r.base_score) for r in got} == {(1, 0, 0, 0.0), (2, 0, 0, 0.0)}


def test_lanes_grow_with_the_words_alone():
    documents = [np.full(20, 5)] * 2000 + [np.full(1_000_000, 7)]
    outputs, document, first = lm.lanes_of(documents, lm.LANES)
    assert outputs.size < 2.5 * 1_040_000 and first.sum() == 2001
    assert (document >= 0).sum() == 1_040_000


def test_tasks_train_on_a_share_that_grows(spark, documents):
    """Training in all tasks improves a network that knows frequencies only."""
    rng = np.random.default_rng(6)
    rows = [([int(x) for x in (rng.integers(0, 40) + np.arange(300) * 3) % 40 + 100],) for _ in range(600)]
    table = spark.createDataFrame(rows, "outputs array<short>").repartition(4)
    frequency = np.ones(lm.CLASSES * lm.MEMBERS)
    frequency[100:140] += 4500
    before = lm.untrained(frequency)
    after = before
    for _ in range(6):
        after = lm.averaged(after, table, 0.02)
    sample = [np.array(row[0]) for row in rows[:20]]
    assert lm.likelihoods(after, sample).sum() > 0.7 * lm.likelihoods(before, sample).sum()
    assert lm.averaged(before, table.limit(0), 0.01) is before


def test_every_training_document_trains_the_network(documents, monkeypatch):
    seen, mean = [], lm.averaged
    monkeypatch.setattr(lm, "averaged", lambda net, rows, rate: seen.append(rows.count()) or mean(net, rows, rate))
    lm.score_documents(documents([(i, f"word{i % 7} and more") for i in range(90)]), F.col("doc_id") % 3 != 0)
    assert len(seen) == lm.ROUNDS and sum(seen) == 60


def test_training_a_word_costs_little_more_than_predicting_it():
    """CPU time, measured in evaluations of one level of the softmax."""
    rng = np.random.default_rng(8)
    documents = [np.append(rng.integers(65, 1024, 1023), lm.END) for _ in range(256)]
    rows, weights = rng.normal(0, 1, (8192, 32)).astype(np.float32), rng.normal(0, 0.1, (32, 32)).astype(np.float32)

    def seconds(action):
        times = []
        for _ in range(4):
            begin = time.thread_time()
            action()
            times.append(time.thread_time() - begin)
        return min(times)

    level = seconds(lambda: [np.exp(rows @ weights) for _ in range(32)])
    assert seconds(lambda: lm.train(small_network(), documents)) < 28 * level
