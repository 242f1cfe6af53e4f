"""The n-gram model against a plain version, and its verdict on texts it has not seen."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from ownerpack.llm import perplexity
from ownerpack.llm.perplexity import ORDER, judge_texts


def plain_model(texts):
    """Modified Kneser-Ney over bytes: a function from an n-gram to its probability after its first bytes."""
    counts = {ORDER: Counter(t[i:i + ORDER] for t in texts for i in range(len(t) - ORDER + 1))}
    for k in range(ORDER - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    discounts, contexts = {}, {}
    for k, table in counts.items():
        n = [sum(v == i for v in table.values()) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
        discounts[k] = [0] + [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.1), i + 1) if n[i] else 0.5 for i in range(3)]
        for gram, v in table.items():
            total, saved = contexts.get((k, gram[:-1]), (0, 0))
            contexts[k, gram[:-1]] = total + v, saved + discounts[k][min(v, 3)]

    def chance(gram):
        if not gram:
            return 1 / 256
        k, shorter = len(gram), chance(gram[1:])
        total, saved = contexts.get((k, gram[:-1]), (0, 0))
        n = counts[k][gram]
        return (n - discounts[k][min(n, 3)] + saved * shorter) / total if total else shorter

    return chance


@pytest.mark.parametrize("in_memory", [perplexity.IN_MEMORY, 300, 0])
def test_each_half_is_scored_by_the_other(spark, monkeypatch, in_memory):
    monkeypatch.setattr(perplexity, "IN_MEMORY", in_memory)
    rng = random.Random(21)
    texts = ["".join(rng.choices("abcdé ", weights=[9, 5, 3, 2, 1, 6], k=rng.randrange(3, 120))) for _ in range(30)]
    rows = [(i, t, "en") for i, t in enumerate([*texts, *texts[:9]])]
    got = judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    halves = [[], []]
    for r in got:
        if r.doc_id < len(texts):
            halves[r.digest & 1].append(rows[r.doc_id][1].encode())
    models = [plain_model(half) for half in halves]
    assert all(halves) and len(got) == len(rows)
    for r in got:
        data = rows[r.doc_id][1].encode()
        grams = [data[i:i + ORDER] for i in range(len(data) - ORDER + 1)]
        if grams:
            want = -sum(math.log(models[1 - (r.digest & 1)](g)) for g in grams) / len(grams)
            assert abs(r.log_perplexity - want) < 1e-4, r.doc_id
        else:
            assert r.log_perplexity is None


def test_random_letters_score_worse_than_prose(spark):
    rng = random.Random(22)
    words = [f"{a}{b}" for a in ("wa", "sto", "li", "hou", "ri", "the", "of") for b in ("ter", "ne", "ght", "se", "ver", "")]
    prose = [" ".join(rng.choices(words, k=150)) for _ in range(60)]
    letters = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=900)) for _ in range(4)]
    rows = [(i, t, "en") for i, t in enumerate(prose + letters)]
    got = {r.doc_id: r for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert min(got[i].log_perplexity for i in range(60, 64)) > 2 * max(got[i].log_perplexity for i in range(60))
    assert sorted(i for i in got if not got[i].kept) == [60, 61, 62, 63]
