"""Near-copy operators against brute force on small generated rows."""

import random

import numpy as np
import pytest

from ownerpack.llm import jaccard_join
from ownerpack.llm.components import components
from ownerpack.llm.jaccard_join import similar_texts
from ownerpack.llm.vector_dedup import nearest_cells, similar_vectors


def groups(ids, linked):
    """The smallest id that each id reaches over ``linked`` pairs."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (201, 200), (200, 201)]
    got = dict(map(tuple, components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 61)} | {200: 200, 201: 200}


@pytest.mark.parametrize("chunk", [300, 8_000_000])
def test_similar_texts_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(jaccard_join, "_CHUNK_SHINGLES", chunk)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t ", "one", "ONE", "one two three four five", "x" * 200_000]
    for size in (6, 12, 30, 80, 300):
        for _ in range(6):
            base = [rng.choice(vocabulary) for _ in range(size)]
            for _ in range(5):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 30))):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(rng.choice([" ", "\n"]).join(copy))
    passage = " ".join(vocabulary[:60])  # shared by texts that are not similar
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=80)) for _ in range(20)]
    rows = [(i, t, i, "clash") for i, t in enumerate(texts)] + [(None, "no id", 0, "")]
    got = {r[0]: (r[1], r[2]) for r in similar_texts(
        spark.createDataFrame(rows, "doc_id long, text string, n_shingles long, key string")).collect()}
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(sets, linked)
    assert len(set(want.values())) < len(texts) - 50
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    vectors = [(c + rng.standard_normal(16) * 0.07).tolist() for c in centres for _ in range(6)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)]
    got = {r[0]: tuple(r)[1:] for r in similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = groups(range(len(rows)), [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b])
    links = [*near.sum(axis=1).tolist(), *[0] * len(odd)]
    assert got == {i: (links[i], want[i], want[i] == i) for i in range(len(rows))}


def test_cells_are_the_nearest_lattice_points():
    x = np.random.default_rng(7).uniform(-0.5, 0.5, (300, 8))
    x[:2] = [(.6, .45, .02, .02, .1, .1, .1, .1), (.48, .51, -.02, -.02, .1, .1, .1, .1)]
    near = np.stack(np.meshgrid(*[(-1, 0, 1)] * 8), axis=-1).reshape(-1, 8)
    halves = np.stack(np.meshgrid(*[(-0.5, 0.5)] * 8), axis=-1).reshape(-1, 8)
    for shift, points in ((0, near), (1, halves)):
        points = points[(points - shift / 2).sum(axis=1) % 2 == 0]
        best = np.sort(((x[:, None] - points) ** 2).sum(axis=2), axis=1)[:, :2]
        found = nearest_cells(x, 4)
        found = found[found[:, :, 0] % 2 == shift].reshape(-1, 2, 8) / 2
        assert np.allclose(np.sort(((found - x[:, None]) ** 2).sum(axis=2), axis=1), best)
    first, second = ({tuple(c) for c in cells} for cells in nearest_cells(x[:2], 2).tolist())
    assert first & second


def test_empty_tables(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_repeated_ids_keep_the_links_of_every_text(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(1, " ".join(words[:150])), (2, " ".join(words[200:])), (2, " ".join(words[:149])), (3, " ".join(words[201:]))]
    got = {tuple(r) for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 146, 1), (2, 196, 1), (2, 145, 1), (3, 195, 1)}
