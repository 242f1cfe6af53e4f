"""Token alignment, periodic runs and fingerprints against plain versions, on small made-up texts."""

from __future__ import annotations

import os
import random
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ownerpack.llm import fingerprints, periodic_runs, queries, token_alignment

TEXTS = [None, "", " ", "a", "don't  stop\n\n now", "naïve café ☕ 漢字", "x" * 3000, "one two one two " * 30, "▁odd mark", "<|endoftext|> and </s>",
         "tab\tand\rline\x0bends\x00", "don't  stop\n\n now"]


def corpus(spark, texts):
    rows = [(None if i == 3 else i, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, links string, row int").repartition(3)


def plain_alignment(texts):
    """Groups and links of every text, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    side_a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    side_a.encode_special_tokens = True
    side_b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    from ownerpack.llm.bpe import byte_letters
    letters = byte_letters()
    found = []
    for text in texts:
        a = side_a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = side_b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in side_a.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(side_b.id_to_piece(i)[3:5], 16)]) if side_b.is_byte(i) else side_b.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            found.append((0, 0, "", []))
            continue
        spans = []
        for ids, parts in ((a, bytes_a), (b, bytes_b)):
            at, side = 0, []
            for i, part in zip(ids, parts):
                side.append((at, at + len(part), i))
                at += len(part)
            spans.append(side)
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        shared = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low < e <= high) for side in spans) for low, high in zip([0, *shared], shared)]
        found.append((len(a), len(b), ";".join(groups), links))
    return found


def test_alignment_equals_plain_version(spark):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice(["the ", "a", "é", " ", "\n", "1", "ing ", "Xy", "'s "]) for _ in range(rng.randrange(60))) for _ in range(40)]
    plain = plain_alignment(texts)
    aligned = token_alignment.align(corpus(spark, texts)).cache()
    got = {r.doc_id: r for r in aligned.collect()}
    scores = {r.doc_id: r for r in token_alignment.score_links(aligned).collect()}
    counts = Counter(link for *_, links in plain for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        row, score = (x[None if i == 3 else i] for x in (got, scores))
        assert (row.n_a, row.n_b, row.groups, row.n_groups) == (n_a, n_b, groups, groups.count("|")), texts[i]
        assert sum(x.n for x in row.links) == len(links) == score.n_links
        assert score.count_sum == sum(counts[x] for x in links)
        assert score.n_best == sum(counts[x] == best[x[1]] for x in links)


def test_alignment_takes_no_step_for_each_new_word():
    with open(token_alignment.default_vocabulary(), encoding="utf-8") as f, open(token_alignment.default_pieces(), "rb") as g:
        aligner = token_alignment.Aligner(f.read(), g.read())

    def calls(n_words):
        seen, texts = [], [" ".join(f"w{i * 7919}" for i in range(n_words))]
        sys.setprofile(lambda _frame, event, _arg: seen.append(event) if event == "call" else None)
        try:
            aligner.align(texts)
        finally:
            sys.setprofile(None)
        return len(seen)

    calls(10)
    assert calls(5000) <= calls(50) + 20


def plain_runs(words):
    """Every maximal run, by trying all periods at all places."""
    n, found = len(words), set()
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and end > start:
                smallest = next(q for q in range(1, period + 1) if all(words[i] == words[i + q] for i in range(start, start + length - q)))
                if smallest == period:
                    found.add((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_plain_version(spark):
    rng = random.Random(7)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a\ta", "a b c " * 400 + "a b"]
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(1, 90):
            phrase = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 9, 13]))]
            words += (phrase * rng.choice([1, 1, 3, 4, 5, 9]))[:rng.randrange(1, 80)]
        texts.append(rng.choice(["  ", "\n", "\t"]).join(words))
    docs = corpus(spark, texts)
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    summary = {r.doc_id: r for r in queries.run_summary(docs).collect()}
    n_found = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        n_found += len(runs)
        key = None if i == 3 else i
        assert [tuple(r) for r in got[key].runs] == runs, text
        dropped = {w for s, n, p in runs for w in range(s + p, s + n)}
        assert got[key].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (summary[key].start, summary[key].length, summary[key].period) == most
        assert summary[key].exponent_milli == (1000 * most[1] // most[2] if runs else None)
    assert n_found > 300


def test_runs_of_an_empty_table(spark):
    empty = corpus(spark, TEXTS).limit(0)
    assert queries.run_summary(empty).count() == 0
    assert token_alignment.score_links(token_alignment.align(empty)).count() == 0
    assert fingerprints.fingerprint_documents(empty).count() == 0


@pytest.fixture(scope="module")
def prose():
    """60 made-up texts of 300 words, common and rare ones."""
    rng = random.Random(3)
    return [" ".join(f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(300)) for _ in range(60)]


def test_fingerprints_follow_the_text(spark, prose):
    words = [t.split() for t in prose]
    small_edit = [" ".join([*w[:150], "unheard", *w[151:]]) for w in words]
    half = [" ".join(w[:150] + v[150:]) for w, v in zip(words, words[1:] + words[:1])]
    texts = [*prose, *small_edit, *half, *prose[:5], None, "", "  ", "never", "never"]
    made = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(made) == len(texts)
    n = len(prose)
    assert all(made[3 * n + i] == made[i] for i in range(5)), "equal texts"
    assert made[3 * n + 5] == made[3 * n + 6] and made[3 * n + 8] == made[3 * n + 9]
    pairs = [(made[i], made[j]) for kind in (n, 2 * n, 1) for i in range(n - 1) for j in [i + kind]]
    alike = [r[0] for r in spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "k int, a string, b string")
             .orderBy("k").select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    near, halved, other = (sum(alike[i:i + n - 1]) / (n - 1) for i in range(0, len(alike), n - 1))
    assert near > 0.9 and 0.2 < halved < 0.7 and other < 0.15
    assert all(0 <= x <= 1 for x in alike)


def test_lexicon_leaves_out_common_and_rare_terms(spark):
    rows = [(i, [1, 2 + i % 20, 100 + i]) for i in range(100)]
    found = fingerprints.lexicon(spark.createDataFrame(rows, "row long, terms array<long>"), most=0.1, least=0.02)
    assert sorted(r.term for r in found.collect()) == list(range(2, 22))
