"""Rows with repeated or missing ids are neither lost, multiplied nor mixed up. All texts and addresses are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import corpus_pipeline
from ownerpack.llm.line_dedup import remove_boilerplate
from ownerpack.llm.personal_data import remove_personal_data
from ownerpack.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(spark, texts, ids):
    return spark.createDataFrame([(i, t, "en", f"s{k}", len(t or "")) for k, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


def test_lines_equal_plain_version(spark):
    rng = random.Random(11)
    pool = [f"line {i}" for i in range(12)] + ["", "  "]
    texts = ["\n".join(rng.choices(pool[:rng.randrange(2, 14)], k=rng.randrange(1, 6))) + rng.choice(["", "\t", "\r"]) for _ in range(60)] + [None]
    ids = [rng.choice([None, 1, 2, k]) for k in range(len(texts))]
    got = Counter((r.doc_id, r.text) for r in remove_boilerplate(rows(spark, texts, ids), 8).collect())
    sites = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            sites[line.strip()].add(k)
    common = {line for line, where in sites.items() if line and len(where) >= 8}
    assert common and sum(got.values()) == len(texts)
    left = Counter(line.strip() for (_, text), n in got.items() for line in (text or "").split("\n") for _ in range(n))
    assert all(left[line] == (1 if line in common else sum(x.strip() == line for t in texts for x in (t or "").split("\n"))) for line in sites if line)


def test_passages_go_from_their_own_rows_only(spark):
    rng = random.Random(12)
    shared, own = ("".join(rng.choices("abcdefgh ", k=n)) for n in (60, 200))
    texts = [shared + "x", "y" + shared, own, None, own[:30]]
    got = Counter((r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(rows(spark, texts, [1, 1, 1, None, None]), 40).collect())
    assert got == Counter([(1, "x"), (1, "y"), (1, own), (None, ""), (None, own[:30])])


def test_personal_data_of_repeated_ids(spark):
    texts = [f"some words before Zorblax u{k % 3}@site.example and after {k}" for k in range(60)] + ["nothing here"] * 40 + ["see Zorblax", None]
    ids = [None, 7] * 51
    alone = {r.doc_id: r.clean_text for r in remove_personal_data(rows(spark, texts, range(len(texts)))).collect()}
    got = Counter((r.doc_id, r.clean_text) for r in remove_personal_data(rows(spark, texts, ids)).collect())
    assert got == Counter((i, alone[k]) for k, i in enumerate(ids))
    assert alone[100] == "see [word]" and "[word] [email]" in alone[0] and alone[101] == ""


def test_stages_keep_every_row_of_odd_ids(spark):
    rng = random.Random(13)
    words = [f"{a}{b}" for a in ("wa", "sto", "li", "hou", "ri") for b in ("ter", "ne", "ght", "se", "ver")]
    good = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    docs = rows(spark, [*good, "short", None], [None, 3, 3, *range(4, 41), None, 3])
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert Counter(r.text for r in kept.collect()) == Counter(good)
    cleaned = corpus_pipeline.boilerplate_lines(spark, docs, "")
    assert cleaned.columns == docs.columns and cleaned.exceptAll(docs).count() == 0 and cleaned.count() == 42
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
