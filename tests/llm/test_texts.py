"""Operators on single texts and their corpus, against plain Python on small rows.

All addresses and numbers here are made up for the tests.
"""

import collections
import os
import random
import re

from tokenizers import Tokenizer

from ownerpack.llm.bpe import decode, default_vocabulary, encode
from ownerpack.llm.line_dedup import remove_boilerplate
from ownerpack.llm.perplexity import judge_quality
from ownerpack.llm.personal_data import find_personal, remove_personal_data
from ownerpack.llm.repeated_text import remove_repeats

DOCS = "doc_id long, text string, lang string, source string, n long, start string"


def documents(spark, texts, source=lambda i: "s"):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", source(i), i, "x") for i, t in enumerate(texts)], DOCS)


def test_repeats_equal_brute_force(spark):
    rng = random.Random(1)

    def noise(n):
        return "".join(rng.choices("abcdé ", k=n))

    passage, whole = noise(90), noise(150)
    texts = [None, "", "short", "a" * 500, whole, whole, noise(30) + passage + noise(40), passage + noise(20),
             noise(10) + passage[:60] + noise(50) + passage[20:], noise(300), "ab" * 100]
    got = {r.doc_id: r for r in remove_repeats(documents(spark, texts), 40).collect()}
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + 40] for d in data for i in range(len(d) - 39))
    for i, d in enumerate(data):
        gone = {p for s in range(len(d) - 39) if seen[d[s:s + 40]] > 1 for p in range(s, s + 40)}
        assert bytes(got[i].kept) == bytes(b for p, b in enumerate(d) if p not in gone), i
        assert {p for s in got[i].spans for p in range(s.start, s.end)} == gone
        assert all(a.end < b.start for a, b in zip(got[i].spans, got[i].spans[1:]))


def test_boilerplate_stays_once(spark):
    texts = [f"own line {i}\nshared by all \n\nshared by half" if i % 2 else f"own line {i}\nshared by all" for i in range(12)]
    got = {r.doc_id: r for r in remove_boilerplate(documents(spark, [*texts, None, ""], lambda i: f"s{i}"), 10).collect()}
    assert got[0].text == texts[0] and got[2].text == "own line 2"
    assert got[3].text == "own line 3\n\nshared by half" and (got[3].n_lines, got[3].n_removed) == (4, 1)
    assert got[12].text is None and got[12].n_lines == 0 and got[13].text == ""


def test_boilerplate_threshold_is_exact(spark):
    texts = ["on nine sites"] * 9 + ["on ten sites"] * 10 + ["often on one site"] * 30
    rows = remove_boilerplate(documents(spark, texts, lambda i: f"s{i % 9 if i < 9 else i if i < 19 else 0}"), 10).collect()
    assert sorted(r.doc_id for r in rows if r.n_removed) == list(range(10, 19))


def test_tokens_equal_the_tokenizers_library(spark):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\r\n", "\x1c", "\x85", "\xa0", "'s", "'S", "the", "ing", "é", "中", "🙂", "0", "Ⅷ", "$$", "<|endoftext|>", "\x00"]
    texts = [None, "", "x" * 50_000, *("".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(500))]
    library = Tokenizer.from_file(default_vocabulary())
    rows = decode(encode(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.text == library.decode(ids, skip_special_tokens=False)


def test_quality_counts_and_verdict(spark):
    rng = random.Random(4)
    words = "the of and thing other water stone river light house".split()
    good = [" ".join(rng.choices(words, k=200)) + "." for _ in range(60)]
    odd = [None, "", "few words", "a b c " * 40, "tail\n\n \ntail\nx # é |", "".join(rng.choices("qxzjkv ", k=900)),
           " ".join(f"{a}{b}{c}" for a, b, c in zip(*[rng.choices("QXZJ%&$#", k=120) for _ in range(3)]))]
    texts = good + odd
    got = {r.doc_id: r for r in judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(found, found[1:], found[2:]))
        repeated = {p for k in range(len(found) - 2) if windows[tuple(found[k:k + 3])] > 1 for p in range(k, k + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == want, i
        assert got[i].base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
    assert all(got[i].kept == (not got[i].base_failed) for i in range(60))
    assert not got[len(texts) - 1].kept and not got[len(texts) - 2].kept


def test_copies_do_not_narrow_the_band(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("wa", "sto", "li", "hou", "ri") for b in ("ter", "ne", "ght", "se", "ver")]
    own = [" ".join(rng.choices(words, k=200)) for _ in range(41)]
    got = judge_quality(documents(spark, own[:40] + own[40:] * 160)).collect()
    assert not any(r.base_failed for r in got)
    assert [r.doc_id for r in got if not r.kept] == []


def test_personal_data_forms():
    def found(text):
        return [(k, text[a:b]) for k, a, b in find_personal(text.encode())]

    assert found("a@b.co_d@e.fr x@y z@y@w.org @q.de") == [(0, "a@b.co"), (0, "_d@e.fr"), (0, "y@w.org")]
    assert found("1.2.3.4.5.6.7.8 1.2.3.256 01.2.3.004") == [(1, "1.2.3.4"), (1, "5.6.7.8"), (1, "01.2.3.004")]
    assert found("4111 1111-1111 1111 4111111111111112") == []
    assert found("4111 1111-1111 1111, 4111111111111112") == [(2, "4111 1111-1111 1111")]
    assert found("+49 (30) 1234-567) +1 2") == [(3, "+49 (30) 1234-567")]


def test_words_that_disclose_an_address_are_replaced(spark):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(300)]

    def around(middle):
        return " ".join([*rng.choices(words, k=9), middle, *rng.choices(words, k=9)])

    texts = [around("contact Zorblax é jo@site.example now") for _ in range(8)]
    texts += [around(f"contact u{i}@site.example now") for i in range(40)]
    texts += [around("contact us now") for _ in range(40)] + [None, "", "Zorblax alone"]
    got = {r.doc_id: r for r in remove_personal_data(documents(spark, texts)).collect()}
    assert "contact [word] [word] [email] now" in got[0].clean_text
    assert [s.kind for s in got[0].spans] == ["email", "term", "term"]
    span = got[0].spans[0]
    assert texts[0][span.start:span.end] == "jo@site.example"
    assert got[20].clean_text == re.sub(r"u\d+@site.example", "[email]", texts[20])
    assert got[60].clean_text == texts[60] and got[90].clean_text == "[word] alone" and got[88].clean_text == ""


def test_words_by_rare_addresses_are_replaced(spark):
    rng = random.Random(10)
    words = [f"word{i}" for i in range(300)]

    def around(middle):
        return " ".join([*rng.choices(words, k=9), middle, *rng.choices(words, k=9)])

    texts = [around(f"write Quillfort u{i}@quill.example now") for i in range(12)]  # no address occurs twice
    texts += [around("write Dromwick jo@other.example now") for _ in range(3)]
    texts += [around("write us now") for _ in range(185)] + [around("write Onceling al@third.example now")]
    got = {r.doc_id: r.clean_text for r in remove_personal_data(documents(spark, texts)).collect()}
    assert all("write [word] [email] now" in got[i] for i in range(15))
    assert got[100] == texts[100] and "write Onceling [email] now" in got[200]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    for operator in (remove_repeats, remove_boilerplate, judge_quality, remove_personal_data, encode):
        assert operator(empty).collect() == []
    assert os.path.exists(default_vocabulary())
