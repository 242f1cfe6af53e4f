"""Reject low-quality texts by plain counts and by n-gram perplexity.

The language model works on byte n-grams with modified Kneser-Ney smoothing.
Spark counts the n-grams of every text, by language, and derives all orders and
their probabilities with joins. Every n-gram keeps its own: tasks look those of
the most frequent ones up in a sorted array, and the rest of each text is joined
with the table of the others. A text whose perplexity lies outside the band of
its language is rejected: above it stands gibberish, below it endless repetition.

No text may vouch for itself. Texts are dealt into two halves by their content,
each half has a model of its own, and the texts of one half are scored by that of
the other. Copies fall into the same half and count once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownerpack.llm.shared import join_counted, python_tasks, stored
from ownerpack.llm.texthash import SPACES, Texts, chunks, merged_counts, window_hashes

ORDER = 5
# N-grams that tasks hold in memory at most, 16 bytes each. None of the others is frequent enough to skew a join.
IN_MEMORY = 4_000_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# How far the band reaches beyond the quartiles, in distances between them; labelled texts chose it.
BAND = 3.0
# Least distance between the quartiles that counts; few texts or texts of one origin can score almost alike.
MIN_SPREAD = 0.02
SYMBOLS = b"#*$%&|<>"
# N-grams that a counting task holds before it passes their counts on.
_HELD = 1_000_000


@dataclass(frozen=True)
class Model:
    """Logarithms of the probabilities of all n-grams seen, in the model of either half.

    ``grams`` is a sorted array of the most frequent ones, with a last entry
    above all n-grams; ``logs`` has a row for each half. ``others`` is a table
    of the rest: gram, log0, log1.
    """

    grams: np.ndarray
    logs: np.ndarray
    others: DataFrame


def _grams(texts: Texts, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram as one integer, its text's language in the high bits; and the first of each text, plus the end."""
    data, bounds = texts.data.astype(np.int64), texts.bounds
    n = max(len(data) - ORDER + 1, 0)
    grams = np.zeros(n, np.int64)
    for i in range(ORDER):
        grams = (grams << 8) | data[i:i + n]
    size = np.diff(bounds)
    grams |= np.repeat(language.astype(np.int64) << 8 * ORDER, size)[:n]
    count = np.maximum(size - ORDER + 1, 0)
    text = np.repeat(np.arange(len(size)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return grams[bounds[:-1][text] + step], np.cumsum([0, *count])


def _count_grams(batches):
    """Count n-grams; the lowest bit of the language tells the half."""
    def parts():
        for part in chunks(batches):
            language = part.column("language").to_numpy() * 2 + part.column("half").to_numpy()
            yield np.unique(_grams(Texts(part.column("text")), language)[0], return_counts=True)

    for grams, count in merged_counts(parts(), _HELD):
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(count)], ["gram", "n"])


def _smoothed(counts: DataFrame, order: int, lower: DataFrame | None) -> DataFrame:
    """Modified Kneser-Ney probabilities of one order in both models: language, gram, n0, n1, p0, p1.

    An n-gram that one half lacks has a probability there all the same, from the shorter n-grams.
    """
    found = counts.agg(*[F.count(F.when(F.col(n) == i, 1)) for n in ("n0", "n1") for i in (1, 2, 3, 4)]).first()
    saved = []
    for half, seen in enumerate((found[:4], found[4:])):
        n1, n2, *_ = seen
        y = n1 / (n1 + 2 * n2) if n1 else 0.0
        d1, d2, d3 = (min(max(i + 1 - (i + 2) * y * b / a, 0.1), i + 1) if a else 0.5 for i, (a, b) in enumerate(zip(seen, seen[1:])))
        saved.append(F.expr(f"case n{half} when 0 then 0D when 1 then {d1}D when 2 then {d2}D else {d3}D end"))
    counts = counts.withColumn("context", F.shiftright("gram", 8))
    contexts = counts.groupBy("language", "context").agg(*[
        f(c).alias(f"{name}{half}") for half in (0, 1) for f, c, name in ((F.sum, f"n{half}", "total"), (F.sum, saved[half], "saved"))])
    joined = counts.join(contexts, ["language", "context"])
    if lower is None:
        backoff = [F.lit(1 / 256)] * 2
    else:
        joined = joined.withColumn("shorter", F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1)).join(
            lower.select("language", F.col("gram").alias("shorter"), F.col("p0").alias("q0"), F.col("p1").alias("q1")), ["language", "shorter"])
        backoff = [F.col("q0"), F.col("q1")]
    return joined.select("language", "gram", "n0", "n1", *[
        F.when(F.col(f"total{h}") > 0, (F.col(f"n{h}") - saved[h] + F.col(f"saved{h}") * backoff[h]) / F.col(f"total{h}"))
        .otherwise(backoff[h]).alias(f"p{h}") for h in (0, 1)])


def train(texts: DataFrame) -> Model:
    """Count texts (text, language, half) and return the models of both halves."""
    half = F.shiftright("gram", 8 * ORDER).bitwiseAND(1)
    counts = stored(texts.select("text", "language", "half").mapInArrow(_count_grams, "gram long, n long")
                    .groupBy(F.shiftright("gram", 8 * ORDER + 1).alias("language"), F.col("gram").bitwiseAND((1 << 8 * ORDER) - 1).alias("gram"))
                    .agg(*[F.sum(F.when(half == h, F.col("n")).otherwise(0)).alias(f"n{h}") for h in (0, 1)]), "grams")
    orders = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):  # below the top, an n-gram counts the bytes seen before it
        orders[order] = stored(orders[order + 1].groupBy("language", F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram"))
                               .agg(*[F.count_if(F.col(n) > 0).alias(n) for n in ("n0", "n1")]), f"grams{order}")
    found = None
    for order in range(1, ORDER + 1):
        found = _smoothed(orders[order], order, found)
    table = stored(found.select(F.shiftleft("language", 8 * ORDER).bitwiseOR(F.col("gram")).alias("gram"),
                                *[F.log(f"p{h}").cast("float").alias(f"log{h}") for h in (0, 1)],
                                F.length(F.bin(F.col("n0") + F.col("n1"))).alias("bits")), "model")
    least, size = 64, 0  # the smallest count, in binary digits, of an n-gram held in memory
    for bits, n in sorted(table.groupBy("bits").count().collect(), reverse=True):
        size += n
        if size > IN_MEMORY:
            break
        least = bits
    frequent = table.filter(F.col("bits") >= least).select("gram", "log0", "log1").toArrow()
    grams, *logs = (column.to_numpy() for column in frequent.columns)
    order = np.argsort(grams)
    return Model(np.append(grams[order], np.iinfo(np.int64).max), np.array([np.append(log[order], np.float32(0)) for log in logs]),
                 table.filter(F.col("bits") < least).select("gram", "log0", "log1"))


def _duplicates(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def _repeat_words(windows: np.ndarray) -> int:
    """Words in windows of three words whose hash occurs twice or more."""
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(windows) + 2, bool)
    for at in (order[1:][same], order[:-1][same]):
        for i in range(3):
            covered[at + i] = True
    return int(covered.sum())


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Plain counts of each text: words, their code points, symbols, repeated lines and words."""
    words, first = texts.word_hashes(fold_case=False)
    windows = window_hashes(words, 3)
    data, bounds = texts.data, texts.bounds
    at = bounds.tolist()

    def total(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(table[data], dtype=np.int64)))[bounds])

    letters = np.ones(256, bool)
    letters[[*SPACES, *range(0x80, 0xC0)]] = False
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True
    raw = data.tobytes()
    return {
        "n_words": np.diff(first), "word_chars": total(letters), "n_symbols": total(symbols),
        "n_dup_lines": np.array([_duplicates(raw[a:b]) for a, b in zip(at[:-1], at[1:])], np.int64),
        "n_repeat_words": np.array([_repeat_words(windows[a:b - 2]) if b - a > 3 else 0
                                    for a, b in zip(first[:-1].tolist(), first[1:].tolist())], np.int64)}


def prepared(docs: DataFrame) -> DataFrame:
    """Each text with its number, half and language: doc_id, text, lang, digest, language, half, counts.

    ``counts`` is true for one of all copies of a text; only that one goes into the models.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", F.xxhash64("text").alias("digest"))
    languages = stored(docs.select(F.col("lang").alias("name")).distinct()  # one row a language
                       .withColumn("language", F.row_number().over(Window.orderBy("name")).cast("long")), "languages")
    copied = stored(docs.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").select("digest", "first"), "copied")
    return join_counted(join_counted(docs, languages, F.col("lang").eqNullSafe(F.col("name")), "inner").drop("name"), copied, "digest", "left").select(
        "doc_id", "text", "lang", "digest", "language", F.col("digest").bitwiseAND(1).alias("half"),
        F.coalesce(F.col("doc_id") == F.col("first"), F.col("first").isNull()).alias("counts"))


def judge_texts(docs: DataFrame, band: float = BAND) -> DataFrame:
    """As :func:`judge_quality`, with the ``lang`` and ``digest`` (xxhash64) of each text."""
    python_tasks(docs.sparkSession)
    docs = prepared(docs)
    model = train(docs.filter("counts"))
    frequent = docs.sparkSession.sparkContext.broadcast((model.grams, model.logs))

    def score(batches):
        known, logs = frequent.value
        for part in chunks(batches):
            texts = Texts(part.column("text"))
            grams, first = _grams(texts, part.column("language").to_numpy())
            where = np.searchsorted(known, grams)
            other = known[where] != grams
            judge = np.repeat(1 - part.column("half").to_numpy(), np.diff(first))
            sums = np.concatenate(([0.0], np.cumsum(np.where(other, 0, logs[judge, where]), dtype=np.float64)))
            others = np.concatenate(([0], np.cumsum(other)))[first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), *map(pa.array, text_counts(texts).values()),
                 pa.array(np.diff(first)), pa.array(np.diff(sums[first])), pa.ListArray.from_arrays(others, grams[other])],
                [*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_grams", "log", "others"])

    kept = ["doc_id", "lang", "digest", "language", "half"]
    counted = stored(docs.select(*kept, "text").mapInArrow(
        score, "doc_id long, lang string, digest long, language long, half long, n_words long, word_chars long, n_symbols long, "
               "n_dup_lines long, n_repeat_words long, n_grams long, log double, others array<long>")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("base_failed", F.expr(
            f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")), "counted")
    frequent.destroy()
    rest = stored(counted.select("row", "half", F.explode("others").alias("gram")).join(model.others, "gram")
                  .groupBy("row").agg(F.sum(F.expr("if(half = 0, log1, log0)")).alias("rest")), "rest")
    scored = join_counted(counted.drop("others"), rest, "row", "left").withColumn(
        "log_perplexity", F.expr("case when n_grams > 0 then -(log + coalesce(rest, 0)) / n_grams end"))
    reach = band * F.greatest(F.expr("q[1] - q[0]"), F.lit(MIN_SPREAD))
    bands = stored(scored.filter("not base_failed").groupBy("language", "half", "digest")
                   .agg(F.min("log_perplexity").alias("log_perplexity")).groupBy("language", "half")
                   .agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q"))
                   .select("language", "half", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high")), "bands")
    return (join_counted(scored, bands, ["language", "half"], "left")
            .withColumn("kept", F.expr("not base_failed and coalesce(log_perplexity between low and high, true)"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "log_perplexity", "lang", "digest"))


def judge_quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Judge every text: doc_id, its counts, base_failed, kept, log_perplexity.

    A text fails the base rules with fewer than 50 words or when more than half
    of its words stand in repeated windows of three words. The band of a
    language reaches ``band`` interquartile distances beyond the quartiles of
    the log-perplexities of its texts that pass the base rules. Each half of the
    texts has its own band, as its scores come from its own model. Copies of a
    text count once there, however many they are.

    A null text counts as empty. Null languages form a language of their own.
    Texts shorter than an n-gram have a null perplexity and fail the base
    rules. Every input row gives one row, whatever its id; other columns are ignored.
    """
    return judge_texts(docs, band).drop("lang", "digest")
