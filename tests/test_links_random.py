"""Link extraction in Spark equals a plain regex scan, on generated text."""

from __future__ import annotations

import random
import re
import tempfile

from pyspark.sql import functions as F

from conftest import snapshot_dir
from ownerpack.__main__ import main
from ownerpack.config import ASSET_NAME_PATTERN, ASSET_URL_PREFIX
from ownerpack.functions.links import links_in

PIECES = [ASSET_URL_PREFIX, ASSET_URL_PREFIX, "https://files.itembank-user.example",
          "http://files.itembank-user.example/", "a", "Z", "9", "12", "-", "_", ".", "png",
          "PNG", "mp4", "?w=3", "/", " ", "é", " ", "\"", "\\", "\n", "😀", "-7.", "x-1.gif"]


def _texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_links_equal_python_regex(spark):
    texts = _texts(3000, seed=11)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: list(r["l"]) for r in df.select("i", links_in(F.col("t")).alias("l")).collect()}
    pattern = re.compile(re.escape(ASSET_URL_PREFIX) + ASSET_NAME_PATTERN, re.ASCII)
    for i, text in enumerate(texts):
        assert got[i] == pattern.findall(text), text


def test_command_line_job(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/profiles"
    main(["job", "user_profiles", snapshot_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == \
        spark.read.parquet(out).select("id").distinct().count() > 0
