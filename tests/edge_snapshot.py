"""A tiny hand-built snapshot whose rows hit each export rule once.

All names, addresses and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ownerpack.config import ASSET_URL_PREFIX as H
from ownerpack.sources.snapshot import Snapshot


def ts(text):
    if text is None:
        return None
    value = dt.datetime.fromisoformat(text)
    return value.replace(tzinfo=dt.timezone.utc)


USERS = [("u1", "ada", "ada@example.com", None), ("u2", "bo", None, None),
         ("u3", "cy", None, "cy@example.org"), ("u4", "di", None, None)]
POOLS = [("p1", "u1", "Algebra"), ("p2", "u2", "Sets"), ("p3", "u3", "No drafts"),
         ("p9", "u9", "Orphan")]
ITEMS = [("i1", "p1", "2023-10-01"), ("i2", "p1", "2023-10-01 00:00:01"),
         ("i3", "p2", "2024-01-01"), ("i4", "p2", "2024-01-01"),
         ("i5", "p3", "2022-01-01"), ("i6", "p3", "2022-01-01"), ("i7", "p3", "2022-01-01"),
         ("i8", "p9", "2024-01-01"), ("i9", "p9", "2024-01-01"), ("i10", "p9", "2024-01-01")]
CHALLENGES = [("c1", "u1", "Quiz", "ASSESSMENT"), ("c2", "u1", "Stream", "LIVE"),
              ("c3", "u1", "Misc", None), ("c4", "u1", "Clip", "VIDEO")]
PLACEMENTS = [("c1", "r1", "2022-01-01"), ("c1", "r1", "2022-01-01"),
              ("c2", "r404", "2024-01-01"), ("c3", "r2", None), ("c4", "r405", "2022-01-01")]
REVISIONS = [("r1", "i1", "One", f"{H}a-1.png {H}a-1.png", None),
             ("r2", None, "Two", f"{H}clip-2.mp4", ""),
             ("r3", "i2", "Three", "plain", f"{H}_b-3.png"),
             ("r4", "i2", f"{H}zero-4.gif", "plain", "x"),
             ("r5", "i3", "Five", "plain", None)]
TAGS = [("t1", "algebra", "p1"), ("t2", None, "p1"), ("t3", "algebra", "p2")]
MAPPINGS = [("r1", "t1"), ("r1", "t3"), ("r2", "t2"), ("r3", "t404")]
ASSETS = [("a-1.png", b"aaa"), ("clip-2.mp4", b"ccc"), ("_b-3.png", b"bbb"),
          ("zero-4.gif", b"")]


def edge_snapshot(spark, users=USERS) -> Snapshot:
    def df(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    return Snapshot({
        "app_user": df(users, "id string, username string, email string, googleEmail string"),
        "pool": df(POOLS, "id string, ownerId string, title string"),
        "item": df([(a, b, ts(c)) for a, b, c in ITEMS],
                   "id string, poolId string, createdAt timestamp"),
        "challenge": df(CHALLENGES, "id string, ownerId string, title string, renderType string"),
        "challenge_item": df([(a, b, ts(c)) for a, b, c in PLACEMENTS],
                             "challengeId string, itemRevisionId string, createdAt timestamp"),
        "item_revision": df(REVISIONS, "id string, draftItemId string, title string, "
                                       "itemDoc string, explanationDoc string"),
        "item_tag": df(TAGS, "id string, normalizedName string, poolId string"),
        "item_tag_mapping": df(MAPPINGS, "itemRevisionId string, itemTagId string"),
        "assets": df(ASSETS, "file_name string, content binary"),
    })
