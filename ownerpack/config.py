"""Defaults shared by every job.

These values define what the export selects and how it reads links; each is a
parameter of the functions that use it, so a caller can override any of them.
"""

from __future__ import annotations

import datetime as _dt

# Users with strictly more than this many items are selected for export.
SELECTION_THRESHOLD = 10

# Items and placements created strictly after this instant (UTC) are "recent".
RECENT_CUTOFF = "2023-10-01"

# The three challenge render types counted separately in a profile, in the
# order the profile lists them. Comparison is exact: case and blanks matter.
ASSESSMENT = "ASSESSMENT"
LIVE = "LIVE"
VIDEO = "VIDEO"
COUNTED_RENDER_TYPES = (ASSESSMENT, LIVE, VIDEO)

# Host prefix of uploaded images; 36 characters including scheme and slash.
ASSET_URL_PREFIX = "https://files.itembank-user.example/"

# After the prefix, a link names a file as: one or more ASCII letters, digits,
# '_' or '-', then '-', ASCII digits, '.', ASCII letters. The match is not
# anchored at the end, so 'clip-2.mp4' yields 'clip-2.mp'.
ASSET_NAME_PATTERN = r"[A-Za-z0-9_-]+-[0-9]+\.[A-Za-z]+"

# Deflate level of the per-user archives.
ZIP_LEVEL = 9

# A single items.json value or archive cannot exceed what one Spark value and
# one task can hold; bundles above this many bytes are quarantined.
MAX_BUNDLE_BYTES = 2_000_000_000

# Names of the snapshot tables, as they are registered.
TABLES = (
    "app_user",
    "pool",
    "item",
    "challenge",
    "challenge_item",
    "item_revision",
    "item_tag",
    "item_tag_mapping",
    "assets",
)

# Columns each table must have for the export to run.
REQUIRED_COLUMNS = {
    "app_user": ("id", "username", "email", "googleEmail"),
    "pool": ("id", "ownerId", "title"),
    "item": ("id", "poolId", "createdAt"),
    "challenge": ("id", "ownerId", "title", "renderType"),
    "challenge_item": ("challengeId", "itemRevisionId", "createdAt"),
    "item_revision": ("id", "draftItemId", "title", "itemDoc", "explanationDoc"),
    "item_tag": ("id", "normalizedName", "poolId"),
    "item_tag_mapping": ("itemRevisionId", "itemTagId"),
    "assets": ("file_name", "content"),
}


def cutoff_instant(cutoff: str | _dt.date | _dt.datetime) -> _dt.datetime:
    """Turn a cutoff date or timestamp into an aware UTC datetime.

    A bare date means midnight UTC at the start of that day.
    """
    if isinstance(cutoff, _dt.datetime):
        value = cutoff
    elif isinstance(cutoff, _dt.date):
        value = _dt.datetime(cutoff.year, cutoff.month, cutoff.day)
    else:
        value = _dt.datetime.fromisoformat(str(cutoff))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)
