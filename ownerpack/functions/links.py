"""Find hosted-image links in text and name the files they point to."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownerpack.config import ASSET_NAME_PATTERN, ASSET_URL_PREFIX

_REGEX_SPECIALS = set("\\.[]{}()*+?^$|-/")


def quote_literal(text: str) -> str:
    """Escape ``text`` so a Java regular expression matches it literally."""
    return "".join("\\" + ch if ch in _REGEX_SPECIALS else ch for ch in text)


def link_pattern(prefix: str = ASSET_URL_PREFIX) -> str:
    """The link pattern: the literal prefix, then a file name as the export reads it."""
    return quote_literal(prefix) + ASSET_NAME_PATTERN


def links_in(text: Column, prefix: str = ASSET_URL_PREFIX) -> Column:
    """All leftmost, greedy, non-overlapping link matches in ``text``, in order.

    A NULL text gives an empty array.
    """
    found = F.regexp_extract_all(text, F.lit(link_pattern(prefix)), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def file_name_of(url: Column, prefix: str = ASSET_URL_PREFIX) -> Column:
    """The text after the prefix (Spark strings are 1-based)."""
    return F.substring(url, len(prefix) + 1, 1 << 30)


def item_search_text(context="context", item_id="item_id", item_title="item_title",
                     item_doc="item_doc", explanation_doc="explanation_doc",
                     tags="tags") -> Column:
    """The searchable text of an exported item: its fields joined by spaces.

    A link cannot contain a blank, a quote or a backslash, and JSON escaping
    only introduces sequences starting with a backslash, so searching the
    fields joined by blanks finds exactly the links found in the item's JSON.
    ``concat_ws`` and ``array_join`` skip NULLs.
    """
    return F.concat_ws(" ", F.col(context), F.col(item_id), F.col(item_title),
                       F.col(item_doc), F.col(explanation_doc),
                       F.array_join(F.col(tags), " "))


def relative_links(text: str | None, names: set[str], folder: str, prefix: str = ASSET_URL_PREFIX) -> str | None:
    """A Python string whose links to files in ``names`` point into ``folder`` instead; all other text is kept."""
    def local(link: re.Match) -> str:
        return folder + link[1] if link[1] in names else link[0]

    return text and re.sub(re.escape(prefix) + "(" + ASSET_NAME_PATTERN + ")", local, text)


def find_link(text: str, prefix: str = ASSET_URL_PREFIX) -> str | None:
    """The file name of the first link in a Python string, for use inside tasks."""
    found = re.search(re.escape(prefix) + "(" + ASSET_NAME_PATTERN + ")", text)
    return found[1] if found else None
