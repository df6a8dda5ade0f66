"""Normalise handles and tags, and extract user ids and links from page HTML."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

VIDEO_SITE = "videos.example"

# Path prefixes that precede a user id in a channel URL, in priority order, and the pattern of the id itself.
CHANNEL_PATHS = ("/@", "/user/")
USER_ID_PATTERN = r"([\p{L}\p{N}_.-]+)"

PAGE_LINK_PATTERN = r'href="/wiki/([^"]*)"'
REDIRECT_START = '<div class="redirect">'


def has_text(line: Column | str) -> Column:
    """Return whether a line contains a non-whitespace character."""
    return F.regexp_like(line, F.lit(r"(?U)\S"))


def bare_handle(handle: Column | str) -> Column:
    """Strip leading @ signs from a handle, as the video site expects."""
    return F.regexp_replace(handle, "^@+", "")


def normal_tag(tag: Column | str) -> Column:
    """Normalise a tag for counting: lowercase it and trim spaces. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(tag))


def tag_set(tags: Column | str) -> Column:
    """Normalise and deduplicate a post's tags, dropping null and empty values."""
    return F.array_except(F.transform(tags, normal_tag), F.lit(["", None]))


def channel_user_id(html: Column | str, site: str = VIDEO_SITE) -> Column:
    """Extract a page's user id for `site`; an @ URL anywhere on the page takes precedence over a legacy /user/ URL."""
    matches = (
        F.regexp_extract(html, re.escape(site + path) + USER_ID_PATTERN, 1)
        for path in CHANNEL_PATHS
    )
    return F.coalesce(*(F.nullif(match, F.lit("")) for match in matches))


def extract_linked_pages(html: Column | str) -> Column:
    """Extract the names of linked wiki pages in order of appearance."""
    return F.regexp_extract_all(html, F.lit(PAGE_LINK_PATTERN), 1)


def redirect_target(html: Column | str) -> Column:
    """Return the target page of a redirect, or null if the page is not a redirect."""
    return F.when(
        F.startswith(html, F.lit(REDIRECT_START)), F.get(extract_linked_pages(html), 0)
    )
