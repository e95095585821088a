"""Object-store locations: ``scheme://bucket[.service]/path`` compared without scheme."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_GLOB_CHARS = re.compile(r"[*?\[]")


def _split(uri: str) -> tuple[str, str]:
    """Host and path. A glob's ``?`` belongs to the path."""
    scheme, found, rest = uri.partition("://")
    if not found:
        return "", uri.removeprefix("file:")
    host, slash, path = rest.partition("/")
    return host, slash + path


def location(uri: str) -> str:
    """Bucket (host up to its first dot) plus path, without scheme or trailing slash."""
    host, path = _split(uri)
    return (host.split(".", 1)[0] + path).rstrip("/")


def glob_folder(loc: str) -> str:
    """A location cut before its first segment holding a glob character."""
    segments = loc.split("/")
    kept = []
    for seg in segments:
        if _GLOB_CHARS.search(seg):
            break
        kept.append(seg)
    return "/".join(kept)


def overlaps(a: str, b: str) -> bool:
    """True when one location equals, contains or lies inside the other."""
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def resolve_uri(uri: str, roots: dict[str, str] | None) -> str:
    """Map a bucket URI onto a storage root: ``roots[bucket] + path``.

    ``roots`` maps bucket names to where the bucket is served; a bucket not in the
    mapping keeps its URI.
    """
    if not roots:
        return uri
    host, path = _split(uri)
    bucket = host.split(".", 1)[0]
    if bucket in roots:
        return roots[bucket].rstrip("/") + path
    return uri


# Column versions for tables of requests ---------------------------------------------

def location_col(uri: Column) -> Column:
    """Column form of :func:`location`."""
    host = F.regexp_extract(uri, r"^[A-Za-z0-9+.-]+://([^/]*)", 1)
    path = F.regexp_extract(uri, r"^[A-Za-z0-9+.-]+://[^/]*(/.*)?$", 1)
    bucket = F.substring_index(host, ".", 1)
    return F.regexp_replace(F.concat(bucket, path), "/+$", "")


def glob_folder_col(loc: Column) -> Column:
    """Column form of :func:`glob_folder`."""
    return F.regexp_replace(loc, r"/[^/]*[*?\[].*$", "")


def overlaps_col(a: Column, b: Column) -> Column:
    return (a == b) | a.startswith(F.concat(b, F.lit("/"))) | b.startswith(F.concat(a, F.lit("/")))


def landing_parts(path: Column) -> tuple[Column, Column]:
    """(feed, business day) of a landing path ``.../landing/<feed>/<yyyy-mm-dd>/<file>``."""
    feed = F.regexp_extract(path, r"landing/([^/]+)/[^/]+/[^/]+$", 1)
    day = F.to_date(F.regexp_extract(path, r"landing/[^/]+/([^/]+)/[^/]+$", 1), "yyyy-MM-dd")
    return feed, day
