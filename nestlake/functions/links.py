"""Resource links: ``struct<name, url>`` whose URL carries the target id.

The id of a link target is the second-to-last ``/`` segment of its URL, e.g.
``https://api.example.invalid/v2/move/33/`` has id 33 and kind ``move``.  A
URL without its final slash, an empty or null URL, or a segment that is not
an integer gives a null id.  These are JVM-side expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The second-to-last path segment, when it is an integer: one anchored regular
# expression per URL (no intermediate array of segments, no scan from every
# start position).
_ID_SEGMENT = r"^(?:.*/)?(-?[0-9]+)/[^/]*$"


def _segment(url: Column | str, index: int) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    return F.split_part(url, F.lit("/"), F.lit(index))


def url_id(url: Column | str) -> Column:
    """The target id of a link URL as a bigint, null when there is none."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(url, _ID_SEGMENT, 1).try_cast("bigint")


def url_kind(url: Column | str) -> Column:
    """The resource kind of a link URL: the segment before the id."""
    return _segment(url, -3)


def link_columns(link: Column, prefix: str) -> list[Column]:
    """``<prefix>_id`` and ``<prefix>_name`` columns from a link struct."""
    return [
        url_id(link.getField("url")).alias(f"{prefix}_id"),
        link.getField("name").alias(f"{prefix}_name"),
    ]
