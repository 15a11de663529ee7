"""Parse and build video links."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    instr,
    isnotnull,
    lit,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from puzzleshelf.functions import ColumnLike, as_column
from puzzleshelf.functions.cells import is_non_empty, null_to_blank

# Markers used to parse video links, and the thumbnail URL template, which takes a video id.
VIDEO_MARKER = "v="
OFFSET_MARKER = "t="
SHORT_MARKER = "/shorts/"
THUMBNAIL_URL = "https://img.youtube.com/vi/%s/mqdefault.jpg"

ACCEPTED = "accepted"
SHORT = "short"
BAD_LINK = "bad_link"

_SECONDS_PATTERN = r"\A[0-9]{1,9}\z"
_HMS_PATTERN = r"\A(?:([0-9]{1,9})h)?(?:([0-9]{1,9})m)?(?:([0-9]{1,9})s)?\z"


def extract_link_param(link: ColumnLike, marker: str) -> Column:
    """Extract the text between the first ``marker`` and the next ``&``, or null if not found.

    Links are entered manually and are often not valid URLs, so the marker is matched anywhere:
    ``rev=9&v=A`` yields the video id ``9``.
    """
    start = instr(link, marker)
    return when(start > 0, substring_index(substr(link, start + len(marker)), "&", 1))


def video_id(link: ColumnLike) -> Column:
    return extract_link_param(link, VIDEO_MARKER)


def video_offset(link: ColumnLike) -> Column:
    return extract_link_param(link, OFFSET_MARKER)


def link_route(link: ColumnLike) -> Column:
    """Classify a link as ``accepted`` (has a video id), else ``short``, else ``bad_link``."""
    link = as_column(link)
    return (
        when(link.contains(VIDEO_MARKER), ACCEPTED)
        .when(link.contains(SHORT_MARKER), SHORT)
        .otherwise(BAD_LINK)
    )


def thumbnail(video: ColumnLike) -> Column:
    return when(isnotnull(video), format_string(THUMBNAIL_URL, video))


def deep_link(link: ColumnLike, offset: ColumnLike) -> Column:
    """Append ``offset`` to the video link as its start time, if the offset is non-empty."""
    link_with_offset = concat(link, lit("&" + OFFSET_MARKER), offset)
    return when(is_non_empty(offset), link_with_offset).otherwise(as_column(link))


def offset_seconds(offset: ColumnLike) -> Column:
    """Parse an offset like ``425`` or ``1h2m3s`` into seconds: 0 if missing, null if invalid."""
    text = null_to_blank(offset)
    # Prefix "0" so a missing unit parses as zero. Failed casts are very slow, even with try_cast.
    hours, minutes, seconds = (
        concat(lit("0"), regexp_extract(text, _HMS_PATTERN, group)).cast("bigint")
        for group in (1, 2, 3)
    )
    return when(text.rlike(_SECONDS_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_HMS_PATTERN), hours * 3600 + minutes * 60 + seconds
    )
