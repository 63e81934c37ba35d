"""Ids out of API URLs and request URLs out of parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base address of the weather API every landed link points at.
API_HOST = "https://wxapi.example.test/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(c) -> Column:
    """Text after the last '/', or null when that text is empty (a trailing slash)."""
    return F.nullif(F.substring_index(_col(c), "/", -1), F.lit(""))


def url_suffix(c, width: int) -> Column:
    """The last ``width`` characters of a URL (the whole text when shorter).

    Fixed-width ids are how legacy loaders cut ids from URLs: five characters
    for stations, six for counties and three for offices.
    """
    return F.substring(_col(c), -width, width)


def url_id(c, width: int = 5, id_mode: str = "segment") -> Column:
    """Station id from a station URL: the last path segment, or the fixed-width suffix."""
    if id_mode == "segment":
        return last_segment(c)
    if id_mode == "suffix":
        return url_suffix(c, width)
    raise ValueError(f"id_mode must be 'segment' or 'suffix', not {id_mode!r}")


def percent_encode(c) -> Column:
    """RFC 3986 percent-encoding of a query value (a space becomes %20, not '+')."""
    return F.replace(F.url_encode(_col(c)), F.lit("+"), F.lit("%20"))


def request_url(base: Column | str, endpoint: Column | str, params: list[tuple[str, Column]] | None = None,
                repeated: tuple[str, Column] | None = None) -> Column:
    """Base URL + endpoint + query string.

    ``repeated`` is a (name, array column) pair sent once per element, in order,
    before the scalar ``params`` – as an HTTP client does for a list-valued parameter.
    """
    base_c = F.lit(base) if isinstance(base, str) else base
    end_c = F.lit(endpoint) if isinstance(endpoint, str) else endpoint
    parts = []
    if repeated is not None:
        name, values = repeated
        parts.append(F.transform(values, lambda v: F.concat(F.lit(f"{name}="), percent_encode(v))))
    for name, value in params or []:
        parts.append(F.array(F.concat(F.lit(f"{name}="), percent_encode(value.cast("string")))))
    if not parts:
        return F.concat(base_c, end_c)
    query = F.array_join(F.concat(*parts) if len(parts) > 1 else parts[0], "&")
    return F.concat(base_c, end_c, F.lit("?"), query)
