"""URL column expressions. URLs are opaque text everywhere except where a host is asked for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Web host of a URL, or null.

    The URL is stripped of surrounding white space and lower-cased; the host is the text
    after the first ``://`` up to the next ``/``, ``?``, ``#`` or the end, without a
    ``:port``. A null URL or one without ``://`` has no host.
    """
    clean = F.lower(F.regexp_replace(url, r"^\s+|\s+$", ""))
    authority = F.regexp_extract(clean, r"://([^/?#]*)", 1)
    host = F.regexp_replace(authority, r":[0-9]*$", "")
    return F.when(F.instr(clean, "://") > 0, host)
