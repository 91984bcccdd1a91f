"""URL expressions: site of a URL and resolution of relative links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"


def site(url: Column) -> Column:
    """Scheme and host (with any port) of an absolute URL, e.g.
    ``https://example.org``; null when the URL has no scheme."""
    origin = F.regexp_extract(url, _ORIGIN, 1)
    return F.when(origin != "", origin)


def _without_dots(url: Column) -> Column:
    """An absolute URL whose path has no ``.`` or ``..`` segments."""
    origin = F.regexp_extract(url, _ORIGIN, 1)
    rest = F.substr(url, F.length(origin) + 1)
    path = F.regexp_extract(rest, r"^([^?#]*)", 1)

    def step(kept: Column, segment: Column) -> Column:
        up = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return (F.when(segment == "..", up).when(segment == ".", kept)
                .otherwise(F.concat(kept, F.array(segment))))

    segments = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    kept = F.aggregate(F.slice(segments, F.lit(2), F.size(segments)), F.expr("CAST(array() AS array<string>)"), step)
    clean = F.concat(origin, F.lit("/"), F.array_join(kept, "/"), F.substr(rest, F.length(path) + 1))
    return F.when(path.rlike(r"/\.\.?(/|$)"), clean).otherwise(url)


def resolve(base: Column, ref: Column) -> Column:
    """``ref`` resolved against ``base`` as a browser would for the usual
    forms: absolute, scheme-relative, absolute-path, query-only and
    relative-path references; ``.`` and ``..`` segments are worked out."""
    origin = F.regexp_extract(base, _ORIGIN, 1)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    rest = F.substr(base, F.length(origin) + 1)
    path = F.regexp_extract(rest, r"^([^?#]*)", 1)
    no_query = F.concat(origin, path)
    directory = F.when(path == "", F.concat(origin, F.lit("/"))).otherwise(
        F.concat(origin, F.regexp_extract(path, r"^(.*/)", 1)))
    return (F.when(ref.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), ref)
            .when(ref.startswith("//"), F.concat(scheme, F.lit(":"), ref))
            .when(ref.startswith("/"), _without_dots(F.concat(origin, ref)))
            .when(ref.startswith("?"), F.concat(no_query, ref))
            .when(ref == "", base)
            .otherwise(_without_dots(F.concat(directory, ref))))
