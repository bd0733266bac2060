"""URL expressions: host extraction, RFC 3986 resolution and canonical keys.

All are built-in Spark expressions, so no URL leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme "://" authority, taken from the start of an absolute URL
_AUTHORITY = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_scheme(c) -> Column:
    """Lower-cased scheme of an absolute URL, NULL for relative references."""
    s = F.regexp_extract(_col(c), r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    return F.when(s != "", F.lower(s))


def url_host(c) -> Column:
    """Lower-cased host of an absolute ``scheme://authority`` URL.

    Only the scheme and authority are looked at, so a bad escape later in the
    path does not matter.  User info and port are removed; NULL when the URL
    has no authority or an empty host.
    """
    auth = F.regexp_extract(_col(c), _AUTHORITY, 2)
    host = F.regexp_replace(F.regexp_replace(auth, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(host != "", F.lower(host))


#: scheme, "//" and authority, path, query and fragment of a URL or a reference
_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?([^?#]*)(?:[?]([^#]*))?(?:#(.*))?$"


def _part(url: Column, number: int) -> Column:
    return F.regexp_extract(url, _PARTS, number)


def _if_any(mark: str, text: Column) -> Column:
    return F.when(text != "", F.concat(F.lit(mark), text)).otherwise(F.lit(""))


def _without_dots(path: Column) -> Column:
    """A path from the root with its ``.`` and ``..`` segments carried out."""
    above = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
    step = lambda done, s: F.when(s == "..", above(done)).when(s == ".", done).otherwise(F.array_append(done, s))
    kept = F.aggregate(F.split(F.substring(path, 2, 1 << 30), "/"), F.array().cast("array<string>"), step)
    ends_in_folder = path.rlike(r"/[.]{1,2}$")
    walked = F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(ends_in_folder & (F.size(kept) > 0), F.lit("/")).otherwise(F.lit("")))
    return F.when(path.rlike(r"/[.]{1,2}(/|$)"), walked).otherwise(path)


def resolve_url(base, ref) -> Column:
    """Resolve reference ``ref`` against the absolute URL ``base`` (RFC 3986, section 5).

    References with a scheme stay as they are.  Tabs and line ends inside a reference
    and blanks before it are dropped, as browsers do; an empty reference gives the
    base.  NULL if either is NULL.
    """
    base = _col(base)
    ref = F.regexp_replace(_col(ref), r"^[\x00-\x20]+|[\t\r\n]", "")
    scheme, authority = _part(base, 1), _part(base, 2)
    path, query, fragment = _part(ref, 3), _part(ref, 4), _if_any("#", _part(ref, 5))
    base_path = _part(base, 3)
    folder = F.when(base_path.contains("/"), F.regexp_replace(base_path, "[^/]*$", "")).otherwise(F.lit("/"))
    # Below a folder, empty segments count for nothing.
    merged = F.regexp_replace(F.concat(folder, path), "//+", "/")
    full_path = F.when(path == "", base_path).otherwise(_without_dots(F.when(path.startswith("/"), path).otherwise(merged)))
    full_query = F.when((path == "") & (query == ""), _part(base, 4)).otherwise(query)
    return (
        F.when(base.isNull() | ref.isNull(), F.lit(None).cast("string"))
        .when(_part(ref, 1) != "", ref)
        .when(ref == "", base)
        .when(_part(ref, 2) != "", F.concat(scheme, ref))
        .otherwise(F.concat(scheme, authority, full_path, _if_any("?", full_query), fragment))
    )


def canonical_url(c) -> Column:
    """Canonical key of an absolute http(s) URL, NULL for other schemes.

    Scheme and host are lower-cased, the fragment is dropped, query parameters
    are split on ``&`` and sorted by name then value (code point order), each
    kept as written; an empty query leaves no ``?``.  Path, port and percent
    escapes are kept as written.  Canonicalising a canonical URL returns it.
    """
    c = _col(c)
    m = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
    scheme = F.lower(F.regexp_extract(c, m, 1))
    auth = F.regexp_extract(c, m, 2)
    path = F.regexp_extract(c, m, 3)
    query = F.regexp_extract(c, m, 4)
    userinfo = F.regexp_extract(auth, r"^(.*@)", 1)
    hostport = F.regexp_replace(auth, r"^.*@", "")
    host = F.lower(F.regexp_replace(hostport, r":[0-9]*$", ""))
    port = F.regexp_extract(hostport, r"(:[0-9]*)$", 1)
    params = F.split(F.substring(query, 2, 1 << 30), "&", -1)
    keyed = F.transform(
        params,
        lambda p: F.struct(
            F.regexp_extract(p, r"^([^=]*)", 1).alias("k"),
            F.regexp_replace(p, r"^[^=]*=?", "").alias("v"),
            p.alias("p"),
        ),
    )
    ordered = F.transform(F.array_sort(keyed), lambda s: s["p"])
    q = F.when(F.length(query) > 1, F.concat(F.lit("?"), F.array_join(ordered, "&"))).otherwise(F.lit(""))
    ok = c.rlike(m) & scheme.isin("http", "https")
    return F.when(ok, F.concat(scheme, F.lit("://"), userinfo, host, port, path, q))
