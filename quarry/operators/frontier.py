"""Frontier operators: allowed domains and not-yet-stored URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.urls import canonical_url, url_host, url_scheme


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_domain(url, domain) -> Column:
    """True when ``url`` is http(s) and its host is ``domain`` (lower-cased)
    or a subdomain of it; look-alikes such as ``badexample.com`` do not match
    ``example.com``."""
    host = url_host(_col(url))
    d = F.lower(_col(domain))
    return url_scheme(_col(url)).isin("http", "https") & ((host == d) | host.endswith(F.concat(F.lit("."), d)))


def filter_domains(df: DataFrame, url_col: str, domains: list[str] | str | Column) -> DataFrame:
    """Rows whose URL is on an allowed domain or one of its subdomains.

    ``domains`` is a list of domains or a column holding each row's domain
    (for example the crawl's allowed domain after a join).
    """
    if isinstance(domains, list):
        cond = F.lit(False)
        for d in domains:
            cond = cond | in_domain(url_col, F.lit(d))
        return df.where(cond)
    return df.where(in_domain(url_col, domains))


def unseen_urls(candidates: DataFrame, url_col: str, seen: DataFrame, seen_col: str) -> DataFrame:
    """Candidates whose canonical key no seen URL has, with ``canonical_url``.

    Both sides are reduced to canonical keys; the seen side to distinct keys,
    so the anti-join shuffles one row per stored URL.
    """
    keyed = candidates.withColumn("canonical_url", canonical_url(F.col(url_col))).where(
        F.col("canonical_url").isNotNull()
    )
    seen_keys = seen.select(canonical_url(F.col(seen_col)).alias("canonical_url")).where(
        F.col("canonical_url").isNotNull()
    ).distinct()
    return keyed.join(seen_keys, "canonical_url", "left_anti")
