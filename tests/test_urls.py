"""Canonical URLs against expectations written by hand."""

import os

from quarry.operators.urls import canonical_url_columns, canonical_url_counts
from tests.compare import data_dir

# Made-up URLs with their canonical form and host; None marks an invalid URL.
EXPECTED = {
    "http://a.test/x/y": ("http://a.test/x/y", "a.test"),
    "  HTTP://Ex.COM:080/a/./b/../c%7e ": ("http://ex.com:80/a/c%7E", "ex.com"),
    "h.test:443/x": ("h.test:443/x", "h.test"),
    "ex.com:99999/x": (None, None),
    "ex.com:x1/y": (None, None),
    "https://[2001:DB8::1]:8443/../p": ("https://[2001:db8::1]:8443/p", "[2001:db8::1]"),
    "https://user:pw@Host/\u00e9?": ("https://user:pw@host/%C3%A9?", "host"),
    "ftp://Host/a/../b": ("ftp://host/a/../b", "host"),
    "http://h/a/b/c/./../../g": ("http://h/a/g", "h"),
    "http://h/a/..": ("http://h/", "h"),
    "http://h/a/b/.": ("http://h/a/b/", "h"),
    "http://h/a//../b": ("http://h/a/b", "h"),
    "http://h/../../x": ("http://h/x", "h"),
    "http://h/...": ("http://h/...", "h"),
    "http://h?q=a b#f g": ("http://h?q=a%20b#f%20g", "h"),
}


def test_canonical_urls(spark):
    df = spark.createDataFrame([(url,) for url in EXPECTED], "url string")
    got = {r["url"]: (r["canonical_url"], r["host"]) for r in canonical_url_columns(df, "url").collect()}
    assert got == EXPECTED


def test_counts_partition_requests(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "request_log.parquet"))
    out = canonical_url_counts(df).toPandas()
    assert out.n_requests.sum() == df.count()
    by_host = out.groupby(out.host.fillna("<none>")).agg(n=("n_requests", "sum"), h=("host_requests", "first"))
    assert (by_host.n == by_host.h).all()
    assert out.url.isna().sum() <= 1
