"""Canonical URLs as column expressions.

A URL is trimmed and split into scheme, user info, host, port, path, query
and fragment. Scheme and host are lower-cased; a port must be digits in
0..65535 or the URL is invalid. For http, https and scheme-less URLs, dot
segments are removed from the path, percent escapes get upper-case hex, and
characters outside each part's allowed set are percent-encoded from UTF-8.
Everything runs as built-in expressions, so it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters left as they are: RFC 3986 unreserved characters, sub-delimiters, and
# ':', '@', '/' (plus '?' in query and fragment).
UNRESERVED = r"A-Za-z0-9._~\-"
SUB_DELIMS = r"!$&'()*+,;="
PATH_ALLOWED = f"[{UNRESERVED}{SUB_DELIMS}:@/]"
QUERY_ALLOWED = f"[{UNRESERVED}{SUB_DELIMS}:@/?]"
NORMALISED_SCHEMES = ["http", "https"]


def encode_component(c: Column, allowed: str) -> Column:
    """Upper-case valid percent escapes and percent-encode characters outside `allowed`."""
    tokens = F.regexp_extract_all(c, F.lit(r"(?s)%[0-9A-Fa-f]{2}|."), F.lit(0))
    enc = F.transform(tokens, lambda t: (
        F.when((F.length(t) == 3) & t.startswith("%"), F.upper(t))
        .when(t.rlike(f"^{allowed}$"), t)
        .when(t == " ", F.lit("%20"))
        .otherwise(F.url_encode(t))))
    return F.when(c.isNull(), c).otherwise(F.array_join(enc, ""))


def remove_dot_segments(path: Column) -> Column:
    """Resolve '.' and '..' in an absolute path, as RFC 3986 section 5.2.4 describes.

    Read from the end, each '..' cancels the next segment to its left that is not cancelled itself.
    """
    segments = F.reverse(F.slice(F.split(path, "/", -1), 2, F.length(path) + 1))
    start = F.struct(F.lit(0).alias("cancel"), F.lit("").alias("path"))
    resolved = F.aggregate(segments, start, lambda done, segment: F.struct(
        F.when(segment == "..", done["cancel"] + 1).when(segment == ".", done["cancel"])
        .otherwise(F.greatest(done["cancel"] - 1, F.lit(0))).alias("cancel"),
        F.when(segment.isin(".", "..") | (done["cancel"] > 0), done["path"])
        .otherwise(F.concat(F.lit("/"), segment, done["path"])).alias("path")), lambda done: done["path"])
    folder = F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(resolved, folder)).otherwise(path)


def canonical_url_columns(df: DataFrame, col: str = "url") -> DataFrame:
    """Add `canonical_url` and `host` (both null for an invalid URL)."""
    u = F.trim(F.col(col))
    scheme_raw = F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*)://", 1)
    d = df.withColumn("__u", u).withColumn("__s", F.when(scheme_raw != "", F.lower(scheme_raw)))
    d = d.withColumn("__rest", F.when(F.col("__s").isNotNull(),
                                      F.expr("substring(__u, length(__s) + 4)")).otherwise(F.col("__u")))
    hash_at = F.instr(F.col("__rest"), "#")
    d = (d.withColumn("__frag", F.when(hash_at > 0, F.expr("substring(__rest, instr(__rest, '#') + 1)")))
         .withColumn("__nofrag", F.when(hash_at > 0, F.expr("substring(__rest, 1, instr(__rest, '#') - 1)"))
                     .otherwise(F.col("__rest"))))
    q_at = F.instr(F.col("__nofrag"), "?")
    d = (d.withColumn("__query", F.when(q_at > 0, F.expr("substring(__nofrag, instr(__nofrag, '?') + 1)")))
         .withColumn("__hp", F.when(q_at > 0, F.expr("substring(__nofrag, 1, instr(__nofrag, '?') - 1)"))
                     .otherwise(F.col("__nofrag"))))
    d = (d.withColumn("__auth", F.regexp_extract("__hp", r"^([^/]*)", 1))
         .withColumn("__path", F.expr("substring(__hp, length(__auth) + 1)")))
    d = (d.withColumn("__ui", F.when(F.instr("__auth", "@") > 0, F.expr("substring(__auth, 1, length(__auth) - instr(reverse(__auth), '@'))")))
         .withColumn("__hostport", F.when(F.instr("__auth", "@") > 0,
                                          F.expr("substring(__auth, length(__auth) - instr(reverse(__auth), '@') + 2)"))
                     .otherwise(F.col("__auth"))))
    ipv6 = F.col("__hostport").startswith("[")
    host = F.when(ipv6, F.regexp_extract("__hostport", r"^(\[[^\]]*\])", 1)).otherwise(
        F.regexp_extract("__hostport", r"^([^:]*)", 1))
    d = d.withColumn("__host", host)
    d = d.withColumn("__portpart", F.expr("substring(__hostport, length(__host) + 1)"))
    port_txt = F.when(F.col("__portpart").startswith(":"), F.expr("substring(__portpart, 2)"))
    d = d.withColumn("__port", port_txt)
    port_ok = (F.col("__port").isNull() | (F.col("__port") == "") |
               (F.col("__port").rlike(r"^[0-9]+$") & (F.length(F.regexp_replace("__port", "^0+", "")) <= 5)
                & (F.coalesce(F.expr("try_cast(__port AS bigint)"), F.lit(99999999)) <= 65535)))
    valid = port_ok & ((F.col("__portpart") == "") | F.col("__portpart").startswith(":"))
    norm = F.col("__s").isNull() | F.col("__s").isin(*NORMALISED_SCHEMES)
    path = F.when(norm, encode_component(remove_dot_segments(F.col("__path")), PATH_ALLOWED)).otherwise(F.col("__path"))
    query = F.when(norm, encode_component(F.col("__query"), QUERY_ALLOWED)).otherwise(F.col("__query"))
    frag = F.when(norm, encode_component(F.col("__frag"), QUERY_ALLOWED)).otherwise(F.col("__frag"))
    userinfo = F.when(norm, encode_component(F.col("__ui"), PATH_ALLOWED)).otherwise(F.col("__ui"))
    host_l = F.when(F.col("__host") != "", F.lower(F.col("__host")))
    port_n = F.when((F.col("__port").isNotNull()) & (F.col("__port") != ""),
                    F.expr("CAST(try_cast(__port AS bigint) AS string)"))
    canonical = F.concat(
        F.coalesce(F.concat(F.col("__s"), F.lit("://")), F.lit("")),
        F.coalesce(F.concat(userinfo, F.lit("@")), F.lit("")),
        F.coalesce(host_l, F.lit("")),
        F.coalesce(F.concat(F.lit(":"), port_n), F.lit("")),
        F.coalesce(path, F.lit("")),
        F.coalesce(F.concat(F.lit("?"), query), F.lit("")),
        F.coalesce(F.concat(F.lit("#"), frag), F.lit("")))
    out = (d.withColumn("canonical_url", F.when(valid, canonical))
           .withColumn("host", F.when(valid, host_l)))
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def canonical_url_counts(df: DataFrame, col: str = "url") -> DataFrame:
    """Requests per canonical URL with the request count of its host; invalid URLs form one row.

    Both counts come from one partially aggregated (url, host) table, so a very
    popular host is combined on the map side.
    """
    c = canonical_url_columns(df.select(col), col)
    per_url = c.groupBy(F.col("canonical_url").alias("url"), "host").agg(F.count(F.lit(1)).alias("n_requests"))
    per_host = per_url.groupBy(F.col("host").alias("h")).agg(F.sum("n_requests").alias("host_requests"))
    return (per_url.join(per_host, F.col("host").eqNullSafe(F.col("h")), "left")
            .select("url", "host", F.col("n_requests").cast("bigint"), F.col("host_requests").cast("bigint")))
