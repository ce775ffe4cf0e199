r"""Personal data and secrets in texts, found by patterns and by weakly supervised span classification.

Addresses of e-mail and IP, payment cards and phone numbers follow fixed patterns and checks. Long codes with a digit are
candidates for one more kind, `secret`. Labelers vote on each: by its shape and length, by gazetteers of known key prefixes
and of words that name secrets or harmless codes, and by the context it stands in. Expectation-maximisation over the counted
vote patterns estimates how reliable they are. A classifier over features of the span, fitted to the probabilities that
follow from the votes, decides.

Spans count code points, with an exclusive end. Null and empty texts have none. Rows are never dropped or merged, an empty
table gives an empty result, and texts of any length are searched whole. Columns that have the name of an added one are
replaced by it; all others are kept. A match can only begin where a run of its characters begins or the last match ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.weak_labels import fit_classifier, fit_reliabilities, posterior, probability, vote_patterns

LOCAL = r"[A-Za-z0-9._%+-]"
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "secret")
#: A text without this character or pattern has no match, and isn't searched further.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
CODE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{12,}+"
#: Beginnings of keys and tokens of widely used services, as published in their documentation.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "rk_live_", "eyJ")
#: Words before a code that tell what it is: a secret, or something that anyone may read.
SECRET_WORDS = ("token", "secret", "password", "passwd", "passwort", "api_key", "api-key", "apikey", "access_key",
                "private_key", "credential", "bearer", "authorization", "contraseña", "clave", "clef", "schlüssel")
PUBLIC_WORDS = ("version", "commit", "sha1", "sha256", "md5", "checksum", "isbn", "issn", "doi", "invoice", "order", "serial",
                "http", "www", "file", "page", "figure")
CONTEXT = 32
#: Matches whose places are added up together. Arrays are copied as they grow, so texts with many matches take them in parts.
PART = 256


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of at most 19 digits has a valid check digit."""
    padded = F.lpad(number, 19, "0")
    total = F.lit(0)
    for i in range(19):
        digit = F.substring(padded, 19 - i, 1).cast("int")
        total = total + (digit if i % 2 == 0 else F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), digit + 1))
    return total % 10 == 0


def accepted(kind: str, match: Column) -> Column:
    """The check that a match of a kind has to pass."""
    n = F.length(digits(match))
    return {"email": lambda: F.lit(True),
            "ip": lambda: match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
            "card": lambda: F.when(n.between(12, 19), passes_luhn(digits(match))).otherwise(False),
            "phone": lambda: n.between(9, 15)}[kind]()


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def located(text: Column, pattern: str, kind: str, needed: str | None = None) -> Column:
    """All matches as an array of (start, end, kind_order, match, before), `before` being the text up to CONTEXT ahead."""
    order = KINDS.index(kind)
    kinds = "array<struct<start:int,end:int,kind_order:int,match:string,before:string>>"
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))

    def add(done: Column, item: Column) -> Column:
        start = done["end"] + F.length(item["gap"])
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(order).alias("kind_order"), item["match"].alias("match"),
                        F.substring(item["gap"], -CONTEXT, CONTEXT).alias("before"))
        return F.struct(end.alias("end"), F.array_append(done["spans"], span).alias("spans"))

    def add_part(part: Column, offset: Column) -> Column:
        start = F.struct(offset.alias("end"), F.array().cast(kinds).alias("spans"))
        return F.aggregate(part, start, add, lambda done: done["spans"])

    def cut(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PART).cast("int")),
                           lambda i: F.slice(items, i * PART + 1, F.lit(PART)))

    def place(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: F.aggregate(
            part, F.lit(0), lambda total, item: total + F.length(item["gap"]) + F.length(item["match"])))
        offsets = F.aggregate(lengths, F.array(F.lit(0)), lambda done, length: F.array_append(done, F.element_at(done, -1) + length))
        return F.flatten(F.zip_with(parts, F.slice(offsets, F.lit(1), F.size(parts)), add_part))

    found = once(once(F.filter(zipped, lambda item: item["match"].isNotNull()), cut), place)
    possible = F.contains(text, F.lit(needed)) if needed else text.rlike("[0-9]")
    return F.when(possible & text.rlike(pattern), found).otherwise(F.array().cast(kinds))


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `_base`, the accepted spans of fixed patterns, and `_codes`, the candidates for secrets."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def spans(kind: str) -> Column:
        return F.filter(located(body, PATTERNS[kind], kind, NEEDED.get(kind)), lambda span: accepted(kind, span["match"]))

    return docs.withColumns({"_base": F.concat(*map(spans, PATTERNS)), "_codes": located(body, CODE, "secret")})


def code_votes(code: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 secret, 0 not, null if it can't tell."""
    match, before = code["match"], code["before"]
    letters = F.length(F.regexp_replace(match, "[^A-Za-z]+", ""))
    return {"mixed": F.when((letters >= 3) & (F.length(digits(match)) >= 3), 1).otherwise(0),
            "key_length": F.when(F.length(match).isin(32, 40, 64), 1).when(F.length(match) < 20, 0),
            "unlike_words": F.when(match.rlike("[A-Za-z]{12}|(?<![^/_-])[A-Za-z][a-z]{3,}(?![^/_-])|(.)\\1{5}"), 0).otherwise(1),
            "known_prefix": F.when(match.rlike("^(?:" + "|".join(KEY_PREFIXES) + ")"), 1),
            "named": F.when(before.rlike("(?i)" + "|".join(SECRET_WORDS)), 1).when(before.rlike("(?i)" + "|".join(PUBLIC_WORDS)), 0),
            "assigned": F.when(before.rlike("[=:] *[\"'`]?$"), 1).when(before.rlike("\\p{L},? $"), 0)}


def code_features(code: Column) -> dict[str, Column]:
    """What the classifier sees of a candidate, each 1 or 0."""
    match, before = code["match"], code["before"]
    turns = F.length(F.regexp_replace(match, "[A-Za-z]+|[0-9]+", "."))
    features = {"long": F.length(match) >= 20, "very_long": F.length(match) >= 32, "only_digits": ~match.rlike("[A-Za-z]"),
                "many_turns": 5 * turns >= F.length(match), "long_word": match.rlike("[A-Za-z]{9}"), "both_cases": match.rlike("[a-z].*[A-Z]|[A-Z].*[a-z]"),
                "in_parts": match.rlike("[-/_].*[-/_]"), "quoted": before.rlike("[\"'`]$"), "after_sign": before.rlike("[=:] *[\"'`]?$"),
                "after_name": before.rlike("(?i)(?:" + "|".join(SECRET_WORDS) + r")\W*$")}
    return {name: value.cast("int") for name, value in features.items()}


def fit_secrets(candidates: DataFrame) -> tuple[float, list[dict[int | None, float]]]:
    """Fit the classifier of secrets on all candidates: features against the probability that the labelers' votes give."""
    code = F.col("code")
    votes, features = code_votes(code), code_features(code)
    counted = vote_patterns(candidates.select(F.explode("_codes").alias("code")), votes | features)
    n = len(votes)
    labelers = fit_reliabilities([(pattern[:n], count) for pattern, count in counted], n, prior=0.5, rates=(0.2, 0.9))
    return fit_classifier([(pattern[n:], count) for pattern, count in counted],
                          [posterior(*labelers, pattern[:n]) for pattern, _ in counted], len(features))


def find_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `base_spans` and `private_spans`: arrays of (start, end, kind_order), ordered by start, then kind.

    `private_spans` are the base spans and the secrets found. `kind_order` is a place in KINDS.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    found = find_candidates(docs.select(row, F.col(f"`{text}`").alias("text")))
    model = fit_secrets(found)
    secrets = F.filter("_codes", lambda code: probability(*model, list(code_features(code).values())) >= 0.5)

    def plain(spans: Column) -> Column:
        return F.sort_array(F.transform(spans, lambda span: F.struct(
            span["start"].alias("start"), span["kind_order"].alias("kind_order"), span["end"].alias("end"))))

    added = {"base_spans": plain(F.col("_base")), "private_spans": plain(F.concat("_base", secrets))}
    return found.select(*[F.col("row").getField(name).alias(name) for name in docs.columns if name not in added],
                        *[spans.alias(name) for name, spans in added.items()])


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.element_at(kinds, span["kind_order"] + 1), span["start"].cast("string"), span["end"].cast("string"))), ",")


def redact_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of private data by its kind in angle brackets; other texts and all columns stay as they are.

    Of spans that overlap, the first gives the kind and the text up to the last one's end is replaced.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    found = find_private_data(docs.select(row, F.col(f"`{text}`").alias("_text")), "_text")
    merged = "array<struct<start:int,kind_order:int,end:int>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), last["kind_order"].alias("kind_order"),
                          F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span)).when(span["start"] >= last["end"], F.array_append(done, span))
                .otherwise(F.array_append(F.slice(done, F.lit(1), F.size(done) - 1), longer)))

    apart = found.withColumn("_spans", F.when(F.size("private_spans") > 0, F.aggregate(
        "private_spans", F.array().cast(merged), add)))
    starts = F.concat(F.array(F.lit(0)), F.slice("_spans.end", F.lit(1), F.size("_spans") - 1))
    kinds = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])
    pieces = F.transform(F.arrays_zip(starts.alias("from"), F.col("_spans").alias("span")), lambda item: F.concat(
        F.substring(F.col("_text"), item["from"] + 1, item["span"]["start"] - item["from"]),
        F.element_at(kinds, item["span"]["kind_order"] + 1)))
    rest = F.substring(F.col("_text"), F.element_at("_spans.end", -1) + 1, F.length("_text"))
    redacted = F.when(F.col("_spans").isNull(), F.col("_text")).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return apart.select(*[(redacted if name == text else F.col("row").getField(name)).alias(name) for name in docs.columns])


def document_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of private data in every document."""
    found = find_private_data(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))

    def count(order: int) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["kind_order"] == order)).cast("long")

    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
                        F.sha2(span_text(F.col("base_spans")), 256).alias("base_sha256"),
                        span_text(F.col("private_spans")).alias("spans"))
