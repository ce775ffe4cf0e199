"""Text quality by weak supervision.

Rules about symbols, plain words, function words, repeated lines, windows and words, capitals, exclamation marks and word
lengths vote for or against a text, or abstain. Each kind of junk meets several rules, so expectation-maximisation over the
counted vote patterns can tell from the others how reliable a rule is. A text is kept if its posterior probability of good
quality is one half or more: an objection that others seldom confirm doesn't outweigh their approval. Texts that fail a
hard base rule (fewer than ten words, or over a fifth of the words inside repeated five-word windows) are never kept.

Null and empty texts have no words and fail the base rule. Rows are never merged, and repeated rows get equal
results. An empty table gives an empty result. Repeats of windows are found by 64-bit
fingerprints within one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.weak_labels import fit_reliabilities, probability, vote_patterns
from quarry.session import write_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Characters between words, for Java's regular expressions.
BLANK = r" \t-\r"
#: Frequent short words of English, French, German and Spanish. Running text holds them, lists and menus hardly do.
FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "on", "are", "this",
                  "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "dans", "pour", "par",
                  "der", "die", "das", "und", "den", "ist", "von", "zu", "mit", "ein", "eine", "nicht",
                  "el", "los", "las", "y", "del", "por", "una", "con", "para", "es")
#: A word of letters with usual punctuation around it, and a function word, for Java's regular expressions.
WORD_START, WORD_END = rf"(?<![^{BLANK}])", rf"(?![^{BLANK}])"
PLAIN_WORD = rf"""{WORD_START}["'(«„“¿¡]?\p{{L}}[\p{{L}}'’-]*+[.,;:?!]?["')»“”]?{WORD_END}"""
FUNCTION_WORD = rf"(?i){WORD_START}(?:{'|'.join(FUNCTION_WORDS)})[.,;:]?{WORD_END}"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PREFIX = "_quality_"


def _col(name: str) -> Column:
    return F.col(PREFIX + name)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules look at, in columns that start with `_quality_`."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    without = lambda kept: F.length(F.regexp_replace(body, f"[^{kept}]+", ""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    out = docs.withColumns({PREFIX + "words": F.array_remove(F.split(body, f"[{BLANK}]+"), ""),
                            PREFIX + "lines": lines,
                            PREFIX + "n_symbols": without("#*$%&|<>").cast("long"),
                            PREFIX + "capitals": without(r"\p{Lu}"),
                            PREFIX + "shouts": without("!"),
                            PREFIX + "n_plain": F.regexp_count(body, F.lit(PLAIN_WORD)),
                            PREFIX + "n_function": F.regexp_count(body, F.lit(FUNCTION_WORD))})
    words = _col("words")
    out = out.withColumns({PREFIX + "n_words": F.size(words).cast("long"),
                           PREFIX + "word_chars": F.length(F.array_join(words, "")).cast("long"),
                           PREFIX + "n_lines": F.size(_col("lines")),
                           PREFIX + "n_dup_lines": (F.size(_col("lines")) - F.size(F.array_distinct(_col("lines")))).cast("long"),
                           PREFIX + "span1": F.transform(words, lambda word: F.xxhash64(word))})
    # Fingerprints of 2, 4 and 5 words in a row, each from two shorter ones, so that no position is looked up.
    for whole, part, step in (("span2", "span1", 1), ("span4", "span2", 2), ("span5", "span4", 4)):
        added = _col("span1" if whole == "span5" else part)
        later = F.slice(added, F.lit(step + 1), F.greatest(F.size(added) - step, F.lit(0)))
        out = out.withColumn(PREFIX + whole, F.zip_with(_col(part), later, lambda a, b: F.xxhash64(a, b)))
    following = F.slice(_col("span1"), F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    echoes = F.filter(F.zip_with(_col("span1"), following, lambda a, b: a == b), lambda same: same)
    out = out.withColumns({PREFIX + "n_echoes": F.size(echoes), PREFIX + "n_distinct": F.size(F.array_distinct(_col("span1")))})
    windows = F.slice(_col("span5"), F.lit(1), F.greatest(F.size(_col("span5")) - WINDOW + 1, F.lit(0)))
    out = out.withColumn(PREFIX + "windows", windows)
    repeats = F.size(F.array_distinct(_col("windows"))) < F.size(_col("windows"))
    placed = F.transform(_col("windows"), lambda window, i: F.struct(window.alias("w"), i.alias("i")))
    out = out.withColumn(PREFIX + "placed", F.when(repeats, F.sort_array(placed)))
    pairs = F.arrays_zip(F.slice(_col("placed"), F.lit(1), F.size(_col("placed")) - 1).alias("a"),
                         F.slice(_col("placed"), F.lit(2), F.size(_col("placed")) - 1).alias("b"))
    out = out.withColumn(PREFIX + "equal", F.filter(pairs, lambda pair: pair["a"]["w"] == pair["b"]["w"]))
    places = F.flatten(F.transform(_col("equal"), lambda pair: F.array(pair["a"]["i"], pair["b"]["i"])))
    starts = F.sort_array(F.array_distinct(places))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, start: F.struct(
        (done["n"] + start + WINDOW - F.greatest(start, done["end"])).alias("n"), (start + WINDOW).alias("end")))
    out = out.withColumn(PREFIX + "n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long"))
    return out.select(*[F.col(f"`{name}`") for name in docs.columns],
                      *[_col(name) for name in (*MEASURES, "capitals", "shouts", "n_lines", "n_echoes", "n_distinct", "n_plain",
                                         "n_function")])


def base_failed() -> Column:
    return (_col("n_words") < MIN_WORDS) | (100 * _col("n_repeat_words") > MAX_REPEATED_PERCENT * _col("n_words"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, 0 bad, null if it can't tell."""
    share = lambda part, whole: _col(part) / F.nullif(_col(whole), F.lit(0))
    below = lambda value, good, bad: F.when(value <= good, 1).when(value >= bad, 0)
    above = lambda value, good, bad: F.when(value >= good, 1).when(value <= bad, 0)
    length = share("word_chars", "n_words")
    return {"few_symbols": below(share("n_symbols", "n_words"), 0.05, 0.3),
            "plain_words": above(share("n_plain", "n_words"), 0.9, 0.6),
            "function_words": F.when(_col("n_words") >= 20, above(share("n_function", "n_words"), 0.1, 0.04)),
            "distinct_windows": below(share("n_repeat_words", "n_words"), 0.02, 0.1),
            "distinct_lines": F.when(_col("n_lines") > 3, below(share("n_dup_lines", "n_lines"), 0.1, 0.3)),
            "few_capitals": below(share("capitals", "word_chars"), 0.15, 0.5),
            "few_echoes": below(share("n_echoes", "n_words"), 0.05, 0.2),
            "distinct_words": F.when(_col("n_words") < 100, above(share("n_distinct", "n_words"), 0.7, 0.55)),
            "calm": below(share("shouts", "n_words"), 0.05, 0.3),
            "word_length": F.when(length.between(2.5, 12), 1).when((length < 1.5) | (length > 30), 0)}


def fit_rules(measured: DataFrame) -> tuple[float, list[dict[int | None, float]]]:
    """Estimate the rules' reliabilities on every measured text that passes the base rule."""
    counted = vote_patterns(measured, {"failed": base_failed()} | rule_votes())
    passed = [(pattern[1:], count) for pattern, count in counted if not pattern[0]]
    return fit_reliabilities(passed, len(rule_votes()), prior=0.8, rates=(0.6, 0.98))


def judge(measured: DataFrame, model: tuple[float, list[dict[int | None, float]]]) -> DataFrame:
    """Replace the measures' working columns by MEASURES, base_failed, quality (the posterior) and kept."""
    out = measured.withColumns({PREFIX + "failed": base_failed(),
                                PREFIX + "quality": probability(*model, list(rule_votes().values()))})
    kept = ~_col("failed") & (_col("quality") >= 0.5)
    results = {name: _col(name) for name in MEASURES} | {"base_failed": _col("failed"), "quality": _col("quality"), "kept": kept}
    return out.withColumns(results).drop(*[name for name in out.columns if name.startswith(PREFIX)])


def score_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measures and verdict of each row, beside the other columns of `docs` than its text.

    The texts are measured once; the measures are written to the shared state folder and judged from there.
    """
    measured = write_table(measure(docs, text).drop(text), "text_measures")
    return judge(measured, fit_rules(measured))


def keep_good_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text is of good quality, with the columns of `docs`.

    Rows are written to the shared state folder beside their measures, so that each text is measured once.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    measured = write_table(measure(docs.select(row, F.col(f"`{text}`").alias("text"))).drop("text"), "measured_texts")
    return judge(measured, fit_rules(measured)).where("kept").select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and the quality verdict of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs).select("doc_id", *MEASURES, "base_failed", "kept", "quality")
