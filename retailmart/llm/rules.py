"""Quality rules for texts: a table of thresholds compiled into one Spark projection.

Everything is a built-in Spark expression on the row itself: no user function
runs, nothing is shuffled, and the whole text is measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
# Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in that is was for with this "
    "de la le et les des un une que est "
    "der die und den das ist mit von zu "
    "el los en y se las por con para no"
).split()
# (name, measure, lowest, highest): a text outside the bounds fails the rule; None is no bound.
RULES = (
    ("word_length", "word_chars / n_words", 2.0, 15.0),
    ("symbols", "n_symbols / n_words", None, 0.25),
    ("stop_words", "n_stop_words / n_words", 0.02, None),
    ("repeated_lines", "n_dup_lines / n_lines", None, 0.5),
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def measured(docs: DataFrame, text: str) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_stop_words and n_repeat_words."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, SPACE + "+"), "")
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Each step is its own projection, so that arrays are built once and then read.
    step = docs.select("*", words.alias("_words"), lines.alias("_lines"))
    step = step.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.char_length(value) - F.char_length(F.regexp_replace(value, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.when(F.size("_words") >= 3, F.arrays_zip(
            F.col("_words").alias("a"), F.expr("slice(_words, 2, size(_words))").alias("b"),
            F.expr("slice(_words, 3, size(_words))").alias("c"))).alias("_triples"),
    )
    # A window is its hash with the low bits replaced by its place, so sorting brings equal windows together.
    bits = "CAST(ceil(log2(n_words + 1)) AS INT)"
    step = step.withColumn("_bits", F.expr(bits)).withColumn(
        "_sorted",
        F.expr("sort_array(transform(slice(_triples, 1, greatest(size(_triples) - 2, 0)),"
               " (t, i) -> shiftleft(shiftright(xxhash64(t.a, t.b, t.c), _bits), _bits) | CAST(i AS BIGINT)))"),
    )
    step = step.withColumn(
        "_same",
        F.expr("zip_with(_sorted, slice(_sorted, 2, size(_sorted)),"
               " (x, y) -> y IS NOT NULL AND shiftright(x, _bits) = shiftright(y, _bits))"),
    )
    step = step.withColumn(
        "_places",
        F.expr("sort_array(array_compact(zip_with(_sorted,"
               " zip_with(_same, concat(array(false), _same), (next, last) -> next OR last),"
               " (x, repeated) -> IF(repeated, x & (shiftleft(1L, _bits) - 1), NULL))))"),
    )
    repeated = F.expr("aggregate(zip_with(_places, slice(_places, 2, size(_places)),"
                      " (p, q) -> least(3L, coalesce(q - p, 3L))), 0L, (total, n) -> total + n)")
    step = step.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0).cast("long")))
    return step.drop("_triples", "_bits", "_sorted", "_same", "_places")


def failures(rules=RULES) -> Column:
    """Names of the rules that a measured row fails, as an array."""
    failed = []
    for name, measure, low, high in rules:
        value = F.expr(f"try_divide({measure.split(' / ')[0]}, {measure.split(' / ')[1]})")
        bad = F.lit(False)
        if low is not None:
            bad = bad | (value < low)
        if high is not None:
            bad = bad | (value > high)
        failed.append(F.when(bad, F.lit(name)))
    return F.array_compact(F.array(*failed))


def judged(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """docs with their measures, base_failed, failed_rules and kept.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED_PERCENT
    percent of them in three-word runs that the text holds twice or more. A
    kept text passes that and every rule. NULL and empty texts have no words
    and fail. Columns of docs keep their names; each row is judged alone.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = measured(docs, text).withColumn("base_failed", base).withColumn("failed_rules", failures(rules))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
