"""Quality rules that a reader can check: a fixed base and a learned list.

Each text is measured once.  Rules that reject texts are then learned from
labelled measurements by sequential covering: a rule starts empty, takes on the
threshold that best separates bad texts from good ones, and another, until it
holds no good text; it loses its last thresholds again where rows kept aside say
so; then the texts it covers are set aside and the next rule is sought.  The
result is one SQL expression, ``CASE WHEN ... THEN false ... ELSE true END``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import staged
from paddock.llm.learned import held_out

GAPS = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What rules may ask about a text.
STATISTICS = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "capitals_per_letter": "n_capitals / word_chars",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "repeated_words": "n_repeat_words / n_words",
}
BINS = 40


def repeated_places(words: str) -> tuple[Column, Column, Column]:
    """Three steps, each to be a column that the next one reads: ``windows``,
    ``sorted_windows``, and how many words stand in windows that occur twice.

    Windows are compared by 64-bit hashes.  Only texts in which one repeats are sorted."""
    word = F.col(words)
    starts = F.when(F.size(word) >= WINDOW, F.sequence(F.lit(0), F.size(word) - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(word, i + k) for k in range(WINDOW))))
    found = F.col("windows")
    repeats = F.size(F.array_distinct(found)) < F.size(found)
    in_order = F.when(repeats, F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    rows = F.col("sorted_windows")
    again = F.filter(rows, lambda x, i: (x["hash"] == F.get(rows, i + 1)["hash"]) | ((i > 0) & (x["hash"] == F.get(rows, i - 1)["hash"])))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.sequence(x["at"], x["at"] + WINDOW - 1))))
    return windows, in_order, F.coalesce(F.size(covered), F.lit(0))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_capitals) of every text; null texts count as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    times = lambda kind: (F.size(F.split("text", kind)) - 1).cast("long")
    windows, in_order, repeated = repeated_places("words")
    lines = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", times(SYMBOLS).alias("n_symbols"), times(CAPITALS).alias("n_capitals"), F.array_remove(F.split("text", GAPS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.rtrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    return lines.withColumn("windows", windows).withColumn("sorted_windows", in_order).select(
        "id", F.size("words").cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), repeated.cast("long").alias("n_repeat_words"), "n_capitals",
    )


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Up to BINS - 1 different values that split each statistic of ``rows`` evenly."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*(F.percentile_approx(c, shares, 10_000).alias(c) for c in STATISTICS)).first()
    return {c: sorted(set(found[c] or [])) for c in STATISTICS}


def _best_threshold(rows: DataFrame, thresholds: dict[str, list[float]]) -> str | None:
    """The condition that gains most: bad rows kept, times what each tells more
    about being bad than before.  None if nothing is gained."""
    counts = rows.select(F.posexplode("bins").alias("statistic", "bin"), "bad").groupBy("statistic", "bin").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    whole = Window.partitionBy("statistic")
    below = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sides = counts.select(
        "statistic", "bin", F.sum("n").over(whole).alias("all_n"), F.sum("bad").over(whole).alias("all_bad"),
        F.sum("n").over(below).alias("below_n"), F.sum("bad").over(below).alias("below_bad"),
    ).where("below_n > 0")
    side = lambda word, n, bad: F.struct(F.lit(word).alias("side"), n.alias("n"), bad.alias("bad"))
    both = F.array(side("<", F.col("below_n"), F.col("below_bad")), side(">=", F.col("all_n") - F.col("below_n"), F.col("all_bad") - F.col("below_bad")))
    gain = F.col("bad") * (F.log2(F.col("bad") / F.col("n")) - F.log2(F.col("all_bad") / F.col("all_n")))
    best = sides.select("statistic", "bin", "all_n", "all_bad", F.inline(both)).where("bad > 0").withColumn("gain", gain)
    # At most two rows for each bin of each statistic are left to compare.
    top = best.where("gain > 1e-9").orderBy(F.desc("gain"), "statistic", "bin", "side").first()
    if top is None:
        return None
    name = list(STATISTICS)[top["statistic"]]
    return f"{name} {top['side']} {thresholds[name][top['bin'] - 1]!r}D"


def _pruned(aside: DataFrame, conditions: list[str], precision: float) -> list[str]:
    """The first conditions that do best on rows kept aside; none if even those
    reject too many good texts."""
    rules = [" AND ".join(conditions[: i + 1]) for i in range(len(conditions))]
    sums = aside.agg(*(F.count_if(F.expr(f"({r}) AND bad = {bad}")).alias(f"{i}_{bad}") for i, r in enumerate(rules) for bad in (0, 1))).first()
    worth = [(sums[f"{i}_1"] - sums[f"{i}_0"]) / (sums[f"{i}_1"] + sums[f"{i}_0"] or 1) for i in range(len(rules))]
    best = max(range(len(rules)), key=lambda i: (worth[i], -i))
    return conditions[: best + 1] if (1 + worth[best]) / 2 >= precision and sums[f"{best}_1"] else []


def learned_rules(rows: DataFrame, most_rules: int = 8, most_conditions: int = 4, precision: float = 0.97) -> str:
    """The decision list for rows with the STATISTICS, ``bad`` (0 or 1) and
    ``aside`` (true for those that rules are pruned on): true for texts to keep.

    Every rule rejects at least ``precision`` bad texts in a hundred parts of
    those it rejects among the rows kept aside.  Without bad rows it keeps all."""
    left = staged(rows, "rule-sample")
    found: list[str] = []
    while len(found) < most_rules:
        # Bad texts not yet rejected say where to look, however few they are.
        thresholds = _thresholds(left.where("bad = 1 AND NOT aside"))
        place = lambda c, of=thresholds: sum((F.when(F.col(c) >= t, 1).otherwise(0) for t in of[c]), F.lit(0))
        conditions: list[str] = []
        covered = left.where("NOT aside").withColumn("bins", F.array(*map(place, STATISTICS)))
        while len(conditions) < most_conditions and (condition := _best_threshold(covered, thresholds)):
            conditions.append(condition)
            covered = covered.where(condition)
        kept = _pruned(left.where("aside"), conditions, precision) if conditions else []
        if not kept:
            break
        found.append(" AND ".join(kept))
        left = left.where(f"NOT ({found[-1]})")
    return "CASE " + " ".join(f"WHEN {r} THEN false" for r in found) + " ELSE true END" if found else "true"


def quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 50_000) -> tuple[DataFrame, str]:
    """The measurements of every text with ``base_failed`` and ``kept``, and the
    learned list.

    A text is kept if the base rules pass it and the list doesn't reject it.  The
    list is learned from about ``sample_rows`` labelled rows that pass the base,
    none of them in the held-out fifth; without labels only the base counts.
    Null texts count as empty, so they fail; repeated rows each get a row.
    """
    rows = staged(measured(docs, id_col, text_col), "text-statistics").withColumn("base_failed", base_failed())
    # Texts that fail the base may have no words to divide by.
    named = lambda frame: frame.where("NOT base_failed").select("id", *(F.expr(f"CAST({e} AS DOUBLE)").alias(c) for c, e in STATISTICS.items()))
    usable = labels.where(F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col)))
    share = F.pmod(F.xxhash64(F.col(id_col)), F.lit(max(1, usable.count())))
    chosen = usable.where(share < sample_rows).select(F.col(id_col).alias("id"), (1 - F.col(label_col)).alias("bad"), (F.pmod(F.hash(id_col), F.lit(3)) == 0).alias("aside"))
    rules = learned_rules(named(rows).join(chosen, "id"))
    spelled = rules
    for name, expression in STATISTICS.items():
        spelled = spelled.replace(f" {name} ", f" {expression} ")
    kept = F.when(F.col("base_failed"), False).otherwise(F.expr(spelled))
    return rows.select(F.col("id").alias(id_col), *COUNTS, "base_failed", kept.alias("kept")), rules
