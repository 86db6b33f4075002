"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected, per stratum.

A fixed base rule drops tiny and self-repeating texts. Beyond it, four shares
(symbols, repeated lines, repeated word windows, capitals) are held against
cutoffs learned from labelled documents:

1. A part of the labelled documents proposes cutoffs: for each strictness, the
   quantile of each share among good documents of the stratum.
2. The others are the holdout. Of a stratum's good holdout documents, ``n``,
   a proposal rejects ``k``. It is admitted if P(Binomial(n, max_false_rejection)
   <= k), summed exactly, is at most ``error / (strata x strictnesses)``. So with
   probability ``1 - error`` no admitted cutoff in any stratum rejects more good
   documents than allowed.
3. Of the admitted proposals, the one that rejects most bad documents, less a
   penalty for each good one, is applied. A stratum without an admitted proposal
   keeps all that passes the base rule.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.sources.sinks import stored

WORD_GAP = r"[\x20\x09-\x0D]+"
#: Share of a text above which a rule may reject at all, whatever the labels say.
TOLERANCE = {"symbol_share": 0.02, "line_share": 0.1, "repeat_share": 0.1, "upper_share": 0.1}
#: Shares of good documents that a proposed cutoff of one rule may lie below.
STRICTNESS = [0.0, 0.001, 0.005, 0.02]
WINDOW = 5


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once, also where a lambda uses it per element."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside 5-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes. Texts without an equal pair, the
    most, end after one pass; the others sort their windows to find them.
    """
    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(WINDOW)]))

    def twice(s: Column) -> Column:
        marked = F.transform(s, lambda x, i: F.when(
            F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)), x["i"]))
        return F.sort_array(F.filter(marked, lambda p: p.isNotNull()))

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, zero, lambda acc, p: F.struct(
            p.alias("last"), (acc["n"] + F.least(p - acc["last"], F.lit(WINDOW))).alias("n")), lambda acc: acc["n"])

    def count(g: Column) -> Column:
        ordered = F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(
            covered(_let(ordered, twice)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(_let(hashes, windows), count))


def measures(text: Column) -> Column:
    """Struct of word, symbol, line and repetition counts of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))

    return _let(F.array_remove(F.split(text, WORD_GAP), ""), of_words)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` as columns doc_id, stratum (lang), row (all input columns), counts, shares and base_failed."""
    m = F.col("m")
    n = m["n_words"]
    over = lambda a, b: F.coalesce(a / F.nullif(b, F.lit(0)), F.lit(0.0))
    return docs.select(F.struct("*").alias("row"), measures(F.col("text")).alias("m")).select(
        "row", F.col("row.doc_id").alias("doc_id"), F.col("row.lang").alias("stratum"), n.alias("n_words"),
        m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        ((n < 10) | (100 * m["n_repeat_words"] > 20 * n)).alias("base_failed"),
        F.struct(over(m["n_symbols"], m["word_chars"]).alias("symbol_share"),
                 over(m["lines"]["n_dup_lines"], m["lines"]["n_lines"]).alias("line_share"),
                 over(m["n_repeat_words"], n).alias("repeat_share"),
                 over(m["n_upper"], m["word_chars"]).alias("upper_share")).alias("shares"))


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series from n + 8 on, where its error is below 1e-10."""
    y = n + 9.0
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, 5.0))
    steps = F.log(n + 1.0)
    for i in range(2, 9):
        steps = steps + F.log(n + float(i))
    return series - steps


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(Binomial(n, p) <= k) for k below the mean n p; 1 from there on, where no bound could be met.

    Terms are added from the k-th downwards; they shrink so fast that 60
    standard deviations hold all that a double can show.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.least(k, F.ceil(60 * F.sqrt(n)) + 60).cast("int")
    terms = F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    one = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        t = acc["t"] * (k - i + 1) / (n - k + i) * ((1 - p) / p)
        return F.struct(t.alias("t"), (acc["sum"] + t).alias("sum"))

    return F.when(k >= n * p, F.lit(1.0)).otherwise(top * F.aggregate(terms, one, add, lambda acc: acc["sum"]))


def _exceeds(shares: Column, cutoffs: Column) -> Column:
    found = F.lit(False)
    for rule in TOLERANCE:
        found = found | (shares[rule] > cutoffs[rule])
    return found


def learn_cutoffs(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                  error: float = 0.05, penalty: float = 10.0) -> DataFrame:
    """(stratum, cutoffs, n_good, good_rejected, bad_rejected, p_value) for each stratum with admitted cutoffs.

    ``docs`` comes from ``measured``; ``labels`` has doc_id and quality (1 good,
    0 bad). A document labelled more than once counts once, as good if any label
    says so; null labels are ignored.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    rows = stored(docs.where(~F.col("base_failed")).select("doc_id", "stratum", "shares").join(known, "doc_id")
                  .select("stratum", "shares", "good", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("proposes")),
                  "labelled")
    good = F.col("good")
    at = F.array(*[F.lit(1 - s) for s in STRICTNESS])
    limits = rows.where(F.col("proposes") & good).groupBy("stratum").agg(
        *[F.percentile_approx(f"shares.{rule}", at, 10000).alias(rule) for rule in TOLERANCE])
    choices = F.array(*[F.struct(F.lit(s).alias("strictness"), F.struct(*[
        F.greatest(F.get(rule, F.lit(i)), F.lit(low)).alias(rule) for rule, low in TOLERANCE.items()]).alias("cutoffs"))
        for i, s in enumerate(STRICTNESS)])
    limits = stored(limits.select("stratum", choices.alias("choices")), "proposals")
    tests = F.lit(max(limits.count(), 1) * len(STRICTNESS))
    out = _exceeds(F.col("shares"), F.col("c.cutoffs"))
    held = (rows.where(~F.col("proposes")).alias("r")
            .join(limits.alias("l"), F.col("r.stratum").eqNullSafe(F.col("l.stratum")))
            .select("r.stratum", "shares", "good", F.explode("choices").alias("c"))
            .groupBy("stratum", "c").agg(F.count_if(good).alias("n_good"), F.count_if(good & out).alias("good_rejected"),
                                         F.count_if(~good & out).alias("bad_rejected")))
    tried = held.withColumn("p_value", binomial_cdf(F.col("good_rejected"), F.col("n_good"), max_false_rejection))
    gain = F.col("bad_rejected") - penalty * F.col("good_rejected")
    best = F.max_by(F.struct("c.cutoffs", "n_good", "good_rejected", "bad_rejected", "p_value"),
                    F.struct(gain, -F.col("c.strictness")))
    return (tried.where((F.col("n_good") > 0) & (F.col("p_value") <= error / tests))
            .groupBy("stratum").agg(best.alias("b")).select("stratum", "b.*"))


def judged(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``docs`` (from ``measured``) with ``kept``: passes the base rule and its stratum's cutoffs."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), "cutoffs")
    out = F.coalesce(_exceeds(F.col("shares"), F.col("cutoffs")), F.lit(False))
    return (docs.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~out).drop("_stratum", "cutoffs"))


def quality_rules(docs: DataFrame, labels: DataFrame, with_rows: bool = False) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, lang, any others) measured and judged by cutoffs learned from ``labels``.

    ``with_rows`` returns the input row whole in column ``row``, so its columns may
    have any names; without it no text is stored. Null and empty texts have no words and fail the base rule;
    documents without lang form a stratum of their own; repeated rows are judged
    each; an empty table gives an empty result. Without labels only the base rule acts.
    """
    rows = measured(docs)
    rows = stored(rows if with_rows else rows.drop("row"), "measured")
    return judged(rows, stored(learn_cutoffs(rows, labels), "cutoffs"))
