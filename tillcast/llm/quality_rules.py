"""Quality rules whose cutoffs are set under a guaranteed limit on wrongly dropped documents.

Each rule drops documents whose measure (symbols per word, capitals, repeated lines, ...) lies above
a cutoff, one for each stratum, such as a language. Labelled documents are dealt into two halves. The
first shows which rules find bad documents at all. The second sets their cutoffs: of the ``n`` good
documents of a stratum, a cutoff leaves at most ``k`` above it, where ``k`` is the greatest count
that draws at the allowed rate stay within only by a chance of ``risk``, divided by the number of
cutoffs to be set. So with a confidence of ``1 - risk``, no stratum loses more than ``most_lost`` of
its good documents. A rule with too few labels for that gets no cutoff.

All of it is column expressions; a document's words and windows never leave its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import kept_step
from tillcast.operators.ordering import running_totals

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: What each rule measures. Documents are dropped for a high value.
RULES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / word_chars",
    "long_words": "word_chars / n_words",
    "short_words": "- word_chars / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "repeated_words": "n_repeat_words / n_words",
}


def _paired(hashes: str, apart: int) -> Column:
    """A hash of each entry with the one ``apart`` places on: it stands for twice as many words."""
    n = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(apart + 1), n),
                      lambda a, b: F.xxhash64(a, b))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its counts: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_capitals``, ``n_dup_lines`` (lines with a word, equal to an earlier one) and
    ``n_repeat_words`` (words in windows of eight words that occur more than once). All are 0 for
    a NULL text. ``docs`` must not have columns of these names."""
    keep = [F.col(f"`{c}`") for c in docs.columns if c != text]
    names = [f"`{c}`" for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    without = lambda chars: F.length(F.translate(body, chars, ""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    words = F.filter(F.split(body, r"[ \t-\r]+"), lambda x: x != "")
    counted = docs.select(
        *keep, F.transform(words, lambda x: F.xxhash64(x)).alias("_h1"), lines.alias("_lines"),
        without(SPACE).cast("bigint").alias("word_chars"),
        (F.length(body) - without(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"))
    names += ["word_chars", "n_symbols", "n_capitals"]
    # Each step is a column of its own, as a step that is used twice must not be computed twice.
    pairs = counted.select(
        *names, F.size("_h1").cast("bigint").alias("n_words"), _paired("_h1", 1).alias("_h2"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"))
    names += ["n_words", "n_dup_lines"]
    windows = pairs.select(*names, _paired("_h2", 2).alias("_h4")).select(
        *names, _paired("_h4", 4).alias("_h8"))
    # Few texts repeat a window; only theirs are sorted, which brings equal ones together.
    ordered = windows.select(*names, F.when(
        F.size(F.array_distinct("_h8")) < F.size("_h8"),
        F.sort_array(F.transform("_h8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_at"))
    same = lambda x, i: F.get("_at", i)["h"] == x["h"]
    places = F.sort_array(F.transform(F.filter("_at", lambda x, i: same(x, i - 1) | same(x, i + 1)),
                                      lambda x: x["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda s, i: F.struct((i + 8).alias("end"),
                              (s["total"] + i + 8 - F.greatest(s["end"], i)).alias("total")),
        lambda s: s["total"])
    return ordered.select(*names, F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def most_above(n: Column, rate: Column, chance: Column) -> Column:
    """The greatest ``k`` such that ``n`` draws, each a hit at ``rate``, give ``k`` hits or fewer
    with at most this chance: an exact binomial bound. NULL if even no hit is likelier."""
    odds = F.ln(rate) - F.ln(1 - rate)
    start = F.struct((n * F.ln(1 - rate)).alias("term"), (n * F.ln(1 - rate)).alias("sum"),
                     F.when(n * F.ln(1 - rate) <= F.ln(chance), F.lit(0)).cast("bigint").alias("k"))

    def add(s: Column, k: Column) -> Column:
        term = s["term"] + F.ln((n - k + 1) / k) + odds
        high, low = F.greatest(s["sum"], term), F.least(s["sum"], term)
        total = high + F.log1p(F.exp(low - high))
        return F.struct(term.alias("term"), total.alias("sum"),
                        F.when(total <= F.ln(chance), k).otherwise(s["k"]).alias("k"))

    # The count expected is never that unlikely, so the search can end there.
    upto = F.sequence(F.lit(1).cast("bigint"), F.greatest(F.ceil(n * rate), F.lit(1)).cast("bigint"))
    return F.aggregate(upto, start, add, lambda s: s["k"])


def _highest_cutoffs(values: DataFrame, allowed: str) -> DataFrame:
    """For each stratum and rule of ``values`` the lowest cutoff with at most ``allowed`` good
    documents above it, and the good and bad ones above."""
    return (values.where(F.col("good_from") - F.col("good") <= F.col(allowed))
            .groupBy("stratum", "rule").agg(
                F.min("value").alias("cutoff"),
                F.max(F.col("good_from") - F.col("good")).alias("good_above"),
                F.max(F.col("bad_from") - F.col("bad")).alias("bad_above")))


def safe_cutoffs(labelled: DataFrame, most_lost: float = 0.03, risk: float = 0.05) -> DataFrame:
    """``stratum, rule, cutoff`` from ``labelled`` (``doc_id, stratum, good`` and the measures).

    A rule is used in a stratum if, in the first half, more bad than good documents lie above the
    cutoff that leaves a good one there only at the allowed rate. The allowed rate of a stratum is
    shared among its rules."""
    per_rule = labelled.select(
        "stratum", F.col("good").cast("int").alias("good"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("first_half"),
        F.explode(F.map_from_arrays(F.array(*[F.lit(r) for r in RULES]),
                                    F.array(*[F.expr(x) for x in RULES.values()])))
        .alias("rule", "value"))
    # One row for each value, so that a value which most documents share weighs nothing.
    counts = per_rule.groupBy("first_half", "stratum", "rule", "value").agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    values = kept_step(running_totals(
        counts, [F.desc("value")], ["first_half", "stratum", "rule"],
        [("good", "good_from"), ("bad", "bad_from")]), "rule-values")
    n_good = values.groupBy("first_half", "stratum", "rule").agg(F.sum("good").alias("n"))
    of_half = lambda t, first: t.where(F.col("first_half") == first).drop("first_half")
    null_safe = lambda a, b: a.join(b.withColumnRenamed("stratum", "_s").withColumnRenamed("rule", "_r"),
                                    F.col("stratum").eqNullSafe(F.col("_s")) & (F.col("rule") == F.col("_r"))
                                    ).drop("_s", "_r")
    tried = _highest_cutoffs(null_safe(of_half(values, True), of_half(n_good, True).withColumn(
        "allowed", F.floor(F.col("n") * most_lost / len(RULES)))), "allowed")
    useful = kept_step(tried.where("bad_above > good_above").select(
        "stratum", "rule", F.count("*").over(Window.partitionBy("stratum")).alias("rules")), "useful-rules")
    chance = risk / max(1, useful.count())
    limits = null_safe(of_half(n_good, False), useful).select(
        "stratum", "rule", most_above(F.col("n"), most_lost / F.col("rules"), F.lit(chance)).alias("k"))
    return _highest_cutoffs(null_safe(of_half(values, False), limits), "k").select(
        "stratum", "rule", "cutoff")


def judge(docs: DataFrame, labels: DataFrame, most_lost: float = 0.03, risk: float = 0.05,
          doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """For each row of ``docs``: ``doc_id``, its measures, ``base_failed``, ``dropped_by`` (the rules
    that it breaks) and ``kept``.

    Fewer than 20 words, or more than 30% of them in repeated windows, fail a document whatever its
    labels say, so empty and NULL texts always fail. ``labels`` (``doc_id, good``) set the cutoffs of
    the other rules; conflicting labels of one id count for none of them. A NULL stratum is one of
    its own. Rows that share an id are judged each by its own text.
    """
    measured = kept_step(text_measures(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(stratum).alias("stratum"), F.col(text).alias("text")))
        .withColumn("base_failed", (F.col("n_words") < 20)
                    | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)), "text-measures")
    agreed = (labels.where("doc_id is not null and good is not null").groupBy("doc_id")
              .agg(F.min("good").alias("good"), F.max("good").alias("_other"))
              .where("good = _other").drop("_other"))
    cutoffs = safe_cutoffs(measured.where("not base_failed").join(agreed, "doc_id"), most_lost, risk)
    per_stratum = kept_step(cutoffs.groupBy(F.col("stratum").alias("_s")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")), "cutoffs")
    broken = F.array_compact(F.array(*[
        F.when(F.expr(value) > F.col("cutoffs")[rule], F.lit(rule)) for rule, value in RULES.items()]))
    return (measured.join(per_stratum, F.col("stratum").eqNullSafe(F.col("_s")), "left")
            .withColumn("dropped_by", F.when(F.col("base_failed"), F.array().cast("array<string>"))
                        .otherwise(broken))
            .withColumn("kept", ~F.col("base_failed") & (F.size("dropped_by") == 0))
            .drop("_s", "cutoffs"))
