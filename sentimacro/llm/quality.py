"""Quality rules whose cutoffs come with a bound on wrongly rejected documents.

Each rule measures a share of a document, such as repeated words, and rejects
documents at or above a cutoff.  The cutoff is chosen per stratum from
labelled documents.  A cutoff is safe if the exact binomial probability of
so few rejected good documents would be tiny were the true rate above the
limit.  Cutoffs are tested from the laxest on until one fails, which needs no
correction; over rules and strata the error level is divided (Bonferroni).

Everything here is Spark SQL functions; each text is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.session import staged

#: Good documents that all rules together may reject in a stratum, as a share.
FALSE_REJECTIONS = 0.05
#: Probability that any chosen cutoff breaks its limit.
ERROR_LEVEL = 0.05
#: Cutoffs in the order they are tested.
CUTOFFS = [0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.03, 0.02, 0.01]
#: Rules and their share of a document.
RULES = {"symbols": "n_symbols / greatest(word_chars, 1)",
         "exclamations": "n_exclamations / greatest(word_chars, 1)",
         "repeated_words": "n_repeat_words / greatest(n_words, 1)",
         "repeated_lines": "n_dup_lines / greatest(n_lines, 1)"}


def with_text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with counts of the whole text's words, signs and repeats.

    ``n_repeat_words`` counts words inside a run of three words that the text
    holds twice or more.  The runs are hashed and sorted with their positions in the low bits, so
    equal runs meet as neighbours.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"\s+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counted = docs.select(
        *[c for c in docs.columns if c != "text"], words.alias("_words"), lines.alias("_lines"),
        F.length(F.regexp_replace(text, r"\s+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!")))).cast("long").alias("n_exclamations"))
    # Position bits: enough for the longest run of words; the other bits hold the hash.
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"), "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_bits": F.length(F.bin(F.size("_words")))})
    runs = F.expr("""if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3), i ->
        shiftleft(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), _bits) | i))""")
    sorted_runs = counted.withColumn("_runs", F.sort_array(runs.cast("array<bigint>")))
    repeated = F.expr("""transform(filter(_runs, (run, i) ->
        shiftright(run, _bits) <=> shiftright(get(_runs, i + 1), _bits)
        or shiftright(run, _bits) <=> shiftright(get(_runs, i - 1), _bits)),
        run -> run & (shiftleft(1L, _bits) - 1))""")
    placed = sorted_runs.withColumn("_at", repeated)
    covered = F.expr("size(array_distinct(concat(_at, transform(_at, p -> p + 1), transform(_at, p -> p + 2))))")
    return (placed.withColumn("n_repeat_words", covered.cast("long"))
            .drop("_words", "_lines", "_bits", "_runs", "_at"))


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Exact probability of at most ``successes`` in ``trials`` with chance ``rate`` each."""
    odds = f"ln({rate!r}D / (1 - {rate!r}D))"
    start = F.struct((trials * F.log1p(F.lit(-rate))).alias("term"),
                     F.exp(trials * F.log1p(F.lit(-rate))).alias("total"))

    def add(so_far: Column, i: Column) -> Column:
        term = so_far["term"] + F.log((trials - i + 1) / i) + F.expr(odds)
        return F.struct(term.alias("term"), (so_far["total"] + F.exp(term)).alias("total"))

    steps = F.filter(F.sequence(F.lit(0).cast("long"), successes.cast("long")), lambda i: i > 0)
    # Beyond the mean the probability is about a half or more, so no test passes.
    return (F.when(successes >= trials * rate, F.lit(1.0))
            .otherwise(F.aggregate(steps, start, add, lambda end: end["total"])))


def choose_cutoffs(good: DataFrame, stratum: str = "stratum") -> DataFrame:
    """The lowest safe cutoff per stratum and rule from ``good``, labelled good documents.

    ``good`` holds the columns of ``with_text_counts`` and the stratum.  The result has
    one row per stratum with a column ``max_<rule>`` each, null where no cutoff is safe.
    """
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.expr(share).cast("double").alias("share"))
                      for rule, share in RULES.items()])
    counts = (good.select(stratum, F.explode(rules).alias("r")).groupBy(stratum, "r.rule")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.array(*[F.count_if(F.col("r.share") >= cut) for cut in CUTOFFS]).alias("rejected")))
    tests = counts.select(F.count_distinct(stratum) * len(RULES)).first()[0] or 1
    chance = F.transform("rejected", lambda k: binomial_tail(k, F.col("n"), FALSE_REJECTIONS / len(RULES)))
    tested = counts.withColumn("chance", chance)
    first_failure = F.expr(f"array_position(transform(chance, p -> p > {ERROR_LEVEL / tests!r}D), true)")
    passed = F.when(first_failure == 0, len(CUTOFFS)).otherwise(first_failure - 1)
    cutoffs = F.array(*[F.lit(cut) for cut in CUTOFFS])
    chosen = tested.select(stratum, "rule", F.get(cutoffs, (passed - 1).cast("int")).alias("cutoff"))
    return chosen.groupBy(stratum).agg(*[
        F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"max_{rule}") for rule in RULES])


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text and the stratum column).

    ``labels`` (doc_id, quality) marks good documents with 1.  A document
    fails the base rule with under 50 words or with more than half of its words in repeated
    runs.  ``kept`` also needs every share below its stratum's cutoff; where too few good
    documents are labelled for a safe cutoff, the rule rejects nothing.  Null strata form
    one of their own.
    """
    counts = staged(with_text_counts(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))), "text-counts")
    counts = counts.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    cutoffs = choose_cutoffs(counts.where("not base_failed").join(good, "doc_id", "left_semi"))
    passes = [F.coalesce(F.expr(share) < F.col(f"max_{rule}"), F.lit(True)) for rule, share in RULES.items()]
    verdict = ~F.col("base_failed")
    for passed in passes:
        verdict = verdict & passed
    return counts.join(cutoffs, "stratum", "left").withColumn("kept", verdict)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base rule and risk-controlled verdict for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    return judge_documents(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
