"""Document fingerprints from terms of medium rarity (I-Match).

The lexicon holds the terms whose inverse document frequency lies in a band:
neither so common that every text has them nor so rare that a typing error
makes a new one.  The top byte of a term's hash divides it into 256 subsets.  For each
subset, a text's distinct terms in it are sorted and hashed, and the fingerprint lists these
hashes.  An edit changes only the hashes of subsets that hold an edited term, so the
share of equal ones tells how alike two texts are.

Everything here is Spark SQL functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Inverse document frequency of lexicon terms, in powers of two.  The upper end bounds the
#: lexicon: terms in at least 1 of 2^8 texts are at most 2^8 times as many as the distinct
#: terms of an average text.
IDF_BAND = (3, 8)
_SLOTS = 4096


def term_hashes(text: Column) -> Column:
    """Sorted distinct hashes of a text's lower-cased words."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"))
    hashes = F.transform(words, lambda word: F.when(word != "", F.xxhash64(word)))
    return F.sort_array(F.array_compact(hashes))


def build_lexicon(docs: DataFrame) -> list[int]:
    """Hashes of the terms of all ``docs`` whose inverse document frequency is in the band."""
    terms = docs.select(F.explode(term_hashes(F.col("text"))).alias("term"))
    n = docs.count()
    low, high = n / 2 ** IDF_BAND[1], n / 2 ** IDF_BAND[0]
    return [row.term for row in terms.groupBy("term").count().where(F.col("count").between(low, high))
            .select("term").orderBy("term").toLocalIterator()]


def fingerprint(text: Column, lexicon: list[int]) -> Column:
    """The text's subset hashes as an array of integers, ordered by subset.

    A text without lexicon terms gets one hash of all its characters, so that
    equal texts always have equal fingerprints and others have different ones.
    """
    slots: list[list[int]] = [[] for _ in range(_SLOTS)]
    for term in lexicon:
        slots[term % _SLOTS].append(term)
    table = F.from_json(F.lit(json.dumps(slots)), "array<array<bigint>>")
    known = F.filter(term_hashes(text), lambda term: F.array_contains(
        F.get(table, F.pmod(term, F.lit(_SLOTS)).cast("int")), term))

    def add(done: Column, term: Column) -> Column:
        """Appends a subset's first term; a further one changes that subset's hash."""
        last = F.element_at(done, -1)
        joined = F.shiftleft(F.shiftrightunsigned(term, 56), 56).bitwiseOR(
            F.shiftrightunsigned(F.xxhash64(last, term), 8))
        same = (F.size(done) > 0) & (F.shiftrightunsigned(F.get(done, F.size(done) - 1), 56)
                                     == F.shiftrightunsigned(term, 56))
        return F.when(same, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))) \
            .otherwise(F.array_append(done, term))

    hashes = F.aggregate(known, F.expr("cast(array() as array<bigint>)"), add)
    whole = F.array(F.xxhash64(F.coalesce(text, F.lit(""))))
    return F.transform(F.array(hashes), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))[0]


def as_text(hashes: Column) -> Column:
    """A fingerprint as one string: the upper 32 bits of each hash in hexadecimal digits."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(F.shiftrightunsigned(h, 32)), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Share of two fingerprints' hashes that both have, from 0 to 1."""
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` from the row with the next doc_id; the first follows the last.

    Rows go to ranges of doc_id that start at existing ids.  The first row of each range also
    visits the range before it, so no window spans the whole table.
    Null ids come first and equal ids follow their text.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    cuts = docs.agg(F.min(key), F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 20 * ranges))
    least, found = cuts.first()
    starts = sorted({least, *(found or [])} - {None})
    literal = F.array(*[F.lit(start).cast("bigint") for start in starts])
    place = F.size(F.filter(literal, lambda start: start <= F.col("_key")))
    keyed = docs.withColumn("_key", key).withColumn("_range", place)
    visits = F.array(
        F.struct(F.col("_range").alias("_at"), F.lit(0).alias("_visit")),
        F.when((F.col("_range") > 1) & F.array_contains(literal, F.col("_key")),
               F.struct((F.col("_range") - 1).alias("_at"), F.lit(1).alias("_visit"))),
        F.when(F.col("_key") == least, F.struct(F.lit(len(starts)).alias("_at"), F.lit(2).alias("_visit"))))
    rows = keyed.select(*docs.columns, "_key", F.explode(F.array_compact(visits)).alias("_v")) \
        .select(*docs.columns, "_key", "_v.*")
    order = Window.partitionBy("_at").orderBy("_visit", "_key", "text")
    return (rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("_visit = 0").drop("_key", "_at", "_visit"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row, of an edited text, and their likeness.

    The edited text has its last half, rounded down, replaced by as many first
    characters of the next document.  The result also has the edited text itself.
    """
    lexicon = build_lexicon(docs)
    printed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("hashes", fingerprint(F.col("text"), lexicon))
    joined = with_next(printed, ["text", "hashes"]).withColumn("n_chars", F.length("text").cast("long"))
    edited = joined.withColumn("edited_text", F.expr(
        "concat(substring(text, 1, cast(n_chars - n_chars div 2 as int)),"
        " substring(next_text, 1, cast(n_chars div 2 as int)))"))
    return edited.withColumn("edited_hashes", fingerprint(F.col("edited_text"), lexicon))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and how alike it is to an edited copy and to the next document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    return compare_with_edits(docs).select(
        "doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"), as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
