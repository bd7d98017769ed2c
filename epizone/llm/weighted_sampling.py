"""Fingerprints by consistent weighted sampling, in DataFrame functions only.

A text is a set of words, each weighted by the characters it covers.  For every one of
``SAMPLES`` draws, each word gets a value from gamma-distributed random numbers that its hash
fixes; the word with the least value, and the level its weight reaches, are the sample.  Two
texts draw the same sample with a probability equal to the generalised Jaccard similarity
of their weighted words, so the share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epizone.llm.runtime import read_table

SAMPLES = 32
#: Documents in one stretch of ids that is ordered together.
STRETCH_DOCUMENTS = 1024
#: Stretches up to this number are sent to all tasks to find their first documents.
BROADCAST_STRETCHES = 1_000_000


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1 from 21 of the bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(0x1FFFFF) + 0.5) / float(1 << 21)


def _draw(term: str, log_weight: str, k: int) -> Column:
    """One draw of one word: its value in the upper half of a long, the sample in the lower."""
    one, two = F.xxhash64(term, F.lit(k)), F.xxhash64(term, F.lit(-1 - k))
    r = -F.ln(_uniform(one, 0) * _uniform(one, 21))
    c = -F.ln(_uniform(two, 0) * _uniform(two, 21))
    beta = _uniform(one, 42)
    level = F.floor(F.col(log_weight) / r + beta)
    value = F.ln(c) - r * (level - beta + 1)
    return F.shiftleft(((value + 80) * (1 << 24)).cast("long"), 32).bitwiseOR(
        F.xxhash64(term, level).bitwiseAND(0xFFFFFFFF))


def weighted_samples(texts: DataFrame, by: list[str], text: str = "text",
                     samples: int = SAMPLES) -> DataFrame:
    """``by`` and ``samples``, an array, for each row of ``texts``; ``by`` names a row uniquely.

    Words are cut at spaces and line breaks.  Neighbouring spaces give an empty word of next to
    no weight; a null text or one without words has that word alone, so all such texts are alike.
    """
    spaced = F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" "))
    words = texts.select(*by, F.explode(F.split(spaced, " ")).alias("word"))
    terms = words.groupBy(*by, F.xxhash64("word").alias("term")).agg(
        F.ln(F.sum(F.octet_length("word")) + 1e-3).alias("log_weight"))
    drawn = terms.groupBy(*by).agg(
        *[F.min(_draw("term", "log_weight", k)).alias(f"s{k}") for k in range(samples)])
    return drawn.select(*by, F.array(*[
        F.col(f"s{k}").bitwiseAND(0xFFFFFFFF) for k in range(samples)]).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)
    return F.size(same) / F.size(a)


def as_text(samples: Column) -> Column:
    """Samples as hexadecimal text, eight digits each."""
    return F.lower(F.concat_ws("", F.transform(samples, lambda x: F.lpad(F.hex(x), 8, "0"))))


def with_next(documents: DataFrame) -> DataFrame:
    """``stretch, place, doc_id, text, next_text`` in falling order of ``doc_id``; last comes first.

    Documents are ordered inside stretches of ids, and the first document of each stretch is
    also given to the stretch before it, so texts move once and no task orders them all.
    A null id comes after all others; rows that repeat an id are ordered by their texts.
    """
    spread = documents.agg(
        F.count("doc_id").alias("n"), F.min("doc_id").alias("low"),
        F.percentile_approx("doc_id", [0.25, 0.75]).alias("middle")).first()
    low, middle = (spread.low, spread.middle) if spread.n else (0, [0, 0])
    width = max(1, 2 * (middle[1] - middle[0]) * STRETCH_DOCUMENTS // max(spread.n, 1))
    placed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "stretch", F.coalesce(F.floor((F.col("doc_id") - low) / width), F.lit(-1)))
    tops = placed.groupBy("stretch").agg(F.max("doc_id").alias("top"))
    order = Window.orderBy("stretch")
    tops = tops.select("stretch", "top", F.coalesce(
        F.lead("stretch").over(order), F.min("stretch").over(Window.partitionBy())).alias("goes_to"))
    tops = tops.withColumnRenamed("stretch", "s")
    if tops.count() <= BROADCAST_STRETCHES:
        tops = F.broadcast(tops)
    heads = placed.join(tops, (F.col("stretch") == F.col("s"))
                        & F.col("doc_id").eqNullSafe(F.col("top")))
    heads = heads.groupBy(F.col("goes_to").alias("stretch")).agg(F.max("text").alias("text"))
    both = placed.withColumn("head", F.lit(False)).unionByName(
        heads.withColumn("head", F.lit(True)), allowMissingColumns=True)
    # A text becomes many weighted words, so the tasks get a quarter of the usual share.
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = both.repartition(parts, "stretch")
    inside = Window.partitionBy("stretch").orderBy(
        "head", F.col("doc_id").desc_nulls_last(), F.col("text").desc())
    return both.select("stretch", F.row_number().over(inside).alias("place"), "doc_id", "text",
                       F.lead("text").over(inside).alias("next_text"), "head")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents, each also with its last third replaced, and compare.

    The last third of a text's characters gives way to as many first ones of the next
    document's.  Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint``,
    and ``near_edited`` and ``near_next``, the likeness to the edited text and to the next
    document.  With ``SAMPLES`` draws a likeness p has a standard error of sqrt(p (1 - p) / SAMPLES),
    at most 0.09 for 32.
    """
    documents = read_table(spark, tables_dir, "documents")
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    texts = with_next(documents).withColumn("edited", F.when(~F.col("head"), F.concat(
        F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))))
    versions = texts.select("stretch", "place", F.posexplode(F.when(
        F.col("head"), F.array("text")).otherwise(F.array("text", "edited"))).alias(
        "version", "text"))
    drawn = weighted_samples(versions, ["stretch", "place", "version"])
    prints = drawn.groupBy("stretch", "place").agg(
        F.max(F.when(F.col("version") == 0, F.col("samples"))).alias("own"),
        F.max(F.when(F.col("version") == 1, F.col("samples"))).alias("edited"))
    prints = prints.withColumn("next", F.lead("own").over(
        Window.partitionBy("stretch").orderBy("place")))
    facts = texts.where(~F.col("head")).select(
        "stretch", "place", "doc_id", n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    return facts.join(prints, ["stretch", "place"]).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
