"""Quality rules for texts: repetition and length, then divergence from the language's usual histograms.

Two histograms describe a text: the classes of its characters, and its most common words. The references are
the same counts summed over all documents of a language. The Jensen-Shannon distance tells how far a text
strays. A text that is too short for a histogram to mean anything is not judged by it.

All work is done by built-in expressions, without a shuffle of texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import kept, read_table

SPACES = " \t\n\x0b\f\r"
#: Frequent short words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it was on are as with by at from this be or a an he she not but have "
    "der die das und den von zu mit sich des im dem nicht ein eine als auch es auf für ist "
    "le la les de et en un une que qui dans pour sur est pas par au avec du elle il ne se "
    "el los las y del por con no su para al lo como más o pero sus"
).split()
#: Characters by class; those in none of them are counted as others.
CLASSES = {"upper": "[A-Z]", "digit": "[0-9]", "stop": "[.,;:'\"()?-]", "symbol": "[#*$%&|<>]", "mark": "[!=+/@_{}~^\\\\\\[\\]]",
           "wide": "[^\\x00-\\x7F]"}
LEAST_CHARACTERS = 200
LEAST_COMMON_WORDS = 20
MOST_CLASS_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.75


def measured(docs: DataFrame) -> DataFrame:
    """One row per document: the counts of the rules and both histograms."""
    spellings = COMMON_WORDS + [w.capitalize() for w in COMMON_WORDS]
    text = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(SPACES))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words = text.select(
        "doc_id", "lang", F.length("text").alias("chars"),
        F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("words"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        *(F.regexp_count("text", F.lit(pattern)).cast("long").alias(name) for name, pattern in CLASSES.items()))
    at = lambda i: F.get("words", i)
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2))))
    hashed = words.select(
        "*", F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("words").cast("long").alias("n_words"),
        F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows"),
        F.array_sort(F.transform(F.filter("words", lambda w: w.isin(spellings)), F.lower)).alias("common"))
    # Windows in order of their hash, with their places, where any occurs twice.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))))
    placed = hashed.select("*", placed.alias("placed")).drop("windows", "words")
    hash_at = lambda i: F.get("placed", i)["hash"]
    again = F.filter(F.transform("placed", lambda p, i: F.when(
        (p["hash"] == hash_at(i - 1)) | (p["hash"] == hash_at(i + 1)), p["place"])), lambda place: place.isNotNull())
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate(F.array_sort(again), start, lambda done, place: F.struct(
        (done["words"] + place + 3 - F.greatest(done["end"], place)).alias("words"), (place + 3).alias("end")))
    ends = F.filter(F.transform("common", lambda w, i: F.when(~w.eqNullSafe(F.get("common", i + 1)), i)), lambda i: i.isNotNull())
    counted = placed.select("*", F.coalesce(covered["words"], F.lit(0)).cast("long").alias("n_repeat_words"), ends.alias("ends"))
    count = lambda end, k: F.struct(
        F.get("common", end).alias("word"), (end - F.coalesce(F.get("ends", k - 1), F.lit(-1))).cast("double").alias("count"))
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", F.col("symbol").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        F.array(*(F.col(name).cast("double") for name in CLASSES), (F.col("chars") - sum(map(F.col, CLASSES))).cast("double")).alias("classes"),
        F.transform("ends", count).alias("common"))


def references(measures: DataFrame) -> DataFrame:
    """Histograms by language, summed over all documents; the empty language stands for all of them together."""
    every = measures.select(F.explode(F.array_distinct(F.array("lang", F.lit("")))).alias("lang"), "classes", "common")
    size = len(CLASSES) + 1
    classes = every.groupBy("lang").agg(F.array(*(F.sum(F.get("classes", F.lit(i))) for i in range(size))).alias("usual_classes"))
    words = every.select("lang", F.inline("common")).groupBy("lang", "word").agg(F.sum("count").alias("count"))
    hits = words.groupBy("lang").agg(F.sum("count").alias("hits"))
    words = words.join(hits, "lang").groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.col("count") / F.col("hits")))).alias("usual_words"))
    return classes.join(words, "lang", "left")


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda done, x: done + x)


def part(p: Column, q: Column) -> Column:
    """What one class adds to the divergence of ``p`` and ``q``, in bits."""
    term = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (term(p) + term(q)) / 2


def judged(measures: DataFrame, usual: DataFrame) -> DataFrame:
    """Add the distances to the language's histograms, null for texts too short to compare."""
    counts = F.transform("common", lambda c: c["count"])
    sums = measures.join(usual, "lang", "left").select(
        *measures.columns, "usual_classes", total(F.col("classes")).alias("chars"), total(F.col("usual_classes")).alias("usual_chars"),
        total(counts).alias("hits"), F.transform(
            "common", lambda c: F.coalesce(F.try_element_at("usual_words", c["word"]), F.lit(0.0))).alias("shares"))
    classes = total(F.zip_with("classes", "usual_classes", lambda a, b: part(a / F.col("chars"), b / F.col("usual_chars"))))
    # A usual word that the text lacks adds half of its share, so only the text's own words are looked up.
    words = F.lit(0.5) + total(F.zip_with("common", "shares", lambda c, share: part(c["count"] / F.col("hits"), share) - share / 2))
    distance = lambda divergence: F.sqrt(F.greatest(divergence, F.lit(0.0)))
    return sums.select(
        *measures.columns, F.when(F.col("chars") >= LEAST_CHARACTERS, distance(classes)).alias("class_distance"),
        F.when(F.col("hits") >= LEAST_COMMON_WORDS, distance(words)).alias("word_distance"))


def text_quality(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs`` (``doc_id, text, lang``).

    ``base_failed`` marks texts under 50 words, or with over half of their words in repeated windows of three.
    ``kept`` texts passed that and are within the allowed distance of their language. A null text counts as empty; a null
    language is compared with all documents. An empty table gives an empty result; other columns are ignored.
    """
    measures = kept(measured(docs), "measures")
    found = judged(measures, kept(references(measures), "references"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = lambda name, most: F.coalesce(F.col(name) <= most, F.lit(True))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & near("class_distance", MOST_CLASS_DISTANCE) & near("word_distance", MOST_WORD_DISTANCE)).alias("kept"),
        "class_distance", "word_distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over all documents."""
    return text_quality(read_table(spark, folder, "documents"))
