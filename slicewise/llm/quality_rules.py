"""Quality rules on word counts, repetition and how far a text lies from its language."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.session import work_dir

#: Number of most frequent words of a language that its texts are compared by.
COMMON_WORDS = 32
#: Words per language that are counted at a time while looking for the most frequent ones.
TRACKED_WORDS = 20_000
#: Classes of characters, as the pattern of what does not belong to each.
CHARACTER_CLASSES = {"upper": "[^\\p{Lu}]+", "digit": "[^0-9]+", "point": "[^.,;:!?'\"()-]+",
                     "symbol": "[^#*$%&|<>]+"}
#: Distances (0 to 1) above which a text is rejected, and the sizes from which they are judged.
MAX_CLASS_DISTANCE, MIN_CLASS_CHARS = 0.25, 100
MAX_WORD_DISTANCE, MIN_COMMON_WORDS = 0.4, 60

_SPACE = "[\\x20\\x09-\\x0D]+"


def _windows(codes: Column, size: int = 5) -> Column:
    """One number for each window of ``size`` neighbouring codes."""
    shifted = F.arrays_zip(*(F.slice(codes, i + 1, F.size(codes)) for i in range(size)))
    return F.when(F.size(codes) >= size, F.transform(
        F.slice(shifted, 1, F.size(codes) - size + 1), lambda window: F.xxhash64(window)))


def _uses(word: Column) -> Column:
    """How often a word stands in ``known``, where every word has a space on each side."""
    left = F.octet_length(F.replace(F.col("known"), F.concat(F.lit(" "), word, F.lit(" ")), F.lit("")))
    return ((F.octet_length("known") - left) / (F.octet_length(word) + 2)).cast("int")


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 size: int = COMMON_WORDS) -> DataFrame:
    """Per language (``of``; NULL is one too) its most frequent words over all texts, as the array
    ``frequent``. Of equally frequent words the alphabetically first are taken; a language with
    fewer words has them all.

    A sketch of ``TRACKED_WORDS`` words per language counts them, so that the many rare words are
    never shuffled. Its counts are exact up to about 0.01 % of all words, far below the share of a
    common word.
    """
    words = docs.select(F.col(lang_col).cast("string").alias("of"),
                        F.explode(F.split(text_col, _SPACE)).alias("word")).where("word <> ''")
    top = words.groupBy("of").agg(
        F.expr(f"approx_top_k(word, {2 * size}, {TRACKED_WORDS})").alias("top"))
    order = F.sort_array(F.transform("top", lambda found: F.struct((-found["count"]).alias("order"), found["item"].alias("item"))))
    return top.select("of", F.slice(order, 1, size)["item"].alias("frequent"))


def text_measures(docs: DataFrame, frequent: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per input row: ``id``, ``lang``, the counts that the rules use, and the histograms
    ``classes`` (characters per class) and ``common`` (uses of each word that ``frequent`` lists for
    the language, then of all others)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       text.alias("text")) \
        .join(frequent, F.col("lang").eqNullSafe(F.col("of")), "left") \
        .select("id", "lang", "text", F.coalesce("frequent", F.array().cast("array<string>"))
                .alias("frequent"), F.array_remove(F.split("text", _SPACE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    joined = F.array_join("words", "")
    classes = [F.char_length(F.regexp_replace("joined", other, ""))
               for other in CHARACTER_CLASSES.values()]
    first = base.select(
        "id", "lang", "frequent", "words",
        F.transform("words", lambda word: F.xxhash64(word)).alias("codes"),
        joined.alias("joined"), lines.alias("lines"),
        F.concat(F.lit(" "), F.array_join(F.filter(
            "words", lambda word: F.array_contains("frequent", word)), "  "), F.lit(" ")).alias("known"))
    second = first.select(
        "id", "lang", F.size("words").cast("long").alias("n_words"),
        F.char_length("joined").cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("codes")).alias("windows"), F.array(*classes).alias("classes"),
        F.transform("frequent", _uses).alias("common"))
    # Only texts with a repeated window need its places: sort windows, keep those equal to a
    # neighbour, and add up the words that each next place newly covers.
    placed = F.sort_array(F.transform("windows", lambda code, i: F.struct(
        code.alias("code"), i.alias("at"))))
    third = second.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    starts = F.sort_array(F.transform(F.filter("placed", lambda item, i: F.coalesce(
        item["code"] == F.get("placed", i - 1)["code"], F.lit(False)) | F.coalesce(
        item["code"] == F.get("placed", i + 1)["code"], F.lit(False))), lambda item: item["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(-5).alias("last")),
        lambda done, at: F.struct((done["words"] + F.least(F.lit(5), at - done["last"]))
                                  .alias("words"), at.alias("last")), lambda done: done["words"])
    return third.select("id", "lang", "n_words", "word_chars",
                        F.element_at("classes", -1).cast("long").alias("n_symbols"), "n_dup_lines",
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
                        F.array_append("classes", (F.col("word_chars") - F.aggregate(
                            "classes", F.lit(0), lambda a, b: a + b)).cast("int")).alias("classes"),
                        F.array_append("common", (F.col("n_words") - F.aggregate(
                            "common", F.lit(0), lambda a, b: a + b)).cast("int")).alias("common"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda n: n / F.when(total > 0, total))


def _distance(one: Column, other: Column) -> Column:
    """The Jensen-Shannon distance of two histograms of shares, from 0 to 1."""
    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(one, other, lambda a, b: (term(a, b) + term(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Judge each whole text; one row per input row.

    Columns: the id; ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier one; ``n_repeat_words``, words in
    five-word windows found more than once; ``base_failed`` for texts of under 10 words or with
    over a fifth of repeated words; ``kept``; and the two distances.

    A text is compared with the mean histograms of all texts of its language (NULL is one too):
    characters by class if it has ``MIN_CLASS_CHARS``, common words if it has
    ``MIN_COMMON_WORDS``. Too large a distance rejects it. A NULL text has no words.

    The common words of each language are learned from its texts first. Their table is stored, so
    that Spark knows its size when it chooses how to join it.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark)}/common-words-{uuid.uuid4().hex}"
    common_words(docs, text_col, lang_col).write.parquet(folder)
    measured = text_measures(docs, spark.read.parquet(folder), id_col, text_col, lang_col).checkpoint()
    shares = measured.withColumns({"class_shares": _shares(F.col("classes")),
                                   "word_shares": _shares(F.col("common"))})

    def mean(name: str, size: int) -> Column:
        return F.array(*(F.coalesce(F.avg(F.get(name, F.lit(i))), F.lit(0.0))
                         for i in range(size)))

    language = shares.groupBy("lang").agg(
        mean("class_shares", len(CHARACTER_CLASSES) + 1).alias("lang_classes"),
        mean("word_shares", COMMON_WORDS + 1).alias("lang_words")) \
        .withColumnRenamed("lang", "of")
    judged = shares.join(language, F.col("lang").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .alias("base_failed"),
        F.when(F.col("word_chars") >= MIN_CLASS_CHARS,
               _distance(F.col("class_shares"), F.col("lang_classes"))).alias("class_distance"),
        F.when(F.col("n_words") >= MIN_COMMON_WORDS,
               _distance(F.col("word_shares"), F.col("lang_words"))).alias("word_distance"))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) \
        & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    columns = judged.columns
    return judged.withColumn("kept", ~F.col("base_failed") & near).select(
        *columns[:7], "kept", *columns[7:])
