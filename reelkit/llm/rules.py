"""Quality rules for documents, in DataFrame operations only.

Base rules count words, symbols and repeats. Documents that pass them are held
against the languages: the divergence of a document's histogram of character
classes, and of common words, from each language's own shows text that no
language writes, such as shouting, symbol noise or tables. The languages'
histograms are summed over all documents of the collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.session import write_and_reread

#: Common words by language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his are this at from or have an had they you "
          "were which their all we her has there been one",
    "fr": "de la le les et des en un du une que est pour qui dans a par plus pas au sur se ne ce il sont la avec ou "
          "son mais comme on tout nous sa",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er "
          "hat dass sie nach wird bei einer um am sind",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí porque "
          "esta entre cuando muy sin sobre",
}
ALL_COMMON = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
CLASSES = ("space", "upper", "digit", "point", "symbol", "other")
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: Largest Jensen-Shannon distances (0 to 1) from the nearest language.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.28, 0.265
#: Common words say too little about shorter texts.
MIN_WORDS_FOR_COMMON = 150

#: What is left of a text without these has its capitals, digits, points and symbols only.
_COMMON_CHARACTERS = r"[^!-`{-~]++"


def measures(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of every whole text: id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _classes, _common.

    Words are separated by ASCII white space; a null text has none. Repeated
    words are those in windows of three words that the text has twice or more:
    the windows' hashes are sorted to find the repeats, whose places are then
    sorted to count each word once. ``_common`` has the place of each common
    word in ALL_COMMON and how often the text has it.
    """
    spaced = F.col("_text")
    for c in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    places = F.create_map(*[F.lit(x) for i, w in enumerate(ALL_COMMON) for x in (w, i)])
    words = docs.select(
        F.col(id_col), F.col("lang").cast("string").alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text")).withColumns({
            "_words": F.filter(F.split(spaced, " "), lambda x: x != ""),
            "_lines": F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]")),
            "_rare": F.regexp_replace("_text", _COMMON_CHARACTERS, "")})
    counted = words.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count("_rare", F.lit("[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_windows": F.expr("transform(slice(_words, 1, greatest(size(_words) - 2, 0)), "
                           "(x, i) -> xxhash64(x, get(_words, i + 1), get(_words, i + 2)))"),
        "_upper": F.regexp_count("_rare", F.lit("[A-Z]")), "_digit": F.regexp_count("_rare", F.lit("[0-9]")),
        "_known": F.filter("_words", lambda w: w.isin(ALL_COMMON)),
    })
    # The upper hash bits and the place of each window sort as plain numbers; only those whose neighbours share
    # the upper bits are compared by their whole hash.
    repeats = counted.withColumn("_packed", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), null, "
        "sort_array(transform(_windows, (x, i) -> x & -2147483648L | i)))")).withColumn("_maybe", F.expr(
            "transform(filter(_packed, (x, i) -> (x ^ get(_packed, i + 1)) between 0 and 2147483647 "
            "or (x ^ get(_packed, i - 1)) between 0 and 2147483647), x -> int(x & 2147483647))")).withColumn(
        "_sorted", F.expr("array_sort(transform(_maybe, i -> struct(get(_windows, i) as h, i as i)))")).withColumn(
        "_places", F.expr("sort_array(transform(filter(_sorted, (x, i) -> x.h = get(_sorted, i + 1).h "
                          "or x.h = get(_sorted, i - 1).h), x -> x.i))"))
    return repeats.select(
        id_col, "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.expr("coalesce(aggregate(transform(_places, (x, i) -> least(3, coalesce(get(_places, i + 1) - x, 3))), "
               "0L, (a, x) -> a + x), 0L)").alias("n_repeat_words"),
        F.expr("array(length(_text) - word_chars, _upper, _digit, length(_rare) - _upper - _digit - n_symbols, "
               "n_symbols, word_chars - length(_rare))").alias("_classes"),
        F.transform(F.array_distinct("_known"), lambda w: F.struct(
            F.element_at(places, w).alias("i"), F.size(F.filter("_known", lambda x: x == w)).alias("n"))).alias("_common"))


def references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Per language its share of each character class and of each common word, over all documents with enough words."""
    long = measured.where((F.col("n_words") >= MIN_WORDS) & F.col("lang").isin(*COMMON_WORDS))
    rows = long.groupBy("lang").agg(F.sum("n_words"), *[F.sum(F.col("_classes")[k]) for k in range(len(CLASSES))]).collect()
    words = long.select("lang", F.explode("_common").alias("c")).groupBy("lang", "c.i").agg(F.sum("c.n")).collect()
    found = {(lang, i): n for lang, i, n in words}
    return {lang: ([x / sum(classes) for x in classes], [found.get((lang, i), 0) / n for i in range(len(ALL_COMMON))])
            for lang, n, *classes in rows}


def _gain(p: Column, q: Column) -> Column:
    """What a bin adds to the Jensen-Shannon divergence in bits, for shares ``p`` and ``q``."""
    def weight(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x)).otherwise(0.0)
    return (weight(p) + weight(q)) / 2 - weight((p + q) / 2)


def class_distance(shares: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance between shares of character classes and a language's."""
    return F.sqrt(F.greatest(sum((_gain(p, F.lit(q)) for p, q in zip(shares, reference)), F.lit(0.0)), F.lit(0.0)))


def word_distance(common: Column, rest: Column, reference: list[float]) -> Column:
    """The same for common words (i, p) and the share of all others; a word that a text lacks adds half its share."""
    shares = F.lit(reference)
    found = F.aggregate(
        F.transform(common, lambda c: F.struct(c["p"].alias("p"), F.get(shares, c["i"]).alias("q"))), F.lit(0.0),
        lambda a, c: a + _gain(c["p"], c["q"]) - c["q"] / 2)
    known = min(1.0, sum(reference))
    return F.sqrt(F.greatest(found + known / 2 + _gain(rest, F.lit(1 - known)), F.lit(0.0)))


def judge(docs: DataFrame, max_class: float = MAX_CLASS_DISTANCE, max_word: float = MAX_WORD_DISTANCE,
          id_col: str = "doc_id") -> DataFrame:
    """Counts and verdict of every document: id, the counts, class_distance, word_distance, base_failed and kept.

    A document fails the base rules with fewer than 50 words or over half of
    them repeated. Others are rejected if they are too far from all languages,
    by common words only from ``MIN_WORDS_FOR_COMMON`` words on. Distances are those from the nearest language; they are null,
    and nothing more is rejected, where no language has documents. A document whose ``lang`` is null or has no reference
    is never rejected by common words, as it may share none with the languages that have one; all other rules hold for it.
    """
    measured = write_and_reread(measures(docs, id_col), "rule_measures")
    known = references(measured)
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest(F.aggregate("_classes", F.lit(0).cast("bigint"), lambda a, x: a + x), F.lit(1))
    shares = (measured.withColumn("_n", n).withColumn("_chars", chars)
              .withColumns({f"_{c}": F.col("_classes")[k] / F.col("_chars") for k, c in enumerate(CLASSES)})
              .withColumn("_shares", F.transform("_common", lambda c: F.struct(c["i"].alias("i"), (c["n"] / F.col("_n")).alias("p"))))
              .withColumn("_rest", F.aggregate("_shares", F.lit(1.0), lambda a, c: a - c["p"])))

    def nearest(distances: list[Column]) -> Column:
        return F.array_min(F.array(*distances)) if distances else F.lit(None).cast("double")

    return (shares.withColumn("class_distance", nearest([class_distance([F.col(f"_{c}") for c in CLASSES], q)
                                                         for q, _ in known.values()]))
            .withColumn("word_distance", nearest([word_distance(F.col("_shares"), F.col("_rest"), q)
                                                  for _, q in known.values()]))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
            .withColumn("_comparable", F.coalesce(F.col("lang").isin(*known), F.lit(False)) & (F.col("n_words") >= MIN_WORDS_FOR_COMMON))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("class_distance") <= max_class, F.lit(True))
                        & F.coalesce((F.col("word_distance") <= max_word) | ~F.col("_comparable"), F.lit(True)))
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance",
                    "word_distance", "base_failed", "kept"))
