"""Quality rules: counts of each text, and its divergence from how its language usually looks.

Every document gets two histograms: characters by class (lower-case letters,
capitals, digits, white space, symbols, other), and words by common function
word. The reference of a language is the mean histogram over all its documents.
A document fails when the Jensen-Shannon distance of either histogram to its
language's reference exceeds a threshold; short texts, whose histograms say
little, pass. A text whose language is unknown or has no reference is compared with
the nearest one, and its words never fail it: few listed words are no fault in
another language. All of it is DataFrame operations; the text is read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.llm.columns import SPACE_RUN, let, words
from stocktally.session import materialize

# Frequent function words by language; any word outside a list counts as "other".
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "with", "as", "by", "this", "are"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
}
VOCABULARY = sorted({word for listed in COMMON_WORDS.values() for word in listed})
WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the rules; distances are between 0 (equal) and 1 (disjoint)."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_chars_for_classes: int = 200
    max_class_distance: float = 0.32
    min_words_for_vocabulary: int = 150
    max_vocabulary_distance: float = 0.28


def _repeated_words(found: Column) -> Column:
    """Words that lie in a five-word window occurring at least twice in the text."""

    def covered(starts: Column) -> Column:
        # Each start covers the words up to the next start, five at most.
        reach = F.transform(starts, lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def starts_of_repeats(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda x, j: (
            F.coalesce(F.get(ordered, j - 1)["hash"] == x["hash"], F.lit(False))
            | F.coalesce(F.get(ordered, j + 1)["hash"] == x["hash"], F.lit(False))))
        return F.array_sort(F.transform(repeated, lambda x: x["at"]))

    def of_windows(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(let(ordered, starts_of_repeats), covered))

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(F.slice(hashes, F.lit(1), F.size(hashes) - WINDOW + 1), lambda h, i: F.xxhash64(
            h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return let(windows, of_windows)

    return F.when(F.size(found) <= WINDOW, F.lit(0)).otherwise(
        let(F.transform(found, lambda word: F.xxhash64(word)), of_hashes))


def _vocabulary_counts(found: Column) -> Column:
    """How often each word of VOCABULARY occurs, as an array in its order."""
    common = F.filter(found, lambda word: word.isin(VOCABULARY))

    def count(joined: Column, word: str) -> Column:
        without = F.replace(joined, F.lit(f"|{word}|"), F.lit(""))
        return ((F.length(joined) - F.length(without)) / (len(word) + 2)).cast("int")

    return let(F.concat(F.lit("|"), F.array_join(common, "||"), F.lit("|")),
               lambda joined: F.array(*[count(joined, word) for word in VOCABULARY]))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _shares(counts: Column, total: Column) -> Column:
    """An array of counts as shares of ``total``; zeros where that is zero."""
    return F.transform(counts, lambda n: F.when(total > 0, n / total).otherwise(F.lit(0.0)))


def _of_words(found: Column) -> Column:
    def with_others(listed: Column) -> Column:
        others = F.size(found) - F.aggregate(listed, F.lit(0), lambda total, n: total + n)
        return F.concat(listed, F.array(others))

    return F.struct(F.size(found).cast("long").alias("n_words"),
                    _repeated_words(found).cast("long").alias("n_repeat_words"),
                    _shares(let(_vocabulary_counts(found), with_others), F.size(found)).alias("vocabulary"))


def _of_characters(body: Column) -> Column:
    # Each class is removed in turn, so only the first pass reads the whole text.
    stages = ["\\p{Ll}+", SPACE_RUN, "\\p{Lu}+", "\\p{N}+", "[#*$%&|<>]+", "[\\p{Lo}\\p{M}]+"]

    def counts(rest: Column, left: list[str], seen: list[Column]) -> Column:
        if not left:
            return F.array(*seen, F.length(rest))
        return let(F.regexp_replace(rest, left[0], ""), lambda less: counts(
            less, left[1:], [*seen, F.length(rest) - F.length(less)]))

    def summary(classes: Column) -> Column:
        total, caseless = F.length(body), classes[5]
        middle = [classes[i] for i in range(1, 5)]
        # Scripts without capitals are "other" in the listed languages, and ordinary letters elsewhere.
        return F.struct(total.cast("long").alias("n_chars"), (total - classes[1]).cast("long").alias("word_chars"),
                        classes[4].cast("long").alias("n_symbols"),
                        _shares(F.array(classes[0], *middle, caseless + classes[6]), total).alias("shares"),
                        _shares(F.array(classes[0] + caseless, *middle, classes[6]), total).alias("any_script"))

    return let(counts(body, stages, []), summary)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``counts`` in place of the text; a NULL text has no words."""
    return docs.withColumn("counts", let(F.coalesce(F.col(text), F.lit("")), lambda body: F.struct(
        let(words(body), _of_words).alias("words"), _of_characters(body).alias("characters"),
        _repeated_lines(body).cast("long").alias("n_dup_lines")))).drop(text)


def language_references(counted: DataFrame, rules: QualityRules, lang: str = "lang") -> DataFrame:
    """Mean histograms of all documents of each language that are long enough to say something.

    One row with an array ``__references``: an element per language of COMMON_WORDS that
    occurs, or, if none does, one (NULL language) over all long documents.
    """
    shares = (counted.filter(F.col("counts.words.n_words") >= rules.min_words_for_vocabulary)
              .select(_listed(lang).alias("language"), _classes(lang).alias("c"),
                      F.col("counts.words.vocabulary").alias("v")))
    means = [F.array(*[F.avg(F.col("c")[i]) for i in range(6)]).alias("classes"),
             F.array(*[F.avg(F.col("v")[i]) for i in range(len(VOCABULARY) + 1)]).alias("vocabulary")]
    found = shares.groupBy("language").agg(*means).agg(
        F.collect_list(F.struct("language", "classes", "vocabulary")).alias("found"))
    listed = F.filter("found", lambda reference: reference["language"].isNotNull())
    return found.select(F.when(F.size(listed) > 0, listed).otherwise(F.col("found")).alias("__references"))


def _listed(lang: str) -> Column:
    return F.when(F.col(lang).isin(list(COMMON_WORDS)), F.col(lang))


def _classes(lang: str) -> Column:
    characters = F.col("counts.characters")
    return F.when(_listed(lang).isNotNull(), characters["shares"]).otherwise(characters["any_script"])


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of shares; 0 for equal ones, 1 for disjoint ones."""

    def part(x: Column, other: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + other))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, t: s + t) / 2))


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """Judge every document; returns the other columns of ``docs`` with counts, distances and ``kept``.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (BIGINT),
    base_failed, class_distance, vocabulary_distance and kept. Columns of ``docs``
    with one of these names are replaced. A NULL or empty text has no words and so
    fails. NULL languages and those without a reference get the smallest distances to
    any reference, and their vocabulary_distance never decides; the distances are NULL
    if the table has no long text. Repeated rows are judged alike; an empty table gives
    an empty result.
    """
    counted = materialize(text_counts(docs.drop("counts"), text), "text-counts")
    joined = counted.crossJoin(F.broadcast(language_references(counted, rules, lang)))  # a single row
    own = F.filter("__references", lambda reference: reference["language"] == _listed(lang))
    joined = joined.withColumn("__own", own).withColumn(
        "__references", F.when(F.size("__own") > 0, F.col("__own")).otherwise(F.col("__references")))

    def nearest(shares: Column, histogram: str) -> Column:
        return F.array_min(F.transform("__references", lambda reference: jensen_shannon(shares, reference[histogram])))

    n_words, repeats = F.col("counts.words.n_words"), F.col("counts.words.n_repeat_words")
    judged = joined.withColumns({
        "n_words": n_words,
        "word_chars": F.col("counts.characters.word_chars"),
        "n_symbols": F.col("counts.characters.n_symbols"),
        "n_dup_lines": F.col("counts.n_dup_lines"),
        "n_repeat_words": repeats,
        "base_failed": (n_words < rules.min_words) | (100 * repeats > rules.max_repeat_percent * n_words),
        "class_distance": nearest(_classes(lang), "classes"),
        "vocabulary_distance": nearest(F.col("counts.words.vocabulary"), "vocabulary"),
    })
    strange = (((F.col("counts.characters.n_chars") >= rules.min_chars_for_classes)
                & (F.col("class_distance") > rules.max_class_distance))
               | ((F.size("__own") > 0) & (F.col("n_words") >= rules.min_words_for_vocabulary)
                  & (F.col("vocabulary_distance") > rules.max_vocabulary_distance)))
    return (judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False)))
            .drop("counts", "__references", "__own"))
