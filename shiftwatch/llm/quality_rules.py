"""Quality rules: a table of thresholds evaluated in one projection of Spark's own functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "as", "with", "be", "by", "are", "this", "at", "from"),
    *("der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "für", "auf", "des", "dem", "sich", "auch"),
    *("le", "la", "les", "de", "et", "un", "une", "que", "qui", "en", "du", "est", "pour", "dans", "par", "au", "aux", "avec"),
    *("el", "los", "las", "y", "del", "se", "por", "con", "no", "para", "su", "al", "lo", "como", "o"),
)
#: The languages of these words.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
#: Letters and their marks in other scripts than the one of these languages.
OTHER_LETTERS = r"[\p{L}\p{M}&&[^\p{IsLatin}\p{IsInherited}]]+"
#: The white space between words, as a character class and as characters.
SPACE, SPACES = r"[\x20\x09-\x0D]+", " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A document fails if `measure` divided by `per` lies outside the bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def failed(self) -> Column:
        """True if the rule is broken; a ratio to nothing breaks none."""
        value = F.try_divide(self.measure, F.col(self.per)) if self.per else F.col(self.measure)
        low = value < self.at_least if self.at_least is not None else F.lit(False)
        high = value > self.at_most if self.at_most is not None else F.lit(False)
        return F.coalesce(low | high, F.lit(False))


#: What every kept document meets.
BASE_RULES = (Rule("few_words", "n_words", at_least=20), Rule("repeated_passages", "n_repeat_words", "n_words", at_most=0.3))
#: Further signs of text that isn't prose: tables and markup, capitals, word lists, copied lines, stutter, broken words.
PROSE_RULES = (
    Rule("symbols", "n_symbols", "word_chars", at_most=0.06),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.3),
    Rule("few_stop_words", "n_stop_words", "n_listed_words", at_least=0.04),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.4),
    Rule("stutter", "n_stutters", "n_words", at_most=0.2),
    Rule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
)


def text_measures(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), lang: str | None = None) -> DataFrame:
    """The columns `keep` and each text's counts that rules refer to; null counts as empty.

    n_words and word_chars (code points in words), n_symbols, n_capitals (A-Z),
    n_lines with a word and n_dup_lines equal to an earlier one, n_stop_words,
    n_stutters (words equal to the one before) and n_repeat_words (words in
    windows of eight words that occur twice or more, the first one included).
    n_listed_words is n_words, but 0 where STOP_WORDS can't tell: most of the text
    is in another script, or the column `lang` names another language.
    """
    # Each step is its own projection, so that arrays are made once and not again in every expression.
    body = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(f"`{c}`") for c in keep]
    listed = F.coalesce(F.lower(F.substring(lang, 1, 2)).isin(*STOP_WORD_LANGUAGES), F.lit(True)) if lang else F.lit(True)
    words = docs.select(*kept, listed.alias("listed_"), body.alias("body_"), F.array_remove(F.split(body, SPACE), "").alias("words_"))
    position = F.sequence(F.lit(0), F.col("n_words") - WINDOW_WORDS)
    without = lambda characters: F.length("body_") - F.length(F.translate("body_", characters, ""))
    word_chars = F.length(F.translate("body_", SPACES, ""))
    # Such letters take two bytes or more, so most texts needn't be searched for them.
    may_be_other = 2 * (F.octet_length("body_") - F.length("body_")) > word_chars
    other = may_be_other & (2 * (F.length("body_") - F.length(F.regexp_replace("body_", OTHER_LETTERS, ""))) > word_chars)
    lines = F.filter(F.split("body_", "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counted = words.select(
        *kept,
        "words_",
        F.size("words_").cast("long").alias("n_words"),
        F.when(F.col("listed_") & ~other, F.size("words_")).otherwise(0).cast("long").alias("n_listed_words"),
        word_chars.cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        lines.alias("lines_"),
    )
    hashed = counted.select(
        *kept,
        *("n_words", "n_listed_words", "word_chars", "n_symbols", "n_capitals"),
        F.size("lines_").cast("long").alias("n_lines"),
        (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words_", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.filter("words_", lambda w, i: w == F.get("words_", i - 1))).cast("long").alias("n_stutters"),
        F.when(F.col("n_words") >= WINDOW_WORDS, F.transform(position, lambda i: F.xxhash64(F.slice("words_", i + 1, WINDOW_WORDS)))).alias("windows_"),
    )
    some_repeat = F.size(F.array_distinct("windows_")) < F.size("windows_")
    measures = hashed.columns[len(keep) : -1]
    ordered = hashed.select(*kept, *measures, F.when(some_repeat, F.array_sort(F.transform("windows_", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("ordered_"))
    same = lambda x, i: (x["hash"] == F.get("ordered_", i - 1)["hash"]) | (x["hash"] == F.get("ordered_", i + 1)["hash"])
    repeated = F.array_sort(F.transform(F.filter("ordered_", same), lambda x: x["at"]))
    starts = ordered.select(*kept, *measures, repeated.alias("starts_"))
    # A window adds the words up to the next repeated window's start, eight at most.
    added = F.transform("starts_", lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts_", i + 1) - at, F.lit(WINDOW_WORDS))).cast("long"))
    covered = F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))
    return starts.select(*kept, *measures, covered.alias("n_repeat_words"))


def apply_rules(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, further: tuple[Rule, ...] = PROSE_RULES, text: str = "text", keep: tuple[str, ...] = ("doc_id",), lang: str | None = None) -> DataFrame:
    """The columns `keep`, every measure, base_failed, failed_rules and kept, one row per document.

    failed_rules lists the names of all broken rules in order; a document is
    kept if it breaks none. Null and empty texts have zero words and fail.
    """
    measured = text_measures(docs, text, keep, lang)
    base_failed = F.greatest(F.lit(False), F.lit(False), *(r.failed() for r in base))
    broken = F.array_compact(F.array(*(F.when(r.failed(), F.lit(r.name)) for r in (*base, *further))))
    # The partition's number, which is never negative, keeps a filter on `kept` above this projection. Pushed
    # below, it would compute the arrays of the measures again wherever it refers to them.
    kept = (F.size("failed_rules") == 0) & (F.spark_partition_id() >= 0)
    return measured.withColumns({"base_failed": base_failed, "failed_rules": broken}).withColumn("kept", kept)
