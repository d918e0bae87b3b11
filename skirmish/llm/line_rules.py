"""Quality rules: statistics of single documents, and lines that many documents of a host share.

Everything is a column expression or a join. Lines are compared after lower-casing, with digits
and white space levelled; lines without letters, such as the numbers of a table, stay out of it. A line that more
than ``MOST_DOCUMENTS`` documents of a source contain, copies included, is taken for boilerplate and removed; a
document that loses over half of its text is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.tables import ids_to_join, run_folder, table
from skirmish.llm.words import WORD

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MOST_DOCUMENTS = 100
LEAST_LEFT = 0.5


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where a lambda in ``use`` reads it often."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur more than once in the text."""
    def window(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), lambda h, k: F.struct(
            F.xxhash64(h, F.get(hashes, k + 1), F.get(hashes, k + 2)).alias("h"), k.alias("k")))

    def twice(sorted_windows: Column) -> Column:
        same = lambda x, k: F.get(sorted_windows, k)["h"] == x["h"]
        return F.filter(sorted_windows, lambda x, k: F.coalesce(same(x, k + 1), F.lit(False))
                        | F.coalesce(F.when(k > 0, same(x, k - 1)), F.lit(False)))

    found = with_value(F.sort_array(with_value(F.transform(words, lambda w: F.xxhash64(w)), window)), twice)
    return F.size(F.array_distinct(F.flatten(F.transform(found["k"], lambda k: F.array(k, k + 1, k + 2)))))


def written_lines(text: Column) -> Column:
    """The lines of a text that have words."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def characters(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + F.length(line))


def text_key(of: str = "") -> Column:
    """The same for exact copies within a source."""
    return F.xxhash64(f"{of}source", F.coalesce(f"{of}text", F.lit("")))


def shared_lines(docs: DataFrame, most_documents: int) -> DataFrame:
    """For each ``text_key`` with lines that over ``most_documents`` documents of its source contain, their positions (``lost``)."""
    level = lambda line: F.lower(F.regexp_replace(F.trim(line), r"[0-9]+|[\x20\x09-\x0D]+", " "))
    keys = F.transform(F.split("text", "\n"), lambda line, k: F.struct(
        k.alias("at"), F.when(line.rlike(r"\p{L}"), F.xxhash64("source", level(line))).alias("key")))
    folder = run_folder(docs.sparkSession, "line-rules")
    docs.select(text_key().alias("text_key"), F.filter(keys, lambda line: line["key"].isNotNull()).alias("lines")).write.parquet(folder)
    saved = docs.sparkSession.read.parquet(folder)
    found = saved.select(F.explode(F.array_distinct("lines.key")).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    shared = found.where(F.col("n") > most_documents).select("key")
    lines = saved.select("text_key", F.explode("lines").alias("line")).select("text_key", "line.*")
    return lines.join(shared, "key", "left_semi").groupBy("text_key").agg(F.collect_set("at").alias("lost"))


def without_lines(text: Column, lost: Column) -> Column:
    """The text without the lines at the positions ``lost``; the others keep their order."""
    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost)
        return F.array_join(F.transform(places, lambda k: F.get(lines, k)), "\n")

    return F.when(lost.isNull(), text).otherwise(with_value(F.split(text, "\n"), left))


def remove_shared_lines(docs: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """``docs`` with a column ``clean_text``: the text without the lines that too many documents of its source contain."""
    lost = ids_to_join(shared_lines(docs, most_documents)).alias("l")
    clean = without_lines(F.col("d.text"), F.col("l.lost")).alias("clean_text")
    return docs.alias("d").join(lost, text_key("d.") == F.col("l.text_key"), "left").select("d.*", clean)


def apply_line_rules(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, least_left: float = LEAST_LEFT) -> DataFrame:
    """Clean and judge every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``, ``base_failed`` (under 50
    words, or over half of them in repeated windows), ``kept``, ``line_chars`` and
    ``shared_chars``: the characters in lines, and in lines that too many documents of the source
    share; and ``clean_text``, the text without the latter. A NULL text counts as empty, and rows without a source form a source of their own.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    split = remove_shared_lines(docs.select("doc_id", "source", text.alias("text")), most_documents).select(
        "doc_id", "text", "clean_text", words_of(F.col("text")).alias("words"), written_lines(F.col("text")).alias("lines"))
    stats = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        characters(F.col("lines")).alias("line_chars"), characters(written_lines(F.col("clean_text"))).alias("left_chars"), "clean_text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("left_chars") >= least_left * F.col("line_chars"))).alias("kept"),
        "line_chars", (F.col("line_chars") - F.col("left_chars")).alias("shared_chars"), "clean_text")


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rules to table ``documents``; the cleaned texts are in column ``clean_text``."""
    return apply_line_rules(table(spark, folder, "documents"))
