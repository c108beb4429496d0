"""Quality rules: text signals, and lines that many documents of a host share.

Lines such as licence notes or menus say nothing about the document they stand in.  Lines
are normalised and hashed; a line that too large a part of a host's documents holds is
removed, and a document with too little left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.llm.frames import SPACE, WORD, documents, saved

#: Words of a window in which repeats are looked for.
WINDOW = 5
#: A document needs so many words.
MIN_WORDS = 10
#: A document is depleted if less than this share of its words, and less than MIN_WORDS, are left.
MIN_SHARE_LEFT = 0.2
#: At most this percentage of the words may lie in repeated windows.
MAX_REPEAT_PERCENT = 20
#: A line is frequent in more than this share of a host's documents, and in more than MIN_DOCUMENTS.
MAX_LINE_SHARE = 0.005
MIN_DOCUMENTS = 10


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACE, " "))))


def _repeated_words(order: Column) -> Column:
    """Words covered by windows that occur twice; ``order`` holds (hash, at) of all windows, sorted."""
    twice = F.filter(
        order,
        lambda w, i: ((i > 0) & (F.get(order, i - 1)["hash"] == w["hash"]))
        | F.coalesce(F.get(order, i + 1)["hash"] == w["hash"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(twice, lambda w: w["at"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        starts,
        start,
        lambda done, at: F.struct(
            (done["words"] + at + WINDOW - F.greatest(at, done["end"])).alias("words"), (at + WINDOW).alias("end")
        ),
        lambda done: done["words"],
    )


def text_signals(docs: DataFrame, keep: list[str | Column]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lines.

    ``lines`` holds (hash, words) of each line that has a word.  Null texts have no words.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(*keep, text.alias("__text")).select(
        "*",
        F.array_remove(F.split("__text", SPACE), "").alias("__words"),
        F.filter(F.split("__text", "\n"), lambda line: line.rlike(WORD)).alias("__lines"),
    )
    last = F.size("__words") - WINDOW
    windows = F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice("__words", i + 1, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = read.withColumn("__windows", windows)
    # Only texts with a repeated window need its places.
    order = F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
    )
    kept_names = hashed.columns[: len(keep)]
    return hashed.withColumn("__order", order).select(
        *kept_names,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count("__text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(F.col("__order").isNotNull(), _repeated_words(F.col("__order"))), F.lit(0))
        .cast("long")
        .alias("n_repeat_words"),
        F.transform(
            "__lines",
            lambda line: F.struct(
                _line_hash(line).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words")
            ),
        ).alias("lines"),
    )


def frequent_lines(rows: DataFrame, max_share: float = MAX_LINE_SHARE, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(host, hash) of the lines that too many different documents of a host hold.

    Documents that hold a line are different if their other lines are, so copies of one
    document count once: among those that hold a line, where they would make a text boilerplate
    because it was copied, and in the host's total, where they would hide boilerplate.
    """
    every = F.aggregate("hashes", F.lit(0).cast("long"), lambda done, line: done.bitwiseXOR(line))
    held = rows.select("host", F.array_distinct("lines.hash").alias("hashes")).withColumn("every", every)
    hosts = held.select("host", "every").distinct().groupBy("host").agg(F.count("*").alias("host_documents"))
    once = held.select("host", "every", F.explode("hashes").alias("hash"))
    counted = (
        once.select("host", "hash", F.col("every").bitwiseXOR(F.col("hash")).alias("others"))
        .distinct()
        .groupBy("host", "hash")
        .agg(F.count("*").alias("different"))
        .where(F.col("different") > min_documents)
    )
    return (
        counted.join(hosts.withColumnRenamed("host", "__host"), F.col("host").eqNullSafe(F.col("__host")))
        .where(F.col("different") > max_share * F.col("host_documents"))
        .select("host", "hash")
    )


def judge(docs: DataFrame, host: str = "source", min_words: int = MIN_WORDS, **limits) -> DataFrame:
    """Signals and verdict of every row of ``docs`` (doc_id, text and the host column).

    Returns doc_id, raw_hash (hash of the text), the signals of ``text_signals``, words_left
    (after frequent lines are removed), frequent (their hashes), base_failed and kept.  A null
    host is a host of its own.  Repeated rows get equal verdicts.
    """
    keep = [F.monotonically_increasing_id().alias("row"), "doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("raw_hash")]
    rows = saved(text_signals(docs, keep), "signals")
    frequent = saved(frequent_lines(rows, **limits), "frequent").withColumnRenamed("host", "__host")
    removed = (
        rows.select("row", "host", F.explode("lines").alias("line"))
        .select("row", "host", F.col("line.hash").alias("hash"), F.col("line.words").alias("words"))
        .join(frequent, ["hash"])
        .where(F.col("host").eqNullSafe(F.col("__host")))
        .groupBy("row")
        .agg(F.sum("words").alias("removed"), F.collect_set("hash").alias("frequent"))
    )
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    depleted = (F.col("words_left") < min_words) & (F.col("words_left") < MIN_SHARE_LEFT * F.col("n_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        rows.drop("lines")
        .join(removed, "row", "left")
        .withColumns({"words_left": left, "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
        .drop("row", "removed")
    )


def clean(docs: DataFrame, host: str = "source", **options) -> DataFrame:
    """``docs``, all columns, without rejected documents and without frequent lines.

    A column ``n_chars`` is set to the new length of the texts that change.
    """
    verdicts = (
        judge(docs, host, **options)
        .where("kept")
        .groupBy(F.col("doc_id").alias("__doc"), F.col("raw_hash").alias("__hash"), F.col("host").alias("__host"))
        .agg(F.first("frequent").alias("__frequent"))
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("__doc"))
        & (F.xxhash64("text") == F.col("__hash"))
        & F.col(host).eqNullSafe(F.col("__host"))
    )
    text = F.when(
        F.col("__frequent").isNotNull(),
        F.array_join(
            F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("__frequent", _line_hash(line))), "\n"
        ),
    ).otherwise(F.col("text"))
    cleaned = docs.join(verdicts, same).withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("__frequent").isNotNull(), length).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals and verdict of every document of the corpus, its source as the host."""
    return judge(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "words_left",
    )
