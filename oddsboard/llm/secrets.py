"""Secrets in texts: known forms, and strings that pass for random keys.

Besides assignments, access keys and long hexadecimal strings, any long string without spaces
that holds a letter is a candidate.  Its encoding is inferred from its characters, and three
tests compare it with ordinary names and words of its length: these use few letters often
(chi-squared), stay with lower case, capitals or digits for a while (runs) and take turns
between vowels and consonants (serial correlation); a random key does none of it.  The three
hardly depend on each other in ordinary strings, so their evidence adds up to one p-value.  Over
all candidates of the corpus the share of false findings is held below a limit.  Strings that are
not random in another way, such as counters and paddings, are ruled out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsboard.llm.frames import documents, saved

ASSIGNED = (
    r"(?:(?i)password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
#: Known forms, in the order of their names in results: (name, pattern).
FORMS = (
    ("assign", ASSIGNED),
    ("access", r"AKIA[A-Z0-9]{12,}"),
    ("hex", r"[0-9a-f]{32,}"),
)
#: An assigned value has so many characters.
ASSIGNED_CHARS = 8
#: Strings tested for randomness.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: Encodings in the order in which they are tried: (name, its strings, alphabet size, unevenness of
#: ordinary text over that alphabet: size * sum of squared frequencies - 1, share of its neighbours
#: that differ in class).  Measured on 30,000 names in program sources.
ENCODINGS = (
    ("hex", r"^([0-9a-f]+|[0-9A-F]+)$", 16, 1.0, 0.15),
    ("base32", r"^[A-Z2-7]+=*$", 32, 1.1, 0.1),
    ("base36", r"^([0-9a-z]+|[0-9A-Z]+)$", 36, 1.4, 0.1),
    ("base64", r"^[A-Za-z0-9+/_-]+=*$", 64, 2.6, 0.26),
)
#: The chi-squared statistic of names scatters so much more than that of independent letters.
SCATTER = 1.5
#: Correlation of "is a vowel" between neighbours in names.
VOWEL_TURNS = -0.35
#: Accepted share of false findings among all findings of the corpus.
FALSE_SHARE = 0.01
#: Runs above the middle and serial correlation of the codes may be so many standard deviations from a random string's.
DEVIATIONS = 3.5


def spans(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost, non-overlapping matches of ``pattern``: an array of (start, kind, end, found).

    Every match is read together with the text since the one before (\\G holds it there), so
    the lengths add up to the places, in characters.
    """
    steps = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern})"), F.lit(0))
    empty = F.array().cast("array<struct<start:int,kind:string,end:int,found:string>>")
    begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(done: Column, step: Column) -> Column:
        end = done["at"] + F.length(step)
        found = F.regexp_substr(step, F.lit(rf"(?s)(?:{pattern})\z"))
        span = F.struct(
            (end - F.length(found)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), found.alias("found")
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(steps, begin, add, lambda done: done["spans"])).otherwise(empty)


def lower_tail(z: Column) -> Column:
    """Probability that a standard normal value is below ``z``, within about one percent, far into the tail."""
    x = F.abs(z)
    tail = F.exp(-x * x / 2) / F.sqrt(F.lit(2 * 3.141592653589793)) / (0.661 * x + 0.339 * F.sqrt(x * x + 5.51))
    return F.when(z < 0, tail).otherwise(1 - tail)


def randomness(candidates: DataFrame) -> DataFrame:
    """Add to ``candidates`` (found, ...): encoding, length, p (that ordinary text looks as random) and patterned."""
    bare = F.regexp_replace("found", "=+$", "")
    tested = candidates.withColumn("chars", F.split(bare, "")).withColumn("length", F.size("chars"))
    names = [F.when(F.col("found").rlike(form), F.struct(F.lit(n).alias("name"), F.lit(k).alias("size"), F.lit(u).alias("uneven"), F.lit(c).alias("changes"))) for n, form, k, u, c in ENCODINGS]
    tested = tested.withColumn("encoding", F.coalesce(*names)).withColumn("codes", F.transform("chars", F.ascii))
    n, size = F.col("length").cast("double"), F.col("encoding.size")

    # Chi-squared statistic of the character counts, and where ordinary text would have it.
    squares = F.aggregate(
        F.array_distinct("codes"),
        F.lit(0.0),
        lambda total, c: total + F.pow(F.size(F.filter("codes", lambda x: x == c)).cast("double"), F.lit(2.0)),
    )
    usual = n * F.col("encoding.uneven")
    even = (size * squares / n - n - (size - 1 + usual)) / F.sqrt(2.0 * (size - 1) + 4 * usual) / SCATTER

    # Runs of one class: lower case, capitals, digits, signs.
    classes = bare
    for members, letter in (("[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "0"), ("[^aA0]", "_")):
        classes = F.regexp_replace(classes, members, letter)
    changes, rate = F.length(F.regexp_replace(classes, r"(.)\1*", "$1")) - 1, F.col("encoding.changes")
    steady = (rate * (n - 1) - changes) / F.sqrt(rate * (1 - rate) * (n - 1))

    # Serial correlation of "is a vowel".  With k vowels, their deviations multiply to sums of counts.
    vowels = F.regexp_replace(F.regexp_replace(F.lower(bare), "[aeiouy]", "+"), "[^+]", "-")
    k = F.length(F.replace(vowels, F.lit("-"), F.lit(""))).cast("double")
    pairs = F.regexp_count(vowels, F.lit(r"\+(?=\+)"))
    ends = F.when(F.startswith(vowels, F.lit("+")), 1).otherwise(0) + F.when(F.endswith(vowels, F.lit("+")), 1).otherwise(0)
    together = pairs - (2 * k - ends) * k / n + (n - 1) * k * k / (n * n)
    turns = F.coalesce(F.try_divide(together, k - k * k / n), F.lit(0.0))
    mixed = (VOWEL_TURNS - turns) * F.sqrt(n)
    evidence = (even + steady + mixed) / F.sqrt(F.lit(3.0))

    # Correlation of neighbouring codes, and runs above and below the middle.
    tested = tested.withColumn("mean", F.aggregate("codes", F.lit(0.0), lambda a, c: a + c) / n)
    off = F.transform("codes", lambda c: c - F.col("mean"))
    tested = tested.withColumn("off", off)
    variance = F.aggregate("off", F.lit(0.0), lambda a, c: a + c * c)
    next_to = F.zip_with(F.slice("off", 1, F.col("length") - 1), F.slice("off", 2, F.col("length") - 1), lambda a, b: a * b)
    serial = F.try_divide(F.aggregate(next_to, F.lit(0.0), lambda a, c: a + c), variance) * F.sqrt(n) + 1 / F.sqrt(n)
    above = F.size(F.filter("off", lambda c: c > 0)).cast("double")
    runs = 1 + F.size(F.filter(F.zip_with(F.slice("off", 1, F.col("length") - 1), F.slice("off", 2, F.col("length") - 1), lambda a, b: (a > 0) != (b > 0)), lambda x: x))
    expected = 2 * above * (n - above) / n
    deviation = F.try_divide(runs - expected - 1, F.sqrt(F.abs(expected * (expected - 1) / (n - 1))))
    patterned = (F.abs(serial) > DEVIATIONS) | (F.abs(deviation) > DEVIATIONS)
    return tested.select(
        *candidates.columns,
        F.col("encoding.name").alias("encoding"),
        "length",
        lower_tail(evidence).alias("p"),
        F.coalesce(patterned, F.lit(True)).alias("patterned"),
    )


def accepted_p(tested: DataFrame, false_share: float = FALSE_SHARE) -> float:
    """The largest p to accept so that at most ``false_share`` of what is accepted is false (Benjamini-Hochberg).

    ``tested`` has p weighted by length.  The p-values are counted in steps of a fiftieth of a
    power of ten, over all rows, and a step counts with its upper end, so the limit is kept.
    """
    step = F.least(F.floor(-F.log10(F.greatest("p", F.lit(1e-300))) * 50), F.lit(15_000))
    counts = tested.groupBy(step.alias("step")).agg(F.count("*").alias("n"))  # at most 15,001 rows
    upto = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        F.pow(F.lit(10.0), -F.col("step") / 50).alias("p"), F.sum("n").over(upto).alias("rank"), F.sum("n").over(Window.partitionBy()).alias("all")
    )
    return ranked.where(F.col("p") <= false_share * F.col("rank") / F.col("all")).agg(F.max("p")).first()[0] or 0.0


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """The secrets in every row of ``docs`` (doc_id, text).

    Returns doc_id, known and random: arrays of (start, kind, end, found), sorted by start and
    then by kind in the order of FORMS.  Places count characters from 0, the end exclusive.
    A random string that overlaps a known form is not listed again.  Null texts are empty;
    repeated rows are scanned each.
    """
    text = F.coalesce("text", F.lit(""))
    forms = [spans(F.col("text"), kind, pattern) for kind, pattern in FORMS]
    forms[0] = F.filter(forms[0], lambda s: F.length(F.regexp_extract(s["found"], ASSIGNED, 1)) >= ASSIGNED_CHARS)
    scanned = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
        .select("row", "doc_id", F.concat(*forms).alias("known"), spans(F.col("text"), "random", CANDIDATE).alias("maybe"))
    )
    kinds = F.array(*[F.lit(kind) for kind, _ in FORMS])
    by_place = F.transform("known", lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("nth"), s.alias("span")))
    rows = saved(scanned.withColumn("known", F.transform(F.sort_array(by_place), lambda x: x["span"])), "scanned")

    new = F.filter(
        "maybe",
        lambda m: m["found"].rlike("[A-Za-z]")
        & ~F.exists("known", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])),
    )
    candidates = rows.select("row", F.explode(new).alias("span")).select("row", "span", F.col("span.found").alias("found"))
    tested = saved(randomness(candidates), "tested")
    # Longer strings carry more evidence, so they get more of the allowance; the weights average one.
    mean = tested.agg(F.avg("length")).first()[0] or 1.0
    weighed = tested.withColumn("p", F.col("p") * mean / F.col("length"))
    limit = accepted_p(weighed, false_share)
    random = (
        weighed.where((F.col("p") <= limit) & ~F.col("patterned"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("random"))
    )
    return (
        rows.join(random, "row", "left")
        .withColumn("random", F.coalesce("random", F.filter("maybe", lambda m: F.lit(False))))
        .select("doc_id", "known", "random")
    )


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document of the corpus."""
    found = find_secrets(documents(spark, folder))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [
        (F.size("known") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, _ in FORMS
    ]
    # "random" sorts after the known kinds, so ordering by (start, place in the list) keeps the kinds' order.
    order = F.array(*[F.lit(kind) for kind, _ in FORMS], F.lit("random"))
    every = F.transform(
        F.sort_array(
            F.transform(F.concat("known", "random"), lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("nth"), s.alias("span")))
        ),
        lambda x: x["span"],
    )
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(every).alias("spans"))
