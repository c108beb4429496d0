"""Replace personal data by surrogates of the same kind.

Every detected value gets a made-up one drawn from a secret key: mail address for mail
address, number for number with its punctuation, name for name of the same gender and
script.  The same value becomes the same surrogate everywhere, however it is written, so
texts stay coherent.  Different values stay different: surrogates that coincide with another
one, or with a real value of the corpus, are drawn again.

Names are found after a form of address, and wherever else the document has them.  Their
words are replaced one by one, so a family keeps one surrogate with and without given names.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from secrets import token_bytes

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.llm.frames import documents, saved

#: Forms of address and the gender they tell.
TITLES = {
    "Mr": "m", "Herr": "m", "Señor": "m", "Monsieur": "m", "Господин": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Madame": "f", "Госпожа": "f",
}
#: Given names to draw from, by gender and script.
GIVEN = {
    ("m", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Noel Oscar Paul Simon Victor".split(),
    ("f", "latin"): "Alice Bella Clara Diana Emma Flora Greta Helen Irene Julia Laura Maria Nora Olivia Rosa Sofia".split(),
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Юрий".split(),
    ("f", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Клара Лариса Мария Нина Ольга Полина Римма Яна".split(),
}
#: Syllables that family names are made of, by script.
SYLLABLES = {
    "latin": "ba be bo da den do fal gar hol ka lan len lo mar men mi nor pel ran ros sel tam ter vin wal".split(),
    "cyrillic": "ба бе во гор да дол за ка ков ла лен ма мир но пет ра рос са сол та тер фе хо чер ша".split(),
}

_DEGREE = "Dr|Prof|Professor|Doktor"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? (?:(?:{_DEGREE})\.? )*"
_CAPITAL = r"[^\W\d_a-zа-яёß-öø-ÿ]"
#: An initial, or a word of a name; forms of address, what says junior or marks the genitive are no part of it.
_NAME = rf"(?:{_CAPITAL}\.|(?!(?:Jr|Sr|{_DEGREE}|{'|'.join(TITLES)})\b){_CAPITAL}(?:[\w-]|['’](?!s\b))+|{_CAPITAL}(?= {_CAPITAL}))"
_PARTICLES = r"(?:(?:von|van|der|den|de|del|della|di|da|do|dos|du|la|las|los|le|zu|zur|y) )*"
#: What a number has besides its national digits: a country code, or the zero dialled inside the country.
_COUNTRY = re.compile(r"^(?:\+|00(?=[1-9]))(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|\(0\)|^\(?0")
_ABROAD = r"(?:\+|00)\d{1,3}[ .-]?(?:\(0\)[ .-]?)?"
#: What is detected; alternatives are tried in this order at every place.
ENTITY = re.compile(
    r"(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<card>(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w.+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w)|(?<!\w)\+\d{8,14}(?!\w)"
    # In groups of two, and in two groups.
    rf"|(?<![\w.+])(?:(?:{_ABROAD}\d|0\d)(?:[ .-]\d\d){{4}}|(?:{_ABROAD}\d{{2,4}}|0\d{{2,4}})(?:[ .-]\d\d){{3,4}})(?!\w)"
    rf"|(?<![\w.+])(?:{_ABROAD}\d{{2,5}}|0\d{{2,4}}|\(0\d{{2,4}}\))[ ./-]\d{{5,9}}(?!\w))"
    rf"|(?P<name>(?<!\w){_TITLE}{_PARTICLES}{_NAME}(?:[ -]?{_PARTICLES}{_NAME})*)"
)
#: The words of a name once it is found; its last letter may have been told by what followed it.
_TITLED, _WORDS = re.compile(_TITLE), re.compile(rf"(?<!\w)(?:{_NAME}|{_CAPITAL}(?!\w))")
KINDS = tuple(ENTITY.groupindex)
#: Everything detected holds one of these or a form of address.
_SIGN = re.compile(r"[\d@]")


def canonical(kind: str, found: str) -> str:
    """What a value is, whatever its punctuation or capitals."""
    if kind == "email":
        return found.lower()
    if kind == "name":
        title = _TITLED.match(found)
        names = _WORDS.findall(found, title.end()) if title else []
        return _name_value(TITLES[re.split(r"[. ]", found)[0]], names)
    if kind == "ip":
        return found
    return re.sub(r"[^0-9A-Za-z]", "", _COUNTRY.sub("", found) if kind == "phone" else found)


def _name_value(gender: str, names: list[str]) -> str:
    """Gender, script and words of a name; the last word is the family name, empty if only given names are there."""
    script = "cyrillic" if re.search("[а-яёА-ЯЁ]", " ".join(names)) else "latin"
    return " ".join([gender, script, *names]).lower()


def values_of(kind: str, value: str) -> list[tuple[str, str]]:
    """The (kind, value) that get surrogates of their own: the words of a name, or the value itself."""
    if kind != "name":
        return [(kind, value)]
    gender, script, *given, family = value.split(" ")
    words = [("initial", f"{script} {x}") if x.endswith(".") or len(x) == 1 else ("given", f"{gender} {script} {x}") for x in given]
    if family:
        words.append(("initial" if family.endswith(".") else "family", f"{script} {family}"))
    return words


class Draw:
    """An endless series of numbers that only the key, the value and the attempt decide."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self.seed, self.block, self.pool = (key, f"{kind}\n{value}\n{attempt}".encode()), 0, 0
        self.left = 0

    def below(self, n: int) -> int:
        if self.left < 64:
            digest = hmac.new(self.seed[0], self.seed[1] + self.block.to_bytes(4, "big"), hashlib.sha256).digest()
            self.pool, self.left, self.block = int.from_bytes(digest, "big"), 256, self.block + 1
        self.pool, number = divmod(self.pool, n)
        self.left -= n.bit_length()
        return number


def _check_digit(digits: str) -> str:
    """The last digit of a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0, attempts: dict | None = None) -> str:
    """The canonical form of the surrogate of a canonical value.

    ``attempts`` has the attempt of each (kind, value) of ``values_of`` that differs from ``attempt``.
    """
    if kind == "name":
        words = [surrogate(key, *x, (attempts or {}).get(x, attempt)).split(" ")[-1] for x in values_of(kind, value)]
        return " ".join([*value.split(" ")[:2], *words, *[""] * value.endswith(" ")])
    attempt = (attempts or {}).get((kind, value), attempt)
    if kind == "initial":  # the alphabet is turned, so different initials stay different
        script, letter = value.rstrip(".").split(" ")
        first, size = (0x430, 32) if script == "cyrillic" else (97, 26)
        turn = 1 + Draw(key, kind, script, 0).below(size - 1)
        # Some capitals, such as the dotted I, are two characters in lower case.
        return f"{script} {chr(first + (ord(letter[0]) - first + turn) % size)}{'.' * value.endswith('.')}"
    draw = Draw(key, kind, value, attempt)

    def alike(text: str, first: int = 0) -> str:
        return "".join(
            str(draw.below(10)) if c.isdigit() else chr(97 + draw.below(26)) if c.isalpha() else c for c in text[first:]
        )

    if kind == "email":
        local, _, _ = value.partition("@")
        return f"{alike(local)}{alike('a' * (attempt + max(0, 6 - len(local))))}@{alike('aaaa')}.example.org"
    if kind == "ip":  # 240.0.0.0/4 is never assigned
        return ".".join(str(n) for n in (240 + draw.below(15), draw.below(256), draw.below(256), draw.below(256)))
    if kind == "iban":
        return value[:2] + alike(value, 2).upper()
    if kind == "card":
        body = value[0] + alike(value[1:-1])
        return body + _check_digit(body)
    if kind == "ssn":  # numbers from 900 on are never issued
        return "9" + alike(value, 1)
    if kind == "phone":
        return str(2 + draw.below(8)) + alike(value, 1)
    if kind == "given":
        gender, script, _ = value.split(" ")
        names = [GIVEN[gender, script][draw.below(16)].lower() for _ in range(1 + attempt)]
        return f"{gender} {script} {'-'.join(names)}"
    script, _ = value.split(" ")
    syllables = SYLLABLES[script]
    return f"{script} {''.join(syllables[draw.below(len(syllables))] for _ in range(3 + attempt))}"


def written_like(kind: str, found: str, new: str) -> str:
    """The canonical surrogate ``new`` in the form in which ``found`` is written."""
    if kind == "name":
        title, names = _TITLED.match(found), iter(new.split(" ")[2:])
        start = title.end() if title else 0
        return found[:start] + _WORDS.sub(lambda m: next(names).upper() if m[0].isupper() else next(names).title(), found[start:])
    if kind == "email":
        return new.upper() if found.isupper() else new
    if kind == "ip":
        return new
    spare = sum(c.isalnum() for c in found) - len(new)  # digits of the country, which stay
    characters = iter(new)
    out = []
    for c in found:
        if c.isalnum() and spare > 0:
            spare -= 1
            out.append(c)
        else:
            out.append(next(characters) if c.isalnum() else c)
    return "".join(out)


def detect(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, canonical value) of everything found, from left to right."""
    if not _SIGN.search(text) and not any(title in text for title in TITLES):
        return []
    found = [(m.start(), m.end(), m.lastgroup, canonical(m.lastgroup, m[0])) for m in ENTITY.finditer(text)]
    return sorted([*found, *_other_mentions(text, found)]) if any(x[2] == "name" for x in found) else found


def _other_mentions(text: str, found: list[tuple[int, int, str, str]]) -> Iterator[tuple[int, int, str, str]]:
    """Where ``text`` has the names in ``found`` without a form of address, alone or together."""
    given, family = {}, {}
    for start, end, kind, value in found:
        if kind == "name":
            *first, last = _WORDS.findall(text, _TITLED.match(text, start).end(), end)
            given |= {x: value[0] for x in first if len(x) > 2}
            family |= {last: value[0]} if len(last) > 2 else {}
    words = "|".join(map(re.escape, sorted({*given, *family}, key=len, reverse=True)))
    if not words:
        return
    mention = re.compile(rf"(?<![\w@.-])(?:{_CAPITAL}\. ?)*(?:{words})(?: (?:{_CAPITAL}\. ?)*{_PARTICLES}(?:{words}))*(?![\w@-])")
    ends = [0, *[x[1] for x in found]]
    for begin, stop in zip(ends, [*[x[0] for x in found], len(text)]):
        for m in mention.finditer(text, begin, stop):
            names = _WORDS.findall(m[0])
            gender = next((given[x] for x in names if x in given), family.get(names[-1]))
            yield m.start(), m.end(), "name", _name_value(gender, names if names[-1] in family else [*names, ""])


def redrawn(values: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the values whose first surrogate is taken.

    ``values`` holds each (kind, value) of the corpus once.  Of values that draw the same
    surrogate one keeps it; a surrogate that is a real value of the corpus is never used.
    """

    @F.pandas_udf("string")
    def drawn(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *row) for row in zip(kind, value, attempt)], dtype=object)

    real = values.select("kind", F.col("value").alias("surrogate"))
    taken, settled = real, None
    open_values, attempt = values.withColumn("attempt", F.lit(0)), 0
    while True:
        tried = saved(open_values.withColumn("surrogate", drawn("kind", "value", "attempt")), "tried")
        winners = tried.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        winners = saved(winners.join(taken, ["kind", "surrogate"], "left_anti"), "winners")
        if attempt:
            won = tried.join(winners.select("kind", "value"), ["kind", "value"], "left_semi").drop("surrogate")
            settled = won if settled is None else settled.unionAll(won)
        lost = saved(tried.join(winners.select("kind", "value"), ["kind", "value"], "left_anti"), "lost")
        if lost.isEmpty():
            return settled if settled is not None else values.withColumn("attempt", F.lit(0)).limit(0)
        taken, attempt = taken.unionAll(winners.select("kind", "surrogate")), attempt + 1
        open_values = lost.select("kind", "value", F.lit(attempt).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` (doc_id, text, ...) with surrogates in its texts, and found, the number of values replaced per kind.

    ``found`` replaces a column of that name.  Null texts stay null.  Repeated rows change
    alike.  Whoever has ``key`` can tell which surrogate a known value gets, so keep it secret.
    """

    def list_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (text_hash, kind, value)
                for text_hash, text in zip(batch.column("text_hash").to_pylist(), batch.column("text").to_pylist())
                for kind, value in sorted({y for x in detect(text) for y in values_of(*x[2:]) if y[0] != "initial"})
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))],
                ["text_hash", "kind", "value"],
            )

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text")
    uses = saved(texts.mapInArrow(list_values, "text_hash long, kind string, value string"), "personal")
    again = redrawn(saved(uses.select("kind", "value").distinct(), "values"), key)
    # Few values are drawn again, so Spark mostly broadcasts this table; it is joined by text otherwise.
    attempts = saved(
        uses.distinct()
        .join(again, ["kind", "value"])
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("__attempts")),
        "attempts",
    ).withColumnRenamed("text_hash", "__hash")

    others = [c for c in docs.columns if c not in ("text", "found")]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, attempts in zip(batch.column("text").to_pylist(), batch.column("__attempts").to_pylist()):
                tries = {(a["kind"], a["value"]): a["attempt"] for a in attempts or ()}
                parts, at, found = [], 0, dict.fromkeys(KINDS, 0)
                for start, end, kind, value in detect(text or ""):
                    new = surrogate(key, kind, value, attempts=tries)
                    parts += [text[at:start], written_like(kind, text[start:end], new)]
                    at = end
                    found[kind] += 1
                texts.append(None if text is None else "".join([*parts, text[at:]]))
                counts.append(found)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in others],
                    pa.array(texts, pa.string()),
                    pa.array(counts, pa.struct([(k, pa.int32()) for k in KINDS])),
                ],
                [*others, "text", "found"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in others]
    schema = ", ".join([*fields, "text string", f"found struct<{', '.join(f'{k}: int' for k in KINDS)}>"])
    joined = docs.withColumn("__text_hash", F.xxhash64("text")).join(
        attempts, F.col("__text_hash") == F.col("__hash"), "left"
    )
    return joined.select(*others, "text", "__attempts").mapInArrow(rewrite, schema)


def documents_with_surrogates(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """The texts of the corpus with personal data replaced, and how much was found in each.

    Without a ``key`` a random one is used and forgotten, so nobody can compute the surrogates
    again; give one to have the same surrogates in several runs.
    """
    key = key or token_bytes(32)
    return replace_personal_data(documents(spark, folder).select("doc_id", "text"), key).select(
        "doc_id", "text", *[F.col(f"found.{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS]
    )
