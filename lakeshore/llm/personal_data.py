"""Personal data in texts: patterns propose, checksums confirm, context decides.

Each kind of data has a pattern, a validity check and a base score. Words near a
match that name the kind raise its score. Kinds whose own form is proof enough
start above the threshold; others count only when validated or when the text
around them says what they are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.spans import SPAN, count_of, listed, matches

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
#: Longer than any account number with a space before each character, and one more.
WHOLE_CHARS = 80


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Every second digit from the right is doubled; the digits' sum must end in 0."""
    values = F.transform(F.reverse(F.split(digits(match), "")), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod_97(match: Column) -> Column:
    """The account number moved around and read as digits (A is 10) leaves 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    return F.aggregate(moved, F.lit(0), lambda rest, c: F.when(
        F.ascii(c) >= 65, (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    sign: str
    score: float
    valid: Callable[[Column], Column] | None = None
    context: str = ""
    #: If given, ``pattern`` matches only the beginning, and this the whole from there on.
    whole: str = ""


#: Countries by the length of their account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = r"\b(?:%s)\b" % "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items())

# Runs start where the last match ended or where no earlier character of the same
# run stands, and never give characters back: the matches stay the same, and long
# runs of digits or letters are read once. An account number is proposed by its
# first four characters, so that a wrong proposal hides no number that begins in it.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 1.0),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", ".", 1.0,
         lambda m: F.forall(F.split(m, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= F.when(
             F.lpad(F.ltrim(part, F.lit("0")), 3, "0") <= "255", 3).otherwise(2))),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", "", 1.0,
         lambda m: (F.length(digits(m)) <= 19) & luhn(m)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 1.0, lambda m: F.length(digits(m)).between(10, 15)),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?={IBAN})[A-Z0-9]{{4}}", "", 0.7,
         mod_97, r"(?i)iban|account|konto|compte|cuenta", IBAN),
    Kind("national_id", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "-", 0.3, None, r"(?i)\bssn\b|social security"),
]


def extended(text: Column, span: Column, whole: str) -> Column:
    """The span with all that ``whole`` matches from its start on; an empty match if nothing."""
    ahead = F.substr(text, (span["start"] + 1).cast("int"), F.lit(WHOLE_CHARS))
    match = F.regexp_extract(ahead, "^" + whole, 0)
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"),
                    (span["start"] + F.length(match)).alias("end"), match.alias("match"))


def personal_data(text: Column) -> Column:
    """All spans of personal data in a whole text: an array, empty for NULL."""
    def scored(kind: Kind) -> Column:
        spans = matches(text, kind.pattern, kind.name, None if kind.whole else kind.valid,
                        text.contains(kind.sign) if kind.sign else text.isNotNull())
        if kind.whole:
            spans = F.filter(F.transform(spans, lambda s: extended(text, s, kind.whole)),
                             lambda s: (s["match"] != "") & kind.valid(s["match"]))
        if not kind.context:
            return spans

        def named(span: Column) -> Column:
            start = F.greatest(F.lit(1), span["start"] + 1 - CONTEXT_CHARS).cast("int")
            around = F.substr(text, start, (span["end"] + 1 + CONTEXT_CHARS - start).cast("int"))
            return kind.score + F.when(around.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0) >= THRESHOLD

        return F.filter(spans, named)

    return F.concat(*[scored(kind) for kind in KINDS]).cast(f"array<{SPAN}>")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.when(span["start"] < state["at"], state).otherwise(F.struct(
            span["end"].alias("at"), F.concat(state["out"], kept, F.lit("<"), span["kind"], F.lit(">")).alias("out")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        ordered, start, replace, lambda s: F.concat(s["out"], F.substr(text, (s["at"] + 1).cast("int")))))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))
    base = ["email", "ip", "card", "phone"]
    own = F.filter("found", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id", *[count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(own, base), 256).alias("base_sha256"),
        listed(F.col("found"), [k.name for k in KINDS]).alias("spans"))
