"""Personal data: patterns propose spans, checksums confirm them, context adjusts a score.

All work is done by Spark's own functions inside the scan of the documents. A text without
a character that a pattern needs is never matched against it. Positions come from cutting
the text at the matches: the lengths of the pieces and matches add up to the offsets.

The patterns use possessive quantifiers, so long runs of digits or letters cost linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which a context word counts.
CONTEXT_CHARS = 40
#: What a context word adds to the score, and the score a span needs unless it always counts.
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5

#: Characters of an IBAN by country, with the countries that use the format without being registered for it.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """An IBAN of its country's length, so that capitals or digits after it are never taken along."""
    by_length = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(by_length)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, the character it needs, and its context words."""

    name: str
    pattern: str
    needs: str
    score: float
    context: str
    always: bool = True


KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.7,
        r"e-?mail|contact|write to|address",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]\\.[0-9]", 0.6, r"\bip\b|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", "[0-9][0-9 -]{11,}[0-9]", 0.6, r"card|visa|master|credit|payment|\bcvv\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "\\+[0-9]", 0.6, r"phone|\btel\b|call|mobile|\bfax\b|whatsapp"),
    Kind(
        "iban",
        _iban_pattern(),
        "[A-Z]{2}[0-9]{2}",
        0.6,
        r"iban|account|bank|transfer",
        always=False,
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+(.-])\(?0?[0-9]{2,4}\)?[\x20/.-][0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![0-9.-])",
        "[0-9]",
        0.3,
        r"phone|\btel\b|call me|mobile|\bfax\b|whatsapp",
        always=False,
    ),
]
BASE_KINDS = ["email", "ip", "card", "phone"]

#: Entries of a running sum that are added up in one go.
SUMMED_AT_ONCE = 500
#: Characters per block of a text from which context is cut.
BLOCK_CHARS = 1_000


def _before(lengths: Column) -> Column:
    """For each entry of an array, the sum of those before it.

    Sums run over stretches of the array first and then over the stretches' totals, since each
    step of a running sum copies what is there already.
    """

    def run(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))

        def add(so_far: Column, value: Column) -> Column:
            sums = F.concat(so_far["sums"], F.array(so_far["total"]))
            return F.struct((so_far["total"] + value).alias("total"), sums.alias("sums"))

        return F.aggregate(values, start, add)

    last = F.greatest(F.floor((F.size(lengths) - 1) / SUMMED_AT_ONCE).cast("int"), F.lit(0))
    stretches = F.transform(
        F.sequence(F.lit(0), last), lambda i: run(F.slice(lengths, i * SUMMED_AT_ONCE + 1, F.lit(SUMMED_AT_ONCE)))
    )
    return _once(
        stretches,
        lambda parts: F.flatten(
            F.zip_with(
                parts,
                run(F.transform(parts, lambda part: part["total"]))["sums"],
                lambda part, start: F.transform(part["sums"], lambda value: value + start),
            )
        ),
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` needs it for each entry of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of start, end (exclusive) and value."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    items = F.arrays_zip(pieces.alias("piece"), matches.alias("match")).cast("array<struct<piece:string,match:string>>")

    def spans(items: Column) -> Column:
        def span(item: Column, before: Column) -> Column:
            start = before + F.length(item["piece"])
            return F.struct(start.alias("start"), (start + F.length(item["match"])).alias("end"), item["match"].alias("value"))

        return F.zip_with(items, _before(F.transform(items, lambda i: F.length(i["piece"]) + F.length(i["match"]))), span)

    return _once(items, spans)


def _cut(blocks: Column, start: Column, length: Column) -> Column:
    """Up to ``CONTEXT_CHARS`` characters of a text that is cut into blocks."""
    number = F.floor(start / BLOCK_CHARS).cast("int")
    around = F.concat(F.coalesce(F.get(blocks, number), F.lit("")), F.coalesce(F.get(blocks, number + 1), F.lit("")))
    return F.substring(around, start % BLOCK_CHARS + 1, length)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """The remainder modulo 97 of an IBAN read as a number (A is 10, Z is 35), country code last."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(step(rest, char)))


def _confirmed(kind: str, value: Column) -> Column:
    """Whether a match passes the checks of its kind."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _scored(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind with their scores; spans that need context and lack it are left out."""

    def with_score(span: Column, blocks: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = _cut(blocks, begin, span["start"] - begin)
        after = _cut(blocks, span["end"], F.lit(CONTEXT_CHARS))
        near = F.concat(before, F.lit("\n"), after).rlike(f"(?i){kind.context}")
        score = F.when(near, F.lit(kind.score + CONTEXT_BONUS)).otherwise(F.lit(kind.score))
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    confirmed = F.filter(_located(text, kind.pattern), lambda s: _confirmed(kind.name, s["value"]))
    # Cutting from the whole text would count its characters again for each span.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    spans = _once(blocks, lambda blocks: F.transform(confirmed, lambda span: with_score(span, blocks)))
    if not kind.always:
        spans = F.filter(spans, lambda s: s["score"] >= MIN_SCORE)
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(text.rlike(kind.needs), spans).otherwise(empty)


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: list[Kind] | None = None) -> DataFrame:
    """Add a column ``personal_data`` with all spans, keeping every row and column.

    Each span has ``kind``, ``start``, ``end`` (characters, end exclusive) and ``score``.
    Spans are ordered by kind as listed, then by start. Null and empty texts have none. A
    column already called ``personal_data`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("personal_data", F.concat(*[_scored(text, kind) for kind in kinds or KINDS]))
