"""Personal data in text, found and scored with SQL functions only.

Regular expressions propose spans, checksums and value ranges confirm them, and telling words next to
a span, or to the list it is part of, raise its score. Patterns use possessive repeats, so that long runs of digits or
letters cost time in proportion to their length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:long,end:long,kind:string,score:double>"
# How many characters before and after a span are searched for telling words.
CONTEXT = 40
# What stands between the items of a list.
BETWEEN = r"(?i)^[\s,;/&|*-]*+(?:and|or)?[\s,;/&|*-]*+$"
# Length of account numbers in international form by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers of their country's length, and of any length for other countries."""
    known = {size: names.replace(" ", "|") for size, names in IBAN_LENGTHS.items()}
    forms = [f"(?:{names})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in known.items()]
    forms.append(f"(?!{'|'.join(known.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}")
    return f"(?<![A-Z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    digits = _digits(value)
    n = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, n - place, F.lit(1)).cast("int") * (1 + place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _mod_97(value: Column) -> Column:
    """Whether an account number in international form passes its mod-97 check."""
    packed = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(packed, F.lit(5), F.length(packed)), F.substring(packed, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _octets(value: Column) -> Column:
    """Whether all parts between dots are at most 255."""
    def small(part: Column) -> Column:
        number = F.ltrim(part, F.lit("0"))
        return (F.length(number) <= 3) & (F.coalesce(number.try_cast("int"), F.lit(0)) <= 255)
    return F.forall(F.split(value, r"\."), small)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``sure`` spans are kept whatever their score."""
    name: str
    hint: Column | None
    pattern: str
    valid: object
    score: float
    context: str
    sure: bool = True


def kinds(text: Column) -> list[Kind]:
    """The kinds searched for; ``hint`` is a cheap test that rules most texts out."""
    return [
        Kind("email", F.contains(text, F.lit("@")),
             r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             lambda v: F.lit(True), 0.9, "mail|contact|write to"),
        Kind("ip", None, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octets, 0.6, r"\bip\b|address|host|server"),
        Kind("card", None, r"(?<![0-9])[0-9](?:[ -]?+[0-9]){15,}+",
             lambda v: F.length(_digits(v)).between(16, 19) & _luhn(v), 0.7,
             "card|visa|master|amex|credit|debit"),
        Kind("phone", F.contains(text, F.lit("+")), r"\+[0-9][ ().0-9-]+[0-9]",
             lambda v: F.length(_digits(v)).between(8, 15), 0.7, "phone|tel|call|mobile|fax"),
        Kind("iban", None, _iban_pattern(), _mod_97, 0.8, "iban|account|bank|konto|compte|cuenta",
             False),
        Kind("ssn", None, r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: F.lit(True),
             0.3, r"ssn|social security|tax id", False),
    ]


def _spans(text: Column, matches: Column, kind: Kind) -> Column:
    """Valid spans of one kind, from all its matches in ``text``.

    The pieces between matches give the offsets, as they and the matches make up the text.
    """
    pieces = F.split(text, kind.pattern, -1)
    gaps = F.slice(pieces, F.lit(1), F.size(matches))
    after = F.transform(F.slice(pieces, F.lit(2), F.size(matches)), lambda gap: F.substring(gap, 1, CONTEXT))
    parts = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), after.alias("after"))
    telling = f"(?i)(?:{kind.context})"

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        near = (F.substring(part["gap"], -CONTEXT, CONTEXT).rlike(telling) | part["after"].rlike(telling)
                | (done["near"] & part["gap"].rlike(BETWEEN)))
        score = F.lit(kind.score) + F.when(near, 0.3 * (1 - kind.score) + 0.2).otherwise(0.0)
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind.name).alias("kind"),
                        F.least(score, F.lit(1.0)).alias("score"))
        keep = kind.valid(part["match"]) & ((score >= 0.5) | F.lit(kind.sure))
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"), near.alias("near"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"), F.lit(False).alias("near"))
    found = F.aggregate(parts, start, add, lambda done: done["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``personal_data``: spans by kind (in the order of ``kinds``) and start.

    Offsets count code points, the end is exclusive. Spans of kinds that are not ``sure`` need a
    score of 0.5 and must not overlap others. Null and empty texts have none.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() != "personal_data"]
    whole = F.col("_text")
    known = kinds(whole)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_doc"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))

    def matches(kind: Kind) -> Column:
        found = F.regexp_extract_all(whole, F.lit(kind.pattern), F.lit(0))
        return found if kind.hint is None else F.when(kind.hint, found).otherwise(
            F.array().cast("array<string>"))

    rows = rows.select("*", *[matches(k).alias(f"_{k.name}") for k in known])
    rows = rows.select("_doc", *[_spans(whole, F.col(f"_{k.name}"), k).alias(k.name) for k in known])
    sure = F.concat(*[F.col(k.name) for k in known if k.sure])
    rows = rows.select("*", sure.alias("_sure"))
    more = F.filter(F.concat(*[F.col(k.name) for k in known if not k.sure]), lambda s: ~F.exists(
        "_sure", lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    return rows.select("_doc.*", F.concat("_sure", more).alias("personal_data"))
