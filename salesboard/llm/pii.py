"""Find personal data in whole texts with Spark's own string functions.

Patterns propose spans, validators confirm them, and words nearby adjust a span's score. Each
kind takes its leftmost matches that do not overlap each other; a match that fails its validator
is dropped. Spans carry code point offsets, the end exclusive. Null texts count as empty.

E-mail addresses, IPv4 addresses, payment card numbers (Luhn) and international phone numbers
stand on their pattern and validator alone. IBANs (mod 97) and US social security numbers come on
top; a social security number has no check digit, so it needs a word nearby that names it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Code points before a span in which its context words are looked for.
CONTEXT = 60
#: Spans that score less are dropped.
LEAST_SCORE = 0.5


#: Characters of each country's IBANs, those outside the official registry included.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ DZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """Possessive quantifiers and the look-behind keep each pattern linear in the text's length."""

    name: str
    pattern: str
    base_score: float
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, r"mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.7, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.8, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, r"phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBANS})(?![A-Za-z0-9])", 0.9, r"iban|bank|account"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security"),
)
#: A number of at most 255 in each of four parts, leading zeros allowed.
IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"


def _iban_is_valid(found: Column) -> Column:
    """The rest of the rearranged number modulo 97 is 1, letters counting as 10 to 35."""
    compact = F.regexp_replace(found, " ", "")
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(
        F.filter(F.split(turned, ""), lambda c: c != ""),
        F.lit(0),
        lambda rest, c: (rest * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97,
    )
    return rest == 1


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(IP_PARTS)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return _iban_is_valid(found)
    return F.lit(True)


def _spans(text: Column, kind: Kind, found: Column) -> Column:
    """Place the matches by the lengths of what stands between them, then check and score them."""
    between = F.split(text, kind.pattern, -1)
    placed = F.aggregate(
        F.arrays_zip(F.transform(between, F.length).alias("gap"), found.alias("match")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>").alias("spans")),
        lambda done, x: F.struct(
            (done.at + x.gap + F.coalesce(F.length(x.match), F.lit(0))).alias("at"),
            F.when(
                x.match.isNotNull() & _is_valid(kind.name, x.match),
                F.concat(
                    done.spans,
                    F.array(
                        F.struct(
                            F.lit(kind.name).alias("kind"),
                            (done.at + x.gap).alias("start"),
                            (done.at + x.gap + F.length(x.match)).alias("end"),
                            x.match.alias("match"),
                        )
                    ),
                ),
            )
            .otherwise(done.spans)
            .alias("spans"),
        ),
        lambda done: done.spans,
    )
    before = lambda s: F.lower(F.substring(text, F.greatest(F.lit(1), s.start + 1 - CONTEXT), F.least(F.lit(CONTEXT), s.start)))
    score = lambda s: F.lit(kind.base_score) + F.when(before(s).rlike(kind.context), 0.3).otherwise(0.0)
    scored = F.transform(
        placed,
        lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.match.alias("match"), F.least(F.lit(1.0), score(s)).alias("score")),
    )
    return F.filter(scored, lambda s: s.score >= LEAST_SCORE)


def find_pii(documents: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """Add the column `into`: spans (kind, start, end, match, score) by start, then kind as listed.

    A column of that name is replaced; all others stay. Each row has its own result.
    """
    names = [c for c in documents.columns if c != into]
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    matches = [F.regexp_extract_all(whole, F.lit(kind.pattern), F.lit(0)).alias(f"__{kind.name}") for kind in KINDS]
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,match:string,score:double>>")
    found = documents.select(*(F.col(f"`{c}`") for c in names), *matches)
    each = [F.when(F.size(f"__{kind.name}") > 0, _spans(whole, kind, F.col(f"__{kind.name}"))).otherwise(empty) for kind in KINDS]
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind.name, i)))
    by_place = lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(rank[a.kind] - rank[b.kind])
    return found.select(*(F.col(f"`{c}`") for c in names), F.array_sort(F.concat(*each), by_place).alias(into))


def mask_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of personal data in the text by its kind in brackets, such as [email].

    Overlapping spans become one, named for the first. Null texts stay null, other columns as they are.
    """
    found = find_pii(documents, text, "__pii")
    whole = F.col(f"`{text}`")
    pieces = F.aggregate(
        "__pii",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.struct(
            F.greatest(done.at, s.end).alias("at"),
            F.when(s.start >= done.at, F.concat(done.parts, F.array(F.substring(whole, done.at + 1, s.start - done.at), F.concat(F.lit("["), s.kind, F.lit("]")))))
            .otherwise(done.parts)
            .alias("parts"),
        ),
        lambda done: F.concat(F.array_join(done.parts, ""), F.substring(whole, done.at + 1, F.length(whole))),
    )
    masked = F.when(F.size("__pii") > 0, pieces).otherwise(whole)
    return found.select(*(masked.alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns))
