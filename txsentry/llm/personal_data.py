"""Personal data in texts: patterns propose, checksums confirm, context words adjust the score.

Everything is a column expression over the rows of the table; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.llm.spans import as_text, with_matches

LOCAL = "A-Za-z0-9._%+-"
#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """Account numbers in groups of four, as long as their country's are, so that a next word stays out."""
    def groups(length: int) -> str:
        whole, rest = divmod(length - 4, 4)
        return rf"[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{whole}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")

    known = "|".join(f"(?:{names.replace(' ', '|')}){groups(length)}" for length, names in IBAN_LENGTHS.items())
    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})(?![A-Za-z0-9])"


#: Pattern of each kind and a literal that all its matches hold. The look-behinds only keep a
#: failed match from being tried again inside the same run of characters; \G lets a match
#: start where the last one ended.
PATTERNS = {
    "email": (rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", None),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    "iban": (_iban(), None),
    # one of several numbers in a row, which the card pattern takes for a single long one
    "solid_card": (r"(?<![0-9])(?:(?<=[0-9][\x20-])[0-9]{13,19}|[0-9]{13,19}(?=[\x20-][0-9]))(?![0-9])", None),
    "national_id": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-"),
}
#: Kinds whose matches are reported whatever their context.
CERTAIN = ("email", "ip", "card", "phone")
#: Score of a confirmed match of each kind without context, out of 1.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "solid_card": 0.6, "national_id": 0.3}
#: Words near a match that speak for its kind.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|server|login",
    "card": "card|visa|master|credit|payment|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|t[eé]l[eé]phone|tel[eé]fono",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "solid_card": "card|visa|master|credit|payment|karte|carte|tarjeta",
    "national_id": "ssn|social|security|tax|identity",
}
CONTEXT_BONUS = 0.3
#: Words near a number that say it is something else.
AGAINST, AGAINST_MALUS = "order|invoice|version|isbn|tracking|serial", 0.2
LEAST_SCORE = 0.5
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod 97-10 check."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        char = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(char < 58, rest * 10 + char - 48).otherwise(rest * 100 + char - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind in ("card", "solid_card"):
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return mod_97(value) if kind == "iban" else F.lit(True)


def _score(kind: str, match: Column) -> Column:
    near = F.concat_ws(" ", match["before"], match["after"])
    return (F.lit(SCORES[kind]) + F.when(near.rlike(f"(?i)\\b(?:{CONTEXT[kind]})"), CONTEXT_BONUS).otherwise(0.0)
            - F.when(near.rlike(f"(?i)\\b(?:{AGAINST})"), AGAINST_MALUS).otherwise(0.0))


def _spans(kind: str) -> Column:
    sure = F.filter(F.col(kind), lambda m: _confirmed(kind, m["value"]))
    spans = F.transform(sure, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), _score(kind, m).alias("score")))
    return spans if kind in CERTAIN else F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, per kind, an array of ``kind, start, end, score`` in the order of the text.

    E-mail and IP addresses, card and phone numbers are reported wherever their checks
    pass. Account numbers, cards inside longer runs of digits and national ids need a score
    of 0.5, which the words around them raise or lower. Places count code points, the end is
    exclusive. A null text has none; repeated rows stay repeated.
    """
    found = with_matches(docs.select("doc_id", "text"), PATTERNS)
    kinds = {kind: _spans(kind) for kind in PATTERNS}
    return found.select("doc_id", *(spans.alias(kind) for kind, spans in kinds.items()))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts, and the places of all spans as text.

    ``base_sha256`` is the SHA-256 of the places of the four certain kinds, so that two runs
    or two engines can be compared without the places themselves.
    """
    found = find_personal_data(docs)
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in CERTAIN),
        F.sha2(as_text(F.concat(*CERTAIN)), 256).alias("base_sha256"), as_text(F.concat(*PATTERNS)).alias("spans"))
