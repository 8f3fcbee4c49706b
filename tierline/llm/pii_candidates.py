"""Candidate PII spans and the labelers that vote on them. Uses DataFrame functions only.

Regex quantifiers are possessive or anchored, so a text of any length and content is scanned in
linear time and without recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    conv,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

FOR, AGAINST, ABSTAIN = 1, -1, 0

# Gazetteers: common given names, words in place and organisation names, street types, role-based
# mailboxes, and the prefixes of the major card networks.
GIVEN_NAMES = """
    Ahmed Alice Ana Andreas Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Jean Jennifer Jessica
    John José Joseph Juan Julia Karen Klaus Laura Linda Louis Lucas Luis Manuel Maria María Marie
    Mark Martin Mary Michael Miguel Mohammed Nicolas Olivia Patricia Paul Peter Pierre Priya Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki
""".split()
INSTITUTION_WORDS = """
    Airport Association Bank City College Commons Company Corp County Foundation General Group
    Hospital Hotel Inc Institute International Lake License Ltd Museum National New Park Public
    River School Software States Street United University
""".split()
STREET_TYPES = (
    "Street St Avenue Ave Road Rd Lane Ln Drive Boulevard Blvd Court Place Way".split()
)
ROLE_MAILBOXES = (
    "abuse admin help info no-reply noreply postmaster sales support webmaster".split()
)
CARD_PREFIXES = "34 35 36 37 4 51 52 53 54 55 6011 62 65".split()
# Context words indicating that the following number or name is not PII.
NEGATIVE_CUE_WORDS = "build chapter invoice isbn order release section serial sku tracking version".split()

_CONTEXT_CHARS = 40
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_PROPER_NOUN_PATTERN = r"\p{Lu}\p{Ll}++"
_TITLE_PATTERN = r"(?:Mr|Mrs|Ms|Dr|Prof|Dear|Herr|Frau|Madame|Monsieur|Señora?)\b"


def _build_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_digits: int) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return product - 9 * (product > 9).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    valid = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(
        length(_extract_digits(value)).between(min_digits, 19), valid
    ).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(regexp_replace(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _make_regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


_is_ip = _make_regex_matcher(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII and its labeling rules.

    Candidates are the leftmost matches of ``pattern`` in texts that pass the ``needs`` prefilter.
    ``certain`` marks those reported regardless of the votes. ``well_formed`` validates the format
    or check digit. ``known`` and ``impersonal`` are positive and negative gazetteer patterns, and
    ``cues`` are context words expected before the value.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    certain: Callable[[Column], Column] | None = None
    well_formed: Callable[[Column], Column] | None = None
    known: str | None = None
    impersonal: str | None = None


_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|téléphone|teléfono"
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at_sign",
        cues="contact|correo|courriel|e-?mail|mailto|reach|write",
        certain=lambda value: lit(True),
        well_formed=_make_regex_matcher(r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,24}$"),
        known=r"(?i)\.(?:com|de|edu|es|fr|io|net|org|uk)$",
        impersonal=f"(?i)^{_build_alternation(ROLE_MAILBOXES)}@",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs="digit",
        cues="address|client|host|ip|login",
        certain=_is_ip,
        well_formed=_is_ip,
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9]){12,}+",
        needs="digit",
        cues="amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa",
        certain=lambda value: _passes_luhn(value, 16),
        well_formed=lambda value: _passes_luhn(value, 14),
        known=f"^{_build_alternation(CARD_PREFIXES)}",
        impersonal="^97[89]",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="digit",
        cues=_PHONE_CUES,
        certain=_is_phone,
        well_formed=_is_phone,
        known=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)[ (.-].{8}",
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        needs="digit",
        cues=_PHONE_CUES,
        well_formed=_make_regex_matcher(r"^\(?[2-9][0-9]{2}[^0-9]+[2-9]"),
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "national_id",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        needs="digit",
        cues="social security|ssn|taxpayer",
        well_formed=_make_regex_matcher("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        needs="digit",
        cues="account|bank|compte|cuenta|iban|konto|transfer",
        well_formed=_passes_mod_97,
        known="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
    ),
    PiiKind(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        needs="digit",
        cues="birth|birthday|born|dob|geboren|nacid[ao]|née?",
    ),
    PiiKind(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_PROPER_NOUN_PATTERN}){{2,4}}",
        needs="digit",
        cues="address|lives at|resides at|ship to",
        known=rf" {_build_alternation(STREET_TYPES)}\b",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_TITLE_PATTERN}){_PROPER_NOUN_PATTERN}(?: {_PROPER_NOUN_PATTERN})++",
        needs="words",
        cues=f"{_TITLE_PATTERN}|name|named|patient|regards|signed|sincerely",
        known=rf"(?:^| ){_build_alternation(GIVEN_NAMES)} ",
        impersonal=rf"\b{_build_alternation(INSTITUTION_WORDS)}\b",
    ),
)
CERTAIN_KINDS = tuple(kind.name for kind in PII_KINDS if kind.certain)


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Extract candidate spans from a DataFrame of ``row`` (the text's key) and ``text``.

    Each candidate has a ``kind`` (an index into ``PII_KINDS``), ``start``, ``end``, ``value``, a
    short context ``before`` and ``after`` it, and a ``certain`` flag.
    """
    text, value = col("text"), col("value")
    flags = {
        "at_sign": text.contains("@"),
        "digit": text.rlike("[0-9]"),
        "words": text.contains(" "),
    }
    scans = [
        when(
            col(kind.needs) & text.rlike(kind.pattern),
            struct(
                regexp_extract_all(text, lit(kind.pattern), 0).alias("value"),
                split(text, kind.pattern).alias("gap"),
            ),
        )
        for kind in PII_KINDS
    ]
    matches = (
        texts.withColumns(flags)
        .select("row", posexplode(array(*scans)).alias("kind", "scan"))
        .where("scan IS NOT NULL")
        .select(
            "row",
            "kind",
            "scan.*",
            F.slice("scan.gap", 2, size("scan.gap")).alias("next"),
        )
        .select("row", "kind", posexplode(arrays_zip("value", "gap", "next")))
        .select(
            "row",
            "kind",
            "pos",
            "col.value",
            (length("col.gap") + length("col.value")).alias("advance"),
            right(col("col.gap"), lit(_CONTEXT_CHARS)).alias("before"),
            left(col("col.next"), lit(_CONTEXT_CHARS)).alias("after"),
        )
        .where(value.isNotNull())
        .distinct()
    )
    # Matches and gaps cover the text exactly, so a running sum of their lengths gives the offsets.
    end = (
        F.sum("advance")
        .over(Window.partitionBy("row", "kind").orderBy("pos"))
        .cast("int")
    )
    certain = _dispatch_by_kind(lambda kind: kind.certain and kind.certain(value))
    return (
        matches.withColumn("end", end)
        .withColumn("start", col("end") - length(value))
        .withColumn("certain", coalesce(certain, lit(False)))
        .drop("pos", "advance")
    )


def build_labeler_votes() -> dict[str, Column]:
    """Build each labeler's vote on ``find_candidate_spans`` rows: FOR, AGAINST or ABSTAIN."""
    value = col("value")
    before = col("before")
    after = col("after")

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
        )

    well_formed = _dispatch_by_kind(
        lambda kind: kind.well_formed and kind.well_formed(value)
    )
    embedded = before.rlike(r"(?:[\p{L}0-9_/]|[0-9][.-])\z") | after.rlike(
        r"^(?:\w|[.-][0-9])"
    )
    placeholder = _extract_digits(value).rlike(r"^(?:(.)\1{6,}+|0?1234567890?)$")
    known = _dispatch_by_kind(lambda kind: kind.known and value.rlike(kind.known))
    impersonal = _dispatch_by_kind(
        lambda kind: kind.impersonal and value.rlike(kind.impersonal)
    )
    votes = {
        "regex_format": when(well_formed, FOR).when(~well_formed, AGAINST),
        "regex_embedded": when(embedded, AGAINST),
        "regex_placeholder": when(placeholder, AGAINST),
        "gazetteer_known": when(known, FOR),
        "gazetteer_impersonal": when(impersonal, AGAINST),
        "context_cue": when(
            _dispatch_by_kind(lambda kind: is_preceded_by(kind.cues)), FOR
        ),
        "context_decoy": when(
            is_preceded_by(_build_alternation(NEGATIVE_CUE_WORDS)), AGAINST
        ),
    }
    return {name: vote.otherwise(ABSTAIN) for name, vote in votes.items()}


def _dispatch_by_kind(build_check: Callable[[PiiKind], Column | None]) -> Column:
    """Evaluate the check for each row's kind, or return null if that kind has none."""
    checks = ((index, build_check(kind)) for index, kind in enumerate(PII_KINDS))
    return coalesce(
        *(when(col("kind") == i, expr) for i, expr in checks if expr is not None)
    )
