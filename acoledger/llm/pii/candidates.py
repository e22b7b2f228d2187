"""High-recall PII candidate generators and the features used to classify each candidate span.

The patterns are possessive or bounded, so they run in linear time and constant stack on any text.
"""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoledger.llm.expressions import let, find_all_matches, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "bank_account", "secret")
BASE_PII_KINDS = PII_KINDS[:4]

_CONTEXT_CHARS_BEFORE = 32
_CONTEXT_CHARS_AFTER = 12


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` that runs only on texts matching the cheaper ``hint`` prefilter.

    A match that satisfies the SQL predicate ``is_base`` is PII regardless of context.
    """

    kind: str
    hint: str
    pattern: str
    is_base: str = "false"


_DIGITS_EXPR = "regexp_replace(c.value, '[^0-9]', '')"
_PASSES_LUHN = f"""aggregate(
    transform(split(reverse({_DIGITS_EXPR}), ''), (digit, at) -> int(digit) * (1 + at % 2)),
    0, (so_far, term) -> so_far + if(term > 9, term - 9, term)) % 10 = 0"""
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| at | AT )"
_OBFUSCATED_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT |\.)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(c.value, '[.]'), part -> coalesce(try_cast(part AS int), 256) <= 255)",
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        f"if(length({_DIGITS_EXPR}) >= 12 AND length({_DIGITS_EXPR}) <= 19, {_PASSES_LUHN}, false)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS_EXPR}) >= 9 AND length({_DIGITS_EXPR}) <= 15",
    ),
    CandidateGenerator(
        "email",
        r"[\[( ](?:dot|DOT|(?:at|AT)[\])])",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_OBFUSCATED_AT}[\w-]{{1,63}}+"
        rf"(?:{_OBFUSCATED_DOT}[A-Za-z][\w-]{{1,62}}+){{1,5}}",
    ),
    CandidateGenerator(
        "ip", "[=:]", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+])(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]?\d{2,4}){2,4}(?!\w|[ .-]\d)",
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<![\w-])\d{3}[- ]?\d{2}[- ]?\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "bank_account",
        "[0-9]",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
    ),
    CandidateGenerator("secret", r"[A-Z0-9](?<=\w\w)", r"(?<![\w-])[\w-]{16,}+"),
    CandidateGenerator(
        "secret", "[=:]", r"""(?<=[=:]|[=:][ "']|[=:] ["'])[^\s"',;]{6,}+"""
    ),
    CandidateGenerator(
        "secret", "(?i)bearer ", r"(?i)(?<=bearer )[\w.~+/-]{15,}[\w~+/-]=*+"
    ),
)

# Context keywords that precede each kind of PII, in the same order as PII_KINDS.
_PII_CUES = (
    "mail|contact|write|reach",
    "ip|host|server|client|addr",
    "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone|t[eé]l|call|mobil|cell|fax",
    "ssn|social security|tax|national id",
    "iban|account|bank|konto|compte|cuenta",
    "passw|pwd|secret|token|key|bearer",
)
# Preceding keywords and trailing units that suggest a value is not PII.
_NON_PII_CUES = (
    "order|invoice|isbn|version|build|commit|sha|md5|checksum|serial|ticket|tracking|ref|total"
    "|price|date|time|page|sku|id"
)
_UNITS = "%|[$]|usd|eur|kg|km|ms|bytes|items|people"


def _count_chars(characters: str) -> str:
    return f"regexp_count(c.value, '[{characters}]')"


def _preceded_by(cues: str) -> str:
    return f"lower(c.before) RLIKE '(^|[^a-z])({cues})'"


_FEATURES = (
    *(f"c.generator = {i}" for i in range(len(CANDIDATE_GENERATORS))),
    "length(c.value)",
    *map(
        _count_chars,
        ("0-9", "A-Z", "a-z", "g-zG-Z", " ", ".", "-", "/", ":", "()", "_"),
    ),
    f"{_count_chars('0-9')} / length(c.value)",
    f"{_count_chars('aeiouAEIOU')} / length(c.value)",
    "length(regexp_extract(c.value, '[0-9]+', 0))",
    "length(regexp_extract(reverse(c.value), '[0-9]+', 0))",
    "startswith(c.value, '0')",
    "c.value RLIKE '^(19|20)[0-9]{2}[^0-9]|[^0-9](19|20)[0-9]{2}$'",
    "c.value RLIKE '(?i)[^a-z ]at[^a-z ]|[^a-z]dot[^a-z]'",
    "contains(c.value, '::')",
    # Access key prefixes used by common services.
    "c.value RLIKE '^(AKIA|ASIA|AIza|gh[pos]_|sk[-_]|xox[abp]-)'",
    f"array({', '.join(map(_preceded_by, _PII_CUES))})[c.kind]",
    _preceded_by(_NON_PII_CUES),
    "c.before RLIKE '[=:].{0,2}$'",
    f"lower(c.after) RLIKE '^ ?({_UNITS})($|[^a-z])'",
)


def with_candidates(df: DataFrame) -> DataFrame:
    """Add a ``candidates`` array of possibly overlapping spans in the non-null ``text`` column.

    Each candidate has ``start`` and ``end`` offsets in code points, ``kind`` as an index into
    ``PII_KINDS``, ``is_base``, and ``features`` (null when ``is_base`` is true).
    """
    text = F.col("text")
    scans_by_hint = defaultdict(list)
    for i, generator in enumerate(CANDIDATE_GENERATORS):
        scans_by_hint[generator.hint].append(
            F.struct(
                F.lit(i).alias("generator"),
                F.lit(PII_KINDS.index(generator.kind)).alias("kind"),
                find_all_matches(text, generator.pattern).alias("values"),
                F.split(text, generator.pattern).alias("gaps"),
            )
        )
    scans = F.concat(
        *(
            F.when(text.rlike(hint), F.array(*hint_scans)).otherwise(F.array())
            for hint, hint_scans in scans_by_hint.items()
        )
    )

    def locate_matches(scan):
        """Compute match end offsets as a running sum of the alternating gap and match lengths."""
        values, gaps = scan["values"], scan["gaps"]
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda ends: F.transform(
                values,
                lambda value, i: F.struct(
                    scan["generator"].alias("generator"),
                    scan["kind"].alias("kind"),
                    ends[i].alias("end"),
                    value.alias("value"),
                    F.substring(
                        gaps[i], -_CONTEXT_CHARS_BEFORE, _CONTEXT_CHARS_BEFORE
                    ).alias("before"),
                    F.substring(gaps[i + 1], 1, _CONTEXT_CHARS_AFTER).alias("after"),
                ),
            ),
        )

    when_clauses = " ".join(
        f"WHEN {i} THEN {generator.is_base}"
        for i, generator in enumerate(CANDIDATE_GENERATORS)
    )
    is_base = f"CASE c.generator {when_clauses} END"
    features = ", ".join(f"double({feature})" for feature in _FEATURES)
    candidates_expr = f"""transform(candidates, c -> struct(
        c.end - length(c.value) AS start, c.end AS end, c.kind AS kind, {is_base} AS is_base,
        if({is_base}, NULL, array({features})) AS features))"""
    matches_df = df.withColumn(
        "candidates", F.flatten(F.transform(scans, locate_matches))
    )
    return matches_df.withColumn("candidates", F.expr(candidates_expr))
