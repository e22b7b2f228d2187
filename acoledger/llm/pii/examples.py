"""Labelled training data for the default PII model, generated randomly from templates."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from acoledger.sources.tables import create_local_relation

# Maps each template placeholder to the characters it is sampled from.
_TEMPLATE_ALPHABETS = {
    "#": string.digits,
    "^": "23456789",
    "~": string.ascii_lowercase + "aeiou" * 3,
    "!": string.ascii_uppercase + "AEIOU" * 3,
    "&": string.ascii_uppercase + "234567",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "$": string.ascii_letters + string.digits + "+/",
    "?": string.ascii_letters + string.digits + "-_",
}
_NO_CUE = ("",)
_PHONE_CUES = (
    "phone: ",
    "Tel. ",
    "call me on ",
    "mobile ",
    "fax number is ",
    "Teléfono ",
)
_SECRET_CUES = (
    "password=",
    "password: ",
    'token = "',
    "api_key=",
    "secret: '",
    "Passwort: ",
)
_ID_CUES = ("SSN ", "social security number: ", "tax no. ")
_NON_PII_CUES = (
    *(
        "order ",
        "Invoice no. ",
        "ISBN ",
        "version ",
        "build ",
        "serial: ",
        "ticket #",
        "id=",
    ),
    *("tracking number ", "ref. ", "total: ", "timestamp ", "SKU "),
)
_UNAMBIGUOUS_PHONE_TEMPLATES = (
    "(^##) ^##-####",
    "^##-^##-####",
    "^##.^##.####",
    "0^ ## ## ## ##",
    "(0^#) #### ####",
)
_AMBIGUOUS_PHONE_TEMPLATES = (
    "^#########",
    "0^########",
    "^## ### ####",
    "0^## #######",
    "^##-####",
    "^## ### ###",
)
_CARD_TEMPLATES = (
    "4###############",
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
)
_IPV6_TEMPLATES = (":".join(["%%%%"] * 8), "2001:%%%::%%%%", "fe80::%%%:%%%%:%%")
_DIGEST_TEMPLATES = ("%" * 18, "%" * 32, "%" * 40, "%" * 64)
_RANDOM_STRING_TEMPLATES = (
    *_DIGEST_TEMPLATES,
    "*" * 20,
    "*" * 32,
    "~~~~##",
    "!~~~~~~#*#",
)
_LONG_TOKEN_TEMPLATES = (
    "*" * 300,
    "%" * 128,
    "$" * 43 + "=",
    "$" * 400,
    ".".join(["?" * 60] * 3),
)
_COMPOUND_WORD_TEMPLATES = ("~~~~~_~~~~~~_~~~~", "~~~~~~~~-~~~~~~~~")
_LONG_WORD_TEMPLATES = (
    "~" * 16,
    "~" * 22,
    "!" + "~" * 17,
    "!" * 16,
    "!" * 20,
    *_COMPOUND_WORD_TEMPLATES,
)
_LONG_NUMBER_TEMPLATES = ("#" * 12, "#" * 24, "+" + "#" * 18)

# Each entry is (PII kind or None for hard negatives, cues preceding the value, value templates).
_TEMPLATE_FAMILIES = (
    ("phone", _NO_CUE * 6 + _PHONE_CUES, _UNAMBIGUOUS_PHONE_TEMPLATES),
    ("phone", _PHONE_CUES, (*_AMBIGUOUS_PHONE_TEMPLATES, "+^# ### ###")),
    ("card", ("card number: ", "Visa ", "credit card ", "Karte "), _CARD_TEMPLATES),
    ("national_id", _NO_CUE * 3 + _ID_CUES, ("^##-##-####",)),
    ("national_id", _ID_CUES, ("^########", "^## ## ####")),
    (
        "bank_account",
        (*_NO_CUE, "IBAN: ", "account "),
        (
            "DE" + "#" * 20,
            "GB## !!!! #### #### #### ##",
            "FR## #### #### #### #### #### ###",
        ),
    ),
    (
        "email",
        (*_NO_CUE, *_NO_CUE, "mail: ", "contact "),
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~.org",
            "~~~~~## at ~~~~~~ dot net",
            "~~~~ AT ~~~~ DOT ~~~ DOT uk",
        ),
    ),
    ("ip", (*_NO_CUE, "host ", "IP "), _IPV6_TEMPLATES),
    ("secret", _SECRET_CUES, _RANDOM_STRING_TEMPLATES),
    ("secret", ("Bearer ", "the key is ", "token "), ("*" * 24, "%" * 40, "*" * 48)),
    (
        "secret",
        ("Bearer ", "Authorization: Bearer ", *_SECRET_CUES),
        _LONG_TOKEN_TEMPLATES,
    ),
    (
        "secret",
        _NO_CUE * 12 + _SECRET_CUES,
        ("AKIA" + "&" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
    ),
    (
        None,
        _NON_PII_CUES,
        (*_UNAMBIGUOUS_PHONE_TEMPLATES[1:3], "^##-##-####", "978-#-###-#####-#"),
    ),
    (
        None,
        _NO_CUE * 13 + _NON_PII_CUES,
        (*_AMBIGUOUS_PHONE_TEMPLATES, "^########", "+^# ###", "+^#.#"),
    ),
    (
        None,
        _NO_CUE * 13 + _NON_PII_CUES,
        (*_CARD_TEMPLATES, *_LONG_NUMBER_TEMPLATES, "+^# ### ###"),
    ),
    (
        None,
        (*_NO_CUE, "version ", "IP ", "host "),
        ("^##.9##.#.##", "#.#.####.#", "1##.^#.7##.###"),
    ),
    (
        None,
        (*_NO_CUE, *_NO_CUE, "commit ", "sha256: ", "checksum ", "id=", "name: "),
        _RANDOM_STRING_TEMPLATES,
    ),
    (
        None,
        (*_NO_CUE * 4, "Note: ", "the key ", "token ", "secret "),
        _LONG_WORD_TEMPLATES,
    ),
    (
        None,
        ("Note: ", "key: ", "the secret: ", "x="),
        ("~~~~~~~~", "!~~~~~~~", "//~~~~~.org/~~~"),
    ),
    (None, (*_NO_CUE, "write "), ("~~~~ at ~~~~~~.com", "~~~~~ at ~~~~.!~~")),
    (
        None,
        (*_NO_CUE * 4, "date: ", "call on ", "server time "),
        (
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "19##-20##",
            "1#:^#:##",
            "^.### ###",
        ),
    ),
    (
        None,
        (*_NO_CUE * 8, *_PHONE_CUES, "card ", "credit ", "page "),
        (
            "#",
            "##",
            "###",
            "####",
            "#####",
            "## ###",
            "#-##",
            "##.####",
            "## ## ##",
            "### ###",
        ),
    ),
)
_SENTENCE_ENDINGS = ("", ".", ", and", " or", " was", "\n", " today.")
_UNIT_SUFFIXES = (" USD", " km", " bytes", "%", " items")


def _generate_example(rng: random.Random) -> dict:
    def fill_template(template: str) -> str:
        return "".join(
            rng.choice(_TEMPLATE_ALPHABETS.get(char, char)) for char in template
        )

    kind, cues, templates = rng.choice(_TEMPLATE_FAMILIES)
    filler_template = "".join(
        "~" * rng.randint(2, 8) + " " for _ in range(rng.randint(0, 5))
    )
    prefix = fill_template(filler_template) + rng.choice(cues)
    value = fill_template(rng.choice(templates))
    closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
    suffix = closing_quote + rng.choice(
        _SENTENCE_ENDINGS if kind else _SENTENCE_ENDINGS * 3 + _UNIT_SUFFIXES
    )
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span] if kind else []}


def generate_synthetic_examples(spark: SparkSession, count: int = 5_000) -> DataFrame:
    """Generate ``text`` and ground-truth ``spans`` for varied PII formats and hard negatives."""
    rng = random.Random(0)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    examples = create_local_relation(
        spark, (_generate_example(rng).values() for _ in range(count)), schema
    )
    return examples.repartition(spark.sparkContext.defaultParallelism)
