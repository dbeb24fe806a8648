"""Synthetic sentences with labelled PII and hard negatives, for training a detector when no annotated data exists."""

import json
import random
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANNOTATED_TEXTS_SCHEMA = (
    "text string, spans array<struct<kind string, start int, end int>>"
)

# Placeholders in a value format. Each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_FILLER_WORDS = "the a we saw then and of it was not there in for with after some people wrote about und der le de y".split()
_NEUTRAL_CONTEXTS = ("{}", "{}", "({})", "see: {}", "{}.")
_IDENTIFIER_CONTEXTS = (
    "Order {}",
    "invoice no. {}",
    "tracking number {}",
    "serial: {}",
    "ISBN {}",
    "ticket #{}",
    "SKU {}",
    "ref {}",
)
_AMOUNT_CONTEXTS = ("total {}", "{} km", "{} bytes", "{} EUR", "{} views", "{}%")
_PHONE_CONTEXTS = (
    "call {}",
    "Phone: {}",
    "Tel. {}",
    "my mobile number is {}",
    "call us on {}",
    "Telefon {}",
    "fax {}",
)
_CARD_CONTEXTS = ("card {}", "Visa: {}", "my card number is {}", "tarjeta {}")
_SECRET_CONTEXTS = (
    'token = "{}"',
    "api_key: {}",
    "password={}",
    "Bearer {}",
    "the secret is {}",
    "SECRET_KEY = '{}'",
)
_DIGEST_CONTEXTS = ("commit {}", "sha {}", "checksum: {}", 'md5 = "{}"', "build {}")
_CARD_FORMATS = (
    "################",
    "#### #### #### ####",
    "4###-####-####-####",
    "5###.####.####.####",
    "3### ###### #####",
)
_IBAN_FORMATS = (
    "DE## #### #### #### #### ##",
    "GB##^^^^##############",
    "ES## #### #### #### #### ####",
)
_TOKEN_FORMATS = (
    "&" * 24,
    "&" * 32,
    "&" * 40,
    "&" * 64,
    "#" + "*" * 17,
    "#" + "*" * 31,
    "#" + "*" * 42 + "=",
)
_DATE_FORMATS = ("19##-0!-1#", "1#/0!/19##", "2#.0!.200#", "!/!/19##")
_NAME_FORMATS = ("^~~ ^~~", "^~~~ ^~~~~", "^~~~~~ ^~~~~~~", "^~~~ ^~~~~~~~~~~")


def _with_luhn_digit(number: str) -> str:
    digits = [int(char) for char in reversed(number[:-1]) if char.isdigit()]
    total = sum(
        sum(divmod(digit * (2 - position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return f"{number[:-1]}{-total % 10}"


def _with_wrong_luhn_digit(number: str) -> str:
    return f"{number[:-1]}{(int(_with_luhn_digit(number)[-1]) + 1) % 10}"


def _with_iban_check_digits(account: str) -> str:
    rearranged = f"{account[4:]}{account[:2]}00".replace(" ", "")
    remainder = int("".join(str(int(char, 36)) for char in rearranged)) % 97
    return f"{account[:2]}{98 - remainder:02}{account[4:]}"


class _ExampleSpec(NamedTuple):
    """Value formats and context templates for one type of example. A ``kind`` of None marks negative examples."""

    kind: str | None
    shapes: tuple[str, ...]
    contexts: tuple[str, ...]
    finish: Callable[[str], str] = str


_EXAMPLE_SPECS = (
    _ExampleSpec(
        "email",
        ("~~~~.~~##@~~~~#.example.com", "~é~~@~~~~.fr", "~~~~ @ ~~~~~.org"),
        (*_NEUTRAL_CONTEXTS, "Email: {}"),
    ),
    _ExampleSpec(
        "email",
        ("~~~~ [at] ~~~~~ [dot] com", "~~~.~~~~(at)~~~~.net"),
        (*_NEUTRAL_CONTEXTS, "write to {}"),
    ),
    _ExampleSpec(
        None, ("## @ #.##", "~~~~~~ @ ##.##", "~~~~~@#.#.#"), _NEUTRAL_CONTEXTS
    ),
    _ExampleSpec(
        "ip",
        ("1##.!#.1##.#", "1##[.]!#[.]#[.]1##", "20#.1##.21#.1##"),
        (*_NEUTRAL_CONTEXTS, "login from {}", "IP: {}"),
    ),
    _ExampleSpec(
        "ip",
        ("2001:db8:&&&&:&&&:&&&&:&&&&:&&&:&&&&", "fe80::&&&&:&&&", "2001:db8::&"),
        (*_NEUTRAL_CONTEXTS, "host {}"),
    ),
    _ExampleSpec(
        None,
        ("9##.##.7##.#", "1#.#.4##.3##", "1#:2#:3#", "#:0#:1#:2#"),
        (*_NEUTRAL_CONTEXTS, "version {}", "client {}"),
    ),
    _ExampleSpec(
        "card", _CARD_FORMATS, (*_NEUTRAL_CONTEXTS, *_CARD_CONTEXTS), _with_luhn_digit
    ),
    _ExampleSpec("card", _CARD_FORMATS, _CARD_CONTEXTS, _with_wrong_luhn_digit),
    _ExampleSpec(
        None,
        (*_CARD_FORMATS, "#" * 13, "#" * 16, "#" * 18),
        (*_NEUTRAL_CONTEXTS, *_NEUTRAL_CONTEXTS, *_IDENTIFIER_CONTEXTS),
        _with_wrong_luhn_digit,
    ),
    _ExampleSpec(
        "phone",
        ("(!##) 555-####", "+1 (###) 555-####", "!##-555-####", "!##.555.####"),
        (*_NEUTRAL_CONTEXTS, *_PHONE_CONTEXTS),
    ),
    _ExampleSpec(
        "phone",
        ("+44 20 #### ####", "+49 ### #######", "+33 # ## ## ## ##", "+!##########"),
        (*_NEUTRAL_CONTEXTS, *_PHONE_CONTEXTS),
    ),
    _ExampleSpec(
        "phone",
        ("0# ## ## ## ##", "0###/#######", "!#########", "555-####", "!## ### ###"),
        _PHONE_CONTEXTS,
    ),
    _ExampleSpec(
        None,
        ("!##-###-####", "!#########", "###-##-####", "978-#-###-#####-#", "#########"),
        _IDENTIFIER_CONTEXTS,
    ),
    _ExampleSpec(
        None,
        (
            "!#########",
            "!########",
            "! ### ###",
            "!## ### ###",
            "!#.###.###",
            "!###.##",
        ),
        (*_NEUTRAL_CONTEXTS, *_AMOUNT_CONTEXTS),
    ),
    _ExampleSpec(
        None,
        (
            "#.#",
            "#.#.#",
            "19##-20##",
            "##-##",
            "#/#",
            "+#.##",
            "# # # # #",
            "#.########",
        ),
        (*_NEUTRAL_CONTEXTS, "page {}"),
    ),
    _ExampleSpec(None, ("#.#", "##-##", "24/7", "#.#.#"), _PHONE_CONTEXTS),
    _ExampleSpec("ssn", ("1##-##-####", "5##-##-####"), _NEUTRAL_CONTEXTS),
    _ExampleSpec(
        "ssn",
        ("4##-##-####", "2## ## ####", "3########"),
        ("SSN: {}", "social security number {}", "ssn {}"),
    ),
    _ExampleSpec(
        "iban",
        _IBAN_FORMATS,
        (*_NEUTRAL_CONTEXTS, "IBAN: {}", "transfer it to {}"),
        _with_iban_check_digits,
    ),
    _ExampleSpec(
        None,
        ("^^00########", "^^00 #### #### ####", "^^00^^^^##############"),
        (*_NEUTRAL_CONTEXTS, *_IDENTIFIER_CONTEXTS),
    ),
    _ExampleSpec("secret", _TOKEN_FORMATS, _SECRET_CONTEXTS),
    _ExampleSpec(
        "secret",
        ("AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
        (*_NEUTRAL_CONTEXTS, *_SECRET_CONTEXTS),
    ),
    _ExampleSpec(None, _TOKEN_FORMATS, (*_NEUTRAL_CONTEXTS, *_DIGEST_CONTEXTS)),
    _ExampleSpec(
        None,
        ("~~~/~~~~/20##/~~~~~~", "~~~~-~~~~~-~~~-20##", "~~~~~_~~~~~~_~~~#"),
        (*_NEUTRAL_CONTEXTS, 'path = "{}"', "key points {}"),
    ),
    _ExampleSpec(
        "birthdate",
        _DATE_FORMATS,
        ("born on {}", "DOB: {}", "date of birth {}", "geboren am {}"),
    ),
    _ExampleSpec(
        None, _DATE_FORMATS, (*_NEUTRAL_CONTEXTS, "published on {}", "Date: {}")
    ),
    _ExampleSpec(
        "address",
        ("!# ^~~~~ Street", "!### ^~~~ ^~~~~~ Ave", "! ^~~~~~ Road"),
        (*_NEUTRAL_CONTEXTS, "lives at {}", "Address: {}"),
    ),
    _ExampleSpec(
        "name",
        _NAME_FORMATS,
        (
            "Mr. {}",
            "Dear {},",
            "my name is {}",
            "Patient: {}",
            "Regards,\n{}",
            "Frau {}",
        ),
    ),
    _ExampleSpec(
        None,
        _NAME_FORMATS,
        (
            *_NEUTRAL_CONTEXTS,
            "under the {}",
            "the name of the {}",
            "a dear friend of {}",
        ),
    ),
)


def generate_synthetic_texts(count: int, seed: int) -> list[dict]:
    """Generate ``ANNOTATED_TEXTS_SCHEMA`` records with one value per sentence, cycling through the example specs."""
    rng = random.Random(seed)
    records = []
    for i in range(count):
        spec = _EXAMPLE_SPECS[i % len(_EXAMPLE_SPECS)]
        value = spec.finish(
            "".join(
                rng.choice(_ALPHABETS.get(char, char))
                for char in rng.choice(spec.shapes)
            )
        )
        prefix, suffix = rng.choice(spec.contexts).split("{}")
        before = " ".join([*rng.choices(_FILLER_WORDS, k=rng.randrange(4)), prefix])
        after = " ".join([suffix, *rng.choices(_FILLER_WORDS, k=rng.randrange(3))])
        span = {
            "kind": spec.kind,
            "start": len(before),
            "end": len(before) + len(value),
        }
        records.append(
            {"text": before + value + after, "spans": [span] if spec.kind else []}
        )
    return records


def create_synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 1
) -> DataFrame:
    """Return synthetic texts as a DataFrame, built from a literal so that reading it needs no Python worker."""
    records_json = F.lit(
        json.dumps(generate_synthetic_texts(count, seed), separators=(",", ":"))
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(records_json, f"array<struct<{ANNOTATED_TEXTS_SCHEMA}>>"))
    )
