"""Synthetic labelled findings for bootstrapping the secret scanner until real triaged findings are available.

Values are generated from the formats of credentials and common false positives. None is a real credential.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from ratewright.llm.secret_words import DICTIONARY


class _ExampleSpec(NamedTuple):
    """Template for a value: a prefix plus ``fewest`` to ``most`` ``parts``, with left context from ``leads``."""

    is_secret: bool
    leads: Sequence[str]
    parts: Sequence[str]
    fewest: int
    most: int
    prefixes: Sequence[str] = ("",)
    joiner: str = ""
    paths: Sequence[str] = (
        "",
        "",
        "",
        "src/app.py",
        "config/production.yml",
        ".env",
        "docs/guide.md",
        "tests/data.py",
    )


_DIGITS = list(string.digits)
_HEX = list("0123456789abcdef")
_ALPHANUMERIC = list(string.ascii_letters + string.digits)
_BASE64 = [*_ALPHANUMERIC, "+", "/"]
_SYLLABLES = "an ber ch con de ed en er es ge he in ing le ly ment nd on ou que ra re sch st th ti tion ung ver".split()

_BARE_CONTEXTS = ("", "", '"', "(")
_SECRET_CONTEXTS = (
    "password=",
    "passwd: ",
    "DB_PASSWORD='",
    'token = "',
    "access_token=",
    '"api_key": "',
    "API_KEY=",
    "secret: ",
    "aws_secret_access_key = ",
    "Authorization: Bearer ",
    "postgres://app:",
)
_PUBLIC_CONTEXTS = (
    "commit ",
    "sha256: ",
    "md5=",
    'checksum = "',
    "ETag: ",
    "request_id=",
    '"uuid": "',
    "revision ",
)
_OTHER_CONTEXTS = (
    "name=",
    'title = "',
    "Note: ",
    "type: ",
    "class=",
    "source=",
    '"label": "',
    "date: ",
    "color: ",
)
_MIXED_CONTEXTS = (*_BARE_CONTEXTS, *_SECRET_CONTEXTS, *_OTHER_CONTEXTS)

_EXAMPLE_SPECS = (
    _ExampleSpec(True, _SECRET_CONTEXTS, _HEX, 8, 24),
    _ExampleSpec(True, _SECRET_CONTEXTS, _HEX, 24, 64),
    _ExampleSpec(True, _SECRET_CONTEXTS, _ALPHANUMERIC, 8, 48),
    _ExampleSpec(True, _SECRET_CONTEXTS, _BASE64, 24, 88),
    _ExampleSpec(True, _SECRET_CONTEXTS, [*_ALPHANUMERIC, *"!#$%&*@"], 6, 20),
    _ExampleSpec(True, _SECRET_CONTEXTS[:3], [*_SYLLABLES, *_DIGITS, "!"], 4, 9),
    _ExampleSpec(
        True,
        (*_BARE_CONTEXTS, *_MIXED_CONTEXTS[:8]),
        list(string.ascii_uppercase + string.digits),
        16,
        16,
        ("AKIA", "ASIA"),
    ),
    _ExampleSpec(
        True,
        _BARE_CONTEXTS,
        list(string.ascii_uppercase + "234567"),
        16,
        16,
        ("AKIA", "ASIA"),
    ),
    _ExampleSpec(
        True,
        _MIXED_CONTEXTS,
        _ALPHANUMERIC,
        20,
        48,
        "AIza ghp_ gho_ glpat- sk_live_ sk- npm_ hf_".split(),
    ),
    _ExampleSpec(
        True,
        _BARE_CONTEXTS,
        [*_ALPHANUMERIC, *_DIGITS, "-"],
        24,
        60,
        ("xoxb-", "xoxp-", "ghp_", "AIza", "sk_live_"),
    ),
    _ExampleSpec(
        True, _BARE_CONTEXTS, _BASE64, 80, 400, ("eyJ", "-----BEGIN PRIVATE KEY-----\n")
    ),
    _ExampleSpec(False, _PUBLIC_CONTEXTS, _HEX, 7, 64),
    _ExampleSpec(False, (*_BARE_CONTEXTS, *_OTHER_CONTEXTS), _HEX, 6, 64),
    _ExampleSpec(
        False, (*_BARE_CONTEXTS, *_PUBLIC_CONTEXTS), [*_HEX, *_HEX, *"----"], 36, 36
    ),
    _ExampleSpec(
        False,
        (*_BARE_CONTEXTS, *_PUBLIC_CONTEXTS, *_OTHER_CONTEXTS, "base64,"),
        _BASE64,
        16,
        400,
    ),
    _ExampleSpec(
        False, (*_BARE_CONTEXTS, *_PUBLIC_CONTEXTS, *_OTHER_CONTEXTS), _DIGITS, 6, 24
    ),
    _ExampleSpec(False, (*_BARE_CONTEXTS, *_OTHER_CONTEXTS), [*_SYLLABLES, "2"], 3, 14),
    _ExampleSpec(
        False,
        (*_BARE_CONTEXTS, *_OTHER_CONTEXTS),
        [syllable.upper() for syllable in _SYLLABLES],
        6,
        16,
    ),
    _ExampleSpec(
        False,
        _MIXED_CONTEXTS,
        [word.title() for word in DICTIONARY],
        2,
        5,
        ("", "get", "self."),
    ),
    _ExampleSpec(
        False,
        _MIXED_CONTEXTS,
        [word.upper() for word in DICTIONARY],
        2,
        4,
        ("", "$", "${", "YOUR_"),
        "_",
    ),
    _ExampleSpec(
        False,
        _SECRET_CONTEXTS,
        DICTIONARY,
        1,
        4,
        ("", "your-", "os.environ.", "["),
        "-",
    ),
    _ExampleSpec(
        False, _MIXED_CONTEXTS, [*DICTIONARY, "v2", "2024"], 3, 8, ("", "com/"), "/"
    ),
    _ExampleSpec(False, _SECRET_CONTEXTS, ["x"], 6, 40, ("", "sk-", "ghp_")),
    _ExampleSpec(False, _SECRET_CONTEXTS, ["*"], 6, 20),
    _ExampleSpec(
        False,
        _SECRET_CONTEXTS,
        ["abc", "123", "foo", "bar", "000"],
        2,
        6,
        paths=("tests/data.py", "docs/guide.md"),
    ),
)
_EXAMPLE_SPECS_TYPE = (
    "array<struct<is_secret: boolean, leads: array<string>, parts: array<string>, fewest: int, most: int, "
    "prefixes: array<string>, joiner: string, paths: array<string>>>"
)


def generate_synthetic_findings(spark: SparkSession, per_shape: int = 150) -> DataFrame:
    """Generate deterministic findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    specs = from_json(
        lit(json.dumps([spec._asdict() for spec in _EXAMPLE_SPECS])),
        _EXAMPLE_SPECS_TYPE,
    )
    specs_df = spark.range(per_shape, numPartitions=1).select(
        "id", posexplode(specs).alias("number", "shape")
    )
    spec = col("shape")

    def random_int(upper_bound: Column, *salts: Column | str) -> Column:
        return pmod(xxhash64("id", "number", *map(lit, salts)), upper_bound).cast("int")

    def random_choice(choices: Column, *salts: Column | str) -> Column:
        return choices[random_int(size(choices), *salts)]

    def generate_filler_text(side: str) -> Column:
        fillers = split(lit(" ".join([*_SYLLABLES, *DICTIONARY[::4]])), " ")
        return concat_ws(
            " ", *(random_choice(fillers, side, str(index)) for index in range(4))
        )

    n_parts = spec["fewest"] + random_int(spec["most"] - spec["fewest"] + 1, "count")
    parts = transform(
        sequence(lit(1), n_parts), lambda index: random_choice(spec["parts"], index)
    )
    body = call_function("array_join", parts, spec["joiner"])
    return specs_df.select(
        concat(random_choice(spec["prefixes"], "prefix"), body).alias("value"),
        concat(
            generate_filler_text("before"),
            lit(" "),
            random_choice(spec["leads"], "lead"),
        ).alias("before"),
        concat(lit(" "), generate_filler_text("after")).alias("after"),
        random_choice(spec["paths"], "path").alias("path"),
        spec["is_secret"].alias("is_secret"),
    )
