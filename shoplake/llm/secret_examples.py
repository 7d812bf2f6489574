"""Synthetic labelled findings to bootstrap training until enough real ones have been reviewed.

All values are fake: keys follow the published formats but are randomly generated.
"""

import json
import random
import re
import string
from collections.abc import Sequence
from itertools import cycle, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources import files
from shoplake.sources.scratch import create_scratch_folder


class _FindingTemplate(NamedTuple):
    """Templates for one type of finding. ``{hex:8-12}`` expands to 8 to 12 hex digits."""

    is_secret: bool
    values: Sequence[str]
    leads: Sequence[str]
    paths: Sequence[str]


_PROVIDER_TOKENS = (
    "AKIA{base32:16-16}",
    "AIza{mixed:35-35}",
    "ghp_{mixed:36-36}",
    "glpat-{mixed:20-20}",
    "xoxb-{digits:11-13}-{mixed:24-24}",
    "sk_live_{mixed:24-34}",
    "eyJ{mixed:30-40}.eyJ{mixed:40-60}.{mixed:43-43}",
    "-----BEGIN PRIVATE KEY----- {base64:64-64} {base64:20-64} -----END PRIVATE KEY-----",
)
_RANDOM_TOKENS = ("{mixed:24-48}", "{base64:32-64}")
_DIGESTS = (
    "{hex:32-40}",
    "{hex:16-64}",
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
)
_PASSWORDS = ("{Word}{digits:2-4}!", "{word}{digits:2-4}", "{mixed:8-20}", "{hex:8-24}")
_PLACEHOLDERS = (
    "your_{word}_here",
    "xxxxxxxxxxxxxxxx",
    "********",
    "changeme",
    "<{word}_{word}>",
)
_CODE_REFERENCES = (
    "${WORD}_{WORD}",
    "os.environ[",
    "settings.{word}",
    "get{Word}()",
    "{word}{word}",
)
_EXAMPLE_TOKENS = (
    "AKIA{base32:9-9}EXAMPLE",
    "ghp_xxxxxxxxxxxxxxxxxxxx",
    "sk-your-{word}-key-here",
)
_PHRASES = (
    "{WORD}{WORD}{WORD}",
    "{word}{Word}{Word}{digits:0-2}",
    "{WORD}{word}{word}",
    "{WORD}_{WORD}_{WORD}",
    "{word}-{word}-{word}-{digits:1-4}",
    "{word}/{word}/{word}",
    "{digits:16-20}",
)

_PROSE_CONTEXTS = ("{word} {word} ", "{Word} {word}, ", "")
_CREDENTIAL_CONTEXTS = (
    "{word} password=",
    '{word} token = "',
    "api_key: ",
    '"secret": "',
    "{WORD}_KEY=",
    "Bearer ",
)
_URL_LOGIN_CONTEXTS = ("postgres://{word}:",)
_IDENTIFIER_CONTEXTS = (
    "{word} commit ",
    "sha256:",
    'checksum = "',
    "{word}_id=",
    "base64,",
)
_EXAMPLE_CONTEXTS = ("for example password=", 'a dummy token = "')

_PLAIN_PATHS = ("", "{word}{digits:0-2}", "src/{word}.py", "https://{word}.org/{word}")
_CONFIG_PATHS = (".env", "config/{word}.yaml")
_TEST_PATHS = ("tests/test_{word}.py", "docs/{word}.md")
_GENERATED_PATHS = ("package-lock.json", "static/{word}.min.js")
_PRODUCTION_PATHS = _PLAIN_PATHS + _CONFIG_PATHS
_ALL_PATHS = _PRODUCTION_PATHS + _TEST_PATHS + _GENERATED_PATHS

_FINDING_TEMPLATES = (
    _FindingTemplate(True, _PROVIDER_TOKENS, _PROSE_CONTEXTS, _ALL_PATHS),
    _FindingTemplate(
        True,
        _PROVIDER_TOKENS + _RANDOM_TOKENS + _DIGESTS,
        _CREDENTIAL_CONTEXTS,
        _ALL_PATHS,
    ),
    _FindingTemplate(
        True,
        _PASSWORDS + _DIGESTS,
        _CREDENTIAL_CONTEXTS + _URL_LOGIN_CONTEXTS,
        _PRODUCTION_PATHS,
    ),
    _FindingTemplate(
        True, _RANDOM_TOKENS + _PROVIDER_TOKENS[:1], _PROSE_CONTEXTS, _PRODUCTION_PATHS
    ),
    _FindingTemplate(
        False, _DIGESTS, _PROSE_CONTEXTS + _IDENTIFIER_CONTEXTS, _ALL_PATHS
    ),
    _FindingTemplate(False, _RANDOM_TOKENS, _IDENTIFIER_CONTEXTS, _ALL_PATHS),
    _FindingTemplate(
        False, _RANDOM_TOKENS + _PHRASES, _PROSE_CONTEXTS, _GENERATED_PATHS
    ),
    _FindingTemplate(False, _PHRASES + _EXAMPLE_TOKENS, _PROSE_CONTEXTS, _ALL_PATHS),
    _FindingTemplate(
        False,
        _PLACEHOLDERS + _CODE_REFERENCES + _EXAMPLE_TOKENS,
        _CREDENTIAL_CONTEXTS + _URL_LOGIN_CONTEXTS,
        _ALL_PATHS,
    ),
    _FindingTemplate(
        False, _PASSWORDS[:2], _CREDENTIAL_CONTEXTS + _URL_LOGIN_CONTEXTS, _TEST_PATHS
    ),
    _FindingTemplate(
        False, _PASSWORDS[:2] + _PLACEHOLDERS, _EXAMPLE_CONTEXTS, _ALL_PATHS
    ),
)

_FALLBACK_WORDS = (
    "account",
    "market",
    "number",
    "order",
    "report",
    "service",
    "value",
    "window",
)
_CASE_CONVERTERS = {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}
_ALPHABETS = {
    "digits": string.digits,
    "hex": string.digits + "abcdef",
    "base32": string.ascii_uppercase + "234567",
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}
_TEMPLATE_FIELD_PATTERN = re.compile(r"\{(\w+)(?::(\d+)-(\d+))?\}")
_FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    num_rows: int = 8_800,
    seed: int = 42,
) -> DataFrame:
    """Generate findings (value, before, after, path, is_secret) using words from ``dictionary``."""
    rng = random.Random(seed)
    words = [*dictionary, *_FALLBACK_WORDS]

    def render_field(match: re.Match) -> str:
        field_type, min_length, max_length = match.groups()
        if field_type in _CASE_CONVERTERS:
            return _CASE_CONVERTERS[field_type](rng.choice(words))
        length = rng.randint(int(min_length), int(max_length))
        return "".join(rng.choices(_ALPHABETS[field_type], k=length))

    def render_finding(template: _FindingTemplate) -> str:
        choices = {
            "value": template.values,
            "before": template.leads,
            "after": _PROSE_CONTEXTS,
            "path": template.paths,
        }
        record = {
            name: _TEMPLATE_FIELD_PATTERN.sub(render_field, rng.choice(options))
            for name, options in choices.items()
        }
        return json.dumps({**record, "is_secret": template.is_secret})

    path = f"{create_scratch_folder(spark, 'findings')}/starter.json"
    files.create_file(
        spark,
        path,
        "\n".join(
            map(render_finding, islice(cycle(_FINDING_TEMPLATES), num_rows))
        ).encode(),
    )
    return spark.read.json(path, _FINDING_SCHEMA)
