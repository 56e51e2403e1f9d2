"""Synthetic training data for the secret scanner, for teams that have not yet triaged findings of their own.

Every value is generated from a seed; none is a real credential. False positives are built from the given
dictionary, so the forest learns what identifiers look like in the languages of the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    get,
    initcap,
    inline,
    lit,
    md5,
    printf,
    regexp_replace,
    repeat,
    sha2,
    substring,
    unhex,
    upper,
)

from cardsentry.functions.draws import DEFAULT_SEED, DeterministicRandom
from cardsentry.llm.rows import struct_of

N_FINDINGS = 6_000

# Context for generated values: preceding text, following text and file paths.
SECRET_PREFIXES = (
    'token = "',
    "api_key: ",
    "SECRET_KEY=",
    '"client_secret": "',
    "Authorization: Bearer ",
    "my key is ",
)
PASSWORD_PREFIXES = ('password = "', "DB_PASSWORD=", "pwd: ")
BENIGN_PREFIXES = (
    "commit ",
    'sha256 = "',
    "checksum: ",
    '"id": "',
    "ETag: ",
    "request_id=",
)
NEUTRAL_PREFIXES = (
    "",
    "see ",
    "and then\n",
    "(",
    "https:",
    "write to someone@",
    'name = "',
)
CONTEXT_SUFFIXES = (
    "",
    '"',
    '",\n',
    " and so on",
    ")\n",
    '" # for example',
    " in the test",
)
PRODUCTION_PATHS = ("", "", "crawl", ".env", "config/production.yaml", "src/client.py")
SAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md", "examples/demo.js")

VENDOR_PREFIXES = ("AKIA", "AIza", "ghp_", "glpat-", "sk_live_", "sk-", "xoxb-", "eyJ")
# Templates for false positives, formatted with three dictionary words and a number.
IDENTIFIERS = (
    "%s_%s_%s%d",
    "%s-%s-%s-%d",
    "%s/%s/%s%d.html",
    "%1$s%4$d.example.com",
    "%s%s%s.%d",
    "%S_%S_%S_%d",
)
PLACEHOLDERS = (
    "YOUR_%S_KEY_HERE",
    "${%S_%S}",
    "<%s-token>",
    "settings.%s_%s",
    "get_%s()",
    "os.environ[",
    "%s%s",
    "changeme",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "ghp_XXXXXXXXXXXXXXXX0000",
    "00000000000000000000000000000000",
    "************",
)
# Harmless constants, prose and code that can follow a secret-like name.
ORDINARY_VALUES = (
    *"None null true False str 0 1 -1 32 { [ ) | {} ... *** Bearer %s".split(),
    *"%s[0] %s[-1] %s(1) %s(2)) %s.%s(1)[0]".split(),
    "%s %s %s",
    "Enter your %s, %s or %s",
    ")\n%s = %s(",
    ", %s, %s=",
)


def generate_starter_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    n_rows: int = N_FINDINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate labelled findings for ``fit_secret_forest``, about half of which are secrets."""
    rng = DeterministicRandom(seed, "id")
    random_hex = sha2(rng.bits("noise").cast("string"), 512)
    base_df = spark.range(n_rows, numPartitions=1).withColumns(
        {
            "hex": substring(random_hex, 1, rng.one_of("hex length", (24, 32, 40, 64))),
            "base64": substring(
                base64(unhex(random_hex)), 1, rng.integer("length", 16, 64).cast("int")
            ),
            "number": rng.integer("number", 1, 9999),
        }
        | {name: rng.one_of(name, dictionary) for name in ("first", "second", "third")}
    )

    def fill_template(templates: Sequence[str]) -> Column:
        return printf(
            rng.one_of("format", templates), "first", "second", "third", "number"
        )

    def random_choice(name: str, *choices: Column) -> Column:
        return get(array(*choices), rng.integer(name, 0, len(choices) - 1).cast("int"))

    def build_finding(
        is_secret: bool,
        value: Column,
        prefixes: Sequence[str],
        paths: Sequence[str] = (),
    ) -> Column:
        before = rng.one_of("lead", prefixes)
        path = rng.one_of("path", paths or PRODUCTION_PATHS + SAMPLE_PATHS)
        return struct_of(
            value=value, before=before, path=path, is_secret=lit(is_secret)
        )

    uuid = regexp_replace(
        md5("hex"), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    word = random_choice("capital", initcap("first"), col("first"))
    symbol = rng.one_of("mark", ("", "", "!", "#", "%", "^", "&", ",", ";", " "))
    word_password = concat(
        word,
        symbol,
        substring(col("number").cast("string"), 1, rng.one_of("digits", (1, 2, 4))),
    )
    random_password = concat(
        substring("base64", 1, 5), symbol, substring("base64", 6, 4), "number"
    )
    base_df = base_df.withColumns(
        {
            "random": random_choice(
                "alphabet",
                col("hex"),
                upper("hex"),
                col("base64"),
                upper("base64"),
                uuid,
            ),
            "password": random_choice("password", word_password, random_password),
        }
    )
    random_token = col("random")
    password = col("password")
    mixed_prefixes = SECRET_PREFIXES + BENIGN_PREFIXES + NEUTRAL_PREFIXES
    private_key = concat(
        lit("-----BEGIN PRIVATE KEY-----\n"), repeat(concat("base64", lit("\n")), 8)
    )
    finding = random_choice(
        "case",
        build_finding(
            True,
            concat(rng.one_of("vendor", VENDOR_PREFIXES), random_token),
            mixed_prefixes,
        ),
        build_finding(True, private_key, mixed_prefixes),
        build_finding(True, random_token, SECRET_PREFIXES + PASSWORD_PREFIXES),
        build_finding(True, password, PASSWORD_PREFIXES, PRODUCTION_PATHS),
        build_finding(False, password, PASSWORD_PREFIXES, SAMPLE_PATHS),
        build_finding(False, random_token, BENIGN_PREFIXES + NEUTRAL_PREFIXES),
        build_finding(
            False, fill_template(IDENTIFIERS), BENIGN_PREFIXES + NEUTRAL_PREFIXES
        ),
        build_finding(
            False, fill_template(PLACEHOLDERS), SECRET_PREFIXES + PASSWORD_PREFIXES
        ),
        build_finding(
            False, fill_template(ORDINARY_VALUES), SECRET_PREFIXES + PASSWORD_PREFIXES
        ),
    )
    return base_df.select(
        inline(array(finding)), rng.one_of("trail", CONTEXT_SUFFIXES).alias("after")
    )
