"""Synthetic labelled findings to bootstrap the secret classifier until reviewed data is available.

Real credentials can't be shipped, so every value here is generated from a hash of its row number.
Templates have the pipe-delimited form ``before|value|after``. A placeholder such as ``<hex 16 40>``
expands to 16 to 40 characters from the named alphabet, and one such as ``<key>`` expands to an
entry from the named word list.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, split

SECRET_TEMPLATES = (
    "<key><is>|<hex 12 64>|",
    "<key><is>|<hex 14 24>|",
    '<key><is>"|<hex 16 64>|"',
    "<key><is>|<alnum 10 48>|",
    '<key><is>"|<base64 20 64>|"',
    '<key><is>"|<Word><digits 2 4><mark><alnum 0 4>|"',
    "<key><is>|<word><digits 1 4><alnum 0 3>|",
    "Authorization: Bearer |<alnum 24 64>|",
    "the <key> is |<alnum 16 40>|",
    "postgres://<word>:|<alnum 8 24>|@<word>",
    "|AKIA<upper 16 16>|",
    "|ASIA<upper 16 16>|",
    "aws_access_key_id<is>|AKIA<upper 16 16>|",
    "|<issuer><alnum 24 48>|",
    "<name><is>|<issuer><alnum 24 48>|",
    "|eyJ<alnum 20 40>.eyJ<alnum 30 60>.<alnum 43 43>|",
    "|-----BEGIN PRIVATE KEY-----\n<base64 64 64>\n<base64 20 64>\n-----END PRIVATE KEY-----|",
)
NON_SECRET_TEMPLATES = (
    "|<word><word><word><word>|",
    "|<Word><word><word>|",
    "|<WORD><WORD><WORD>|",
    "|<word>-<word>-<word>|",
    "|<digits 16 20>|",
    "|<digits 4 4>-<digits 4 4>-<digits 4 4>-<digits 4 4>|",
    "|<hex 16 64>|",
    "<digest> |<hex 16 64>|",
    '<digest><is>"|<hex 16 64>|"',
    "<digest><is>|<base64 24 64>|",
    "|<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>|",
    "|<term><Term><Term><Term><digits 0 2>|",
    "|<TERM>_<TERM>_<TERM>|<is>",
    "https://<word>.|com/<term>/<word>/<alnum 4 12>|",
    "<key><is>|<placeholder>|",
    '<key><is>"|<placeholder>|"',
    "<key><is>|<term>_<term>|",
    "<key><is>|<term>.<term><Term>|",
    "<key><is>|${<TERM>_<TERM>}|",
    "<word>: |<word><word>|",
    "<name><is>|<digits 6 12>|",
    "<name><is>|<Word><digits 0 3>|",
    '<name><is>"|<digits 1 4>.<digits 1 2>.<digits 2 3>|"',
)
WORD_LISTS = {
    "key": (
        "password PASSWORD db_password passwd token auth_token secret clientSecret api_key apiKey"
    ),
    "digest": "commit revision sha256 sha1 md5 checksum etag integrity request_id uuid",
    "name": "name host user version build port title value region",
    "issuer": "ghp_ gho_ glpat- xoxb- sk_live_ sk- AIza",
    "placeholder": (
        "changeme password YOUR_API_KEY_HERE your-token-here xxxxxxxxxxxxxxxx ******** [SECRET] "
        "REDACTED required example123 00000000000000000000 undefined"
    ),
    "term": "user config client request handler value access secret key token manager get session",
    "mark": "! # $ % * _ -",
    "syllable": (
        "a an ble ca che de do e ea ed en er es gen ha heit in ing is la le lich ly men mi ne nd "
        "on or ou pre que ra re ro sch sh st ta te ter th tion to un ung ver"
    ),
    "path": "app/main.py web/index.js notes.txt crawl forum/thread",
    "settings_path": ".env config/prod.yaml deploy/secrets.tf app/settings.py",
    "sample_path": "docs/setup.md tests/test_login.py examples/client.js package-lock.json",
}
ASSIGNMENT_OPERATORS_SQL = "array('=', '=', ' = ', ': ')"

# SQL expressions that encode a pseudorandom digest in each alphabet.
ALPHABETS = {
    "hex": "{digest}",
    "digits": "translate({digest}, 'abcdef', '')",
    "base64": "regexp_replace(base64(unhex({digest})), '[^A-Za-z0-9+/]', '')",
    "alnum": "regexp_replace(base64(unhex({digest})), '[^A-Za-z0-9]', '')",
    "upper": "upper(regexp_replace(base64(unhex({digest})), '[^A-Za-z2-7]', ''))",
}
PLACEHOLDER_PATTERN = re.compile(r"<([\w ]+)>")


def generate_synthetic_findings(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` labelled findings for ``fit_secret_forest``, half of them secrets."""
    compiler = _TemplateCompiler()
    secret_sql, non_secret_sql = (
        compiler.choice(
            [compiler.template(f"<word> <word> {t} <word> <word>") for t in templates]
        )
        for templates in (SECRET_TEMPLATES, NON_SECRET_TEMPLATES)
    )
    settings, sample, other = map(
        compiler.field, ("settings_path", "sample_path", "path")
    )
    path_by_label = f"IF(is_secret, {settings}, {sample})"
    # Wrap these long one-off expressions in a lambda so Spark interprets them and skips codegen.
    line_sql = (
        f"transform(array(id), id -> IF(is_secret, {secret_sql}, {non_secret_sql}))[0]"
    )
    labels_df = spark.range(count, numPartitions=1).withColumn(
        "is_secret", col("id") % 2 == 0
    )
    return labels_df.withColumn("line", split(expr(line_sql), r"\|")).selectExpr(
        "line[1] AS value",
        "line[0] AS before",
        "line[2] AS after",
        f"{compiler.choice([path_by_label, settings, sample, other, other, repr('')])} AS path",
        "is_secret",
    )


class _TemplateCompiler:
    """Compiles templates to SQL, using a separately salted hash of ``id`` for each random draw."""

    def __init__(self) -> None:
        self._draws = 0

    def template(self, text: str) -> str:
        parts = PLACEHOLDER_PATTERN.split(text)
        exprs = [
            self.field(part) if i % 2 else f"'{part}'" for i, part in enumerate(parts)
        ]
        return f"concat({', '.join(exprs)})"

    def field(self, spec: str) -> str:
        name, *lengths = spec.split()
        if name == "is":
            return f"{ASSIGNMENT_OPERATORS_SQL}[{self._below(4)}]"
        if not name.islower():
            return f"{'upper' if name.isupper() else 'initcap'}({self.field(spec.lower())})"
        if name == "word":
            return self.template("<syllable>" * 3)
        if name in WORD_LISTS:
            return f"split('{WORD_LISTS[name]}', ' ')[{self._below(len(WORD_LISTS[name].split()))}]"
        min_length, max_length = map(int, lengths)
        characters = ALPHABETS[name].format(
            digest=f"sha2(string({self._below(2**31 - 1)}), 512)"
        )
        return f"left({characters}, {min_length} + {self._below(max_length - min_length + 1)})"

    def choice(self, options: list[str]) -> str:
        return f"elt(1 + {self._below(len(options))}, {', '.join(options)})"

    def _below(self, bound: int) -> str:
        self._draws += 1
        return f"pmod(hash(id, {self._draws}), {bound})"
