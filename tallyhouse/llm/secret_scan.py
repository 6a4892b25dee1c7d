"""Detect credentials in text, using a random forest to filter out false positives.

A broad regex extracts candidates, and the forest classifies each by its length, character
transitions, dictionary coverage, path and surrounding words. The trained trees are embedded as a
constant array, so a scan is a single pass of built-in functions with no shuffle.

A private key of any length is one candidate, through its END line. If the text ends or another
block begins before that line, the candidate covers the key's headers and all following body lines.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_prepend,
    array_repeat,
    arrays_zip,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    greatest,
    left,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.documents import doc_id, with_updated_text
from tallyhouse.llm.steps import passing_steps
from tallyhouse.operators.combine import get_unique_column_name

CANDIDATE_PATTERN = r"""(?x) (?<![\p{L}\p{N}]) (?:
      -----BEGIN[A-Z\x20]{0,20}PRIVATE\x20KEY[A-Z\x20]{0,10}-----  # a private key, whole or cut off
        (?: (?: [^-]++ | (?!-----(?:BEGIN|END)) - )*+ -----END[A-Z\x20]{0,40}-----
          | (?: \s++ (?:Version|Comment|Hash|Charset|MessageID|Proc-Type|DEK-Info): [^\r\n]*+ )*+
            (?: \s++ [\w+/=]{16,}+ )*+ )
    | (?<=[=:"'\x20]) (?<=[=:]\x20?["']?)                          # an assigned value
        (?: (?<=["']) [^\s"']{6,}+ (?=["'])
          | (?!//) [^\s"'`,;:=&@<>()]{6,}+ (?:={1,2}+(?![\w"']))?+ (?![=:]) )
    | (?<![_+-]) \w [\w+/-]{15,}+ (?:\.[\w-]{16,}+){0,2}+          # a long token on its own
        (?:={1,2}+(?![\w"']))?+ (?!\p{L})
)"""

CONTEXT_CHARACTERS = 40
REDACTED = "[SECRET]"

# Context keywords that indicate a credential, and those that indicate a false positive.
SECRET_WORDS = "password|passwd|pwd|passphrase|secret|token|key|auth|authorization|bearer|credentials?"
HARMLESS_WORDS = "commit|revision|sha[0-9]*|md5|checksum|digest|hash|etag|integrity|uuid|guid|id|version|public"
SAMPLE_WORDS = "example|sample|dummy|fake|placeholder|test|mock|fixture"

# Known issuer-specific key prefixes.
ISSUER_PREFIX_PATTERN = "^(AKIA|ASIA|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|-----BEGIN)"

# Patterns for paths that usually contain real configuration, and for those with samples or digests.
SETTINGS_PATH_PATTERN = r"\.env|config|settings|secret|credential|deploy|prod"
SAMPLE_PATH_PATTERN = rf"{SAMPLE_WORDS}|docs?/|readme|\.md$|lock"

# Words commonly used in identifiers and placeholders.
DICTIONARY_WORDS = f"""
    access account admin api application auth base buffer build cache change class client config
    connection content context create data default delete dev disabled enabled enter env environ
    error factory false file format get handler here host http index input insert item key length
    list local login manager max message model name new none null number object optional output
    pass password path port private provider read redacted replace request required response
    result secret server service session set string system text time timeout todo token true type
    undefined update user value word write xxx your {SAMPLE_WORDS.replace("|", " ")}
""".split()

TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
FOREST_SCHEMA = (
    "array<array<struct<feature:int,threshold:double,at_most:int,above:int,vote:int>>>"
)


class TreeNode(NamedTuple):
    """A decision tree split on one feature, with the indices of its two children.

    A leaf points to itself on both branches and has a ``vote`` of 1 if it predicts a secret.
    """

    feature: int = 0
    threshold: float = 0.0
    at_most: int = 0
    above: int = 0
    vote: int = 0


@dataclass(frozen=True)
class SecretForest:
    """Decision trees at most ``depth`` splits deep, each stored as a node list with the root first.

    They are passed to Spark as one literal to keep parsing and planning cheap at any forest size.
    """

    trees: tuple[tuple[TreeNode, ...], ...]
    depth: int

    def votes(self, feature_vectors: Column) -> Column:
        """Return the fraction of trees that predict a secret for each vector in the array."""
        nodes = [[node._asdict() for node in tree] for tree in self.trees]
        trees = from_json(lit(json.dumps(nodes, separators=(",", ":"))), FOREST_SCHEMA)

        def predict_tree(tree: Column, vector: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                go_left = vector[node["feature"]] <= node["threshold"]
                return tree[when(go_left, node["at_most"]).otherwise(node["above"])]

            return aggregate(array_repeat(lit(0), self.depth), tree[0], descend)["vote"]

        def average_votes(vector: Column) -> Column:
            total = aggregate(
                trees, lit(0), lambda acc, tree: acc + predict_tree(tree, vector)
            )
            return total / float(len(self.trees))

        return transform(feature_vectors, average_votes)


def fit_secret_forest(
    findings: DataFrame,
    max_findings: int = 50_000,
    trees: int = 25,
    depth: int = 10,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on up to ``max_findings`` distinct labelled findings, sampled by hash.

    Each finding has a ``value``, the text ``before`` and ``after`` it, a ``path`` and the label
    ``is_secret``. Null strings count as empty. With no labels, the model flags every candidate.
    """
    fields = ("value", "before", "after", "path")
    columns = [coalesce(name, lit("")).alias(name) for name in fields]
    sample = (
        findings.where("is_secret IS NOT NULL")
        .select(
            struct(*columns).alias("finding"),
            col("is_secret").cast("double").alias("label"),
        )
        .distinct()
        .orderBy(xxhash64("finding"), "label")
        .limit(max_findings)
    )
    # Training replans its input many times, so materialize it to truncate the lineage.
    with passing_steps(findings.sparkSession) as materialize:
        train_df = materialize(
            sample.select("label", features(col("finding")).alias("features"))
        )
        if train_df.isEmpty():
            return SecretForest(((TreeNode(vote=1),),), 0)
        train_df = train_df.withColumn("features", array_to_vector("features"))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
            train_df
        )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(tuple(map(_nodes, tree_dumps)), depth)


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
    report: str | None = None,
) -> DataFrame:
    """Replace each candidate whose vote fraction is at least ``threshold`` with ``[SECRET]``.

    ``path`` optionally names the column with each text's source path. If ``report`` is set, that
    column receives all the row's candidates in order, each with its ``value``, context, ``score``
    and ``is_secret``. Once reviewed, these findings can be used as training data.

    All rows and columns are preserved. Rows are processed independently, so ids and duplicates
    have no effect. Null text stays null, and a null path is treated as unknown.
    """
    scan_name = get_unique_column_name("scan", docs)
    scan = col(scan_name)
    docs = _with_scan_results(docs, scan_name, forest, path, threshold)
    redacted = _build_redacted_text(scan["findings"], scan["between"])
    docs = with_updated_text(
        docs.withColumn(scan_name, scan.withField("text", redacted)), scan["text"]
    )
    if report:
        docs = docs.withColumn(report, scan["findings"])
    return docs if report == scan_name else docs.drop(scan_name)


def list_findings(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate that ``redact_secrets`` classifies, for review and training.

    Each row has the ``doc_id``, zero-based character offsets ``start`` and ``end`` (exclusive),
    the ``score`` and the input columns of ``fit_secret_forest``. Only findings are shuffled.

    Null and empty texts produce no rows, null ids stay null, and duplicate rows are listed once.
    """
    scan_name = get_unique_column_name("scan", docs)
    scan = col(scan_name)
    gaps = transform(scan["between"], lambda text: char_length(text))
    pairs = arrays_zip(scan["findings"].alias("finding"), gaps.alias("gap"))
    findings = (
        _with_scan_results(docs, scan_name, forest, path, threshold)
        .select(doc_id(), xxhash64("text").alias("text_hash"), posexplode_outer(pairs))
        .select("doc_id", "text_hash", "pos", "col.gap", "col.finding.*")
        .where("value IS NOT NULL")
        .distinct()
    )
    length = char_length("value")
    doc_window = Window.partitionBy("doc_id", "text_hash", "path")
    end = F.sum(col("gap") + length).over(doc_window.orderBy("pos"))
    return findings.select(
        *("doc_id", (end - length).alias("start"), end.alias("end")),
        *("value", "before", "after", "path", "score", "is_secret"),
    )


def features(finding: Column) -> Column:
    """Build the feature array for a struct of ``value``, ``before``, ``after`` and ``path``."""
    value = finding["value"]
    path = lower(finding["path"])
    length = greatest(F.length(value), lit(1))
    alphabet = ascii_lowercase + ascii_uppercase + digits
    char_classes = translate(value, alphabet, "a" * 26 + "A" * 26 + "0" * 10)
    before = lower(regexp_replace(finding["before"], "(?<=[a-z])(?=[A-Z])", "_"))
    after = lower(finding["after"])

    def match_rate(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / length

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?<!\p{{L}})({keywords})[^\p{{L}}\n]*(is\W+)?$")

    columns = [
        length,
        match_rate(char_classes, r"(.)(?!\1|$)"),
        match_rate(
            lower(value), "[aeiouy](?=[a-z&&[^aeiouy]])|[a-z&&[^aeiouy]](?=[aeiouy])"
        ),
        match_rate(value, r"(.)(?=\1)"),
        match_rate(char_classes, "0"),
        match_rate(char_classes, "A"),
        match_rate(char_classes, "[^aA0]"),
        match_coverage("[0-9a-fA-F]"),
        match_coverage(
            "(?i)" + "|".join(sorted(DICTIONARY_WORDS, key=len, reverse=True))
        ),
        value.rlike(ISSUER_PREFIX_PATTERN),
        path.rlike(SETTINGS_PATH_PATTERN),
        path.rlike(SAMPLE_PATH_PATTERN),
        is_preceded_by(SECRET_WORDS) | before.rlike(r"://[^\s/:]+:$"),
        is_preceded_by(HARMLESS_WORDS),
        before.rlike("""[=:] ?["']?$"""),
        concat_ws(" ", before, after).rlike(
            rf"(?<![\p{{L}}.@])({SAMPLE_WORDS})(?!\p{{L}})"
        ),
    ]
    return array(*(column.cast("double") for column in columns))


def _with_scan_results(
    docs: DataFrame,
    scan_name: str,
    forest: SecretForest,
    path: str | None,
    threshold: float,
) -> DataFrame:
    """Add a struct column ``scan_name`` with the ``findings`` and the text ``between`` them."""
    scan = col(scan_name)
    source_path = coalesce(col(path).cast("string"), lit("")) if path else lit("")
    values = regexp_extract_all(coalesce("text", lit("")), lit(CANDIDATE_PATTERN), 0)
    between = when(size(scan) > 0, F.split("text", CANDIDATE_PATTERN)).otherwise(
        array(lit(""))
    )
    stages = (
        values,
        struct(scan.alias("values"), between.alias("between")),
        scan.withField(
            "candidates", _attach_context(scan["values"], scan["between"], source_path)
        ),
        scan.withField(
            "findings", _classify_candidates(scan["candidates"], forest, threshold)
        ),
    )
    for stage in stages:
        docs = docs.withColumn(scan_name, stage)
    return docs


def _attach_context(values: Column, between: Column, path: Column) -> Column:
    """Attach context to each value, including the previous candidate, which may be its key name."""

    def build_candidate(row: Column) -> Column:
        preceding_text = concat(row["earlier"], row["before"])
        return struct(
            row["value"].alias("value"),
            right(preceding_text, lit(CONTEXT_CHARACTERS)).alias("before"),
            left(row["after"], lit(CONTEXT_CHARACTERS)).alias("after"),
            path.alias("path"),
        )

    count = size(values)
    rows = arrays_zip(
        array_prepend(values, ""), between, values, F.slice(between, 2, count)
    )
    named_rows = rows.cast(
        "array<struct<earlier:string,before:string,value:string,after:string>>"
    )
    return transform(F.slice(named_rows, 1, count), build_candidate)


def _classify_candidates(
    candidates: Column, forest: SecretForest, threshold: float
) -> Column:
    def add_prediction(candidate: Column, score: Column) -> Column:
        return candidate.withField("score", score).withField(
            "is_secret", score >= threshold
        )

    return zip_with(
        candidates, forest.votes(transform(candidates, features)), add_prediction
    )


def _build_redacted_text(findings: Column, between: Column) -> Column:
    """Return the text with secrets redacted, or null if it contains no secrets."""

    def redact_segment(before: Column, finding: Column) -> Column:
        replacement = when(finding["is_secret"], REDACTED).otherwise(finding["value"])
        return concat_ws("", before, replacement)

    has_secret = array_contains(findings["is_secret"], True)
    return when(has_secret, array_join(zip_with(between, findings, redact_segment), ""))


def _nodes(outline: Iterator[str], place: int = 0) -> tuple[TreeNode, ...]:
    """Parse the next subtree of ``toDebugString`` lines into nodes indexed from ``place``."""
    line = next(outline)
    if not (split := TREE_SPLIT_PATTERN.search(line)):
        return (
            TreeNode(at_most=place, above=place, vote=int(float(line.split()[-1]))),
        )
    left_subtree = _nodes(outline, place + 1)
    next(outline)
    node = TreeNode(
        int(split[1]), float(split[2]), place + 1, place + 1 + len(left_subtree)
    )
    return node, *left_subtree, *_nodes(outline, node.above)
