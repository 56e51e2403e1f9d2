"""Credential detection and redaction. A broad regex finds candidates, and a random forest filters false positives.

Features include a candidate's length, character class transitions, dictionary coverage, file path and
surrounding context. The forest is trained with MLlib and evaluated as a column expression, so scanning
needs neither a shuffle nor Python on the executors.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsentry.errors import InsufficientTrainingDataError
from cardsentry.functions.draws import DEFAULT_SEED
from cardsentry.functions.literals import array_literal
from cardsentry.functions.numbers import ratio_or_zero
from cardsentry.llm.rows import struct_of, with_struct_fields
from cardsentry.llm.spans import (
    bind,
    find_matches,
    drop_nested_spans,
    replace_spans,
    with_context,
)
from cardsentry.schemas import DOUBLE, INT, build_schema
from cardsentry.sources.scratch import materialize, scratch_scope

REDACTED = "[SECRET]"
MIN_VOTE_FRACTION = 0.5
DICTIONARY_WORDS = 1_000
MAX_TRAINING_ROWS = 100_000
N_TREES = 31
MAX_DEPTH = 10

# Words common in code identifiers and placeholders, regardless of the corpus language.
CODE_WORDS = tuple(
    """access api auth build cache change changeme client com config data default dummy env environ example file get
    handler here html image index input insert key local main name net none null org page password placeholder read
    redacted replace request sample secret server service settings src string test token user util value version www
    your""".split()
)

# Prefixes of well-known service credentials, JWTs and private keys.
_VENDOR_PREFIX_PATTERN = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abprs]-|eyJ|-----BEGIN)"
_SECRET_NAME_PATTERN = (
    r"(?i:password|passwd|pwd|secret|token|key|credential|bearer|auth)"
)
_BENIGN_NAME_PATTERN = r"(?i:commit|sha[0-9]*|md5|checksum|digest|hash|etag|integrity|uuid|revision|version|(?<![a-z])id)"
_SAMPLE_WORD_PATTERN = (
    r"(?i:example|sample|placeholder|dummy|fake|mock|fixture|test|readme|docs?/)"
)
_CONFIG_PATH_PATTERN = r"(?i:\.env|config|settings|credentials|secrets|deploy)"
# Optional spaces and opening quote between an assignment operator and its value.
_VALUE_PREFIX_PATTERN = r""" {0,4}["']?"""
_NOT_REDACTED_PATTERN = rf"(?!\Q{REDACTED}\E)"
_ASSIGNMENT_PATTERN = rf"""{_SECRET_NAME_PATTERN}["']?\]? {{0,24}}(?:[=:]|:=|=>)"""
# A single character of an unquoted value.
_UNQUOTED_CHAR_PATTERN = r"""[^\s"'&,;]"""

_CANDIDATE_PATTERN = "|".join(
    [
        # A private key block, including any headers and the END line if present.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:\s++(?:Version|Comment): .*+)*+"
        r"(?:[\w\s+/=:,\\]++|-(?!----))*+(?:-----END [A-Z ]{1,40}-----)?",
        # A URL password. Here and below, the short lookbehinds only serve to skip the costly one at most positions.
        rf"(?<=:)(?<=://[^\s:/@]{{0,64}}:){_NOT_REDACTED_PATTERN}[^\s/@]++(?=@)",
        # Any value assigned to a name that suggests a secret.
        rf"""(?<=[=:> "'])(?<=[=:>]{_VALUE_PREFIX_PATTERN})(?<={_ASSIGNMENT_PATTERN}{_VALUE_PREFIX_PATTERN})(?![=>]){_NOT_REDACTED_PATTERN}{_UNQUOTED_CHAR_PATTERN}++""",
        # Any long token containing both letters and digits.
        r"(?<![\w+/.-])(?=[\w+/.-]{16})(?=[A-Za-z_+/.-]*+[0-9])(?=[0-9_+/.-]*+[A-Za-z])[\w+/-]++(?:\.[\w+/-]++)*+=*+",
    ]
)
# A quoted assignment value that ``_CANDIDATE_PATTERN`` would match only in part. It is matched in a separate pass
# so that a rejected value, or the text after an unmatched quote, cannot hide a secret nested inside it.
_QUOTED_CANDIDATE_PATTERN = "|".join(
    rf"(?<={quote})(?<={_ASSIGNMENT_PATTERN} {{0,4}}{quote})(?!(?![=>]){_UNQUOTED_CHAR_PATTERN}++(?<!\\){quote})"
    rf"(?:[^{quote}\\]++|\\(?s:.))++(?={quote})"
    for quote in "\"'"
)
_OPENING_QUOTE_PATTERN = r"""[=:>] {0,4}["']"""

# A split node branches to ``right`` above its threshold and to the next node otherwise. A leaf sets only ``vote``.
_NODE_SCHEMA = build_schema(feature=INT, threshold=DOUBLE, right=INT, vote=DOUBLE)
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SecretForest:
    """A flattened random forest: nodes in depth-first order, root indices and the dictionary used for features."""

    nodes: Sequence[dict]
    roots: Sequence[int]
    dictionary: Sequence[str]

    def votes(self, finding: Column, path: Column) -> Column:
        """Return the fraction of trees that classify a (``value``, ``before``, ``after``) struct as a secret."""

        def average_votes(nodes: Column, inputs: Column) -> Column:
            def descend(index: Column, _level: Column) -> Column:
                goes_right = (
                    get(inputs, nodes[index]["feature"]) > nodes[index]["threshold"]
                )
                return (
                    when(goes_right, nodes[index]["right"])
                    .when(~goes_right, index + 1)
                    .otherwise(index)
                )

            def add_vote(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + nodes[
                        aggregate(array_literal(range(MAX_DEPTH), INT), root, descend)
                    ]["vote"]
                )

            return aggregate(array_literal(self.roots, INT), lit(0.0), add_vote) / len(
                self.roots
            )

        features = extract_finding_features(finding, path, self.dictionary)
        return bind(
            array_literal(self.nodes, _NODE_SCHEMA),
            lambda nodes: bind(features, lambda inputs: average_votes(nodes, inputs)),
        )

    def scan(
        self,
        docs: DataFrame,
        path_column: str | None = None,
        min_vote_fraction: float = MIN_VOTE_FRACTION,
    ) -> DataFrame:
        """Scan each text and add the ``n_candidates``, ``secrets`` and ``redacted`` columns.

        Each secret has ``kind``, ``start``, ``end``, ``replacement`` and ``votes`` (at least ``min_vote_fraction``).
        A null text has no candidates and stays null. A null or missing path is treated as empty. IDs are not used.
        """
        text = col("text")
        path = col(path_column) if path_column else lit("")

        def score_candidate(candidate: Column) -> Column:
            return struct_of(
                kind=lit("secret"),
                start=candidate["start"],
                end=candidate["end"],
                replacement=lit(REDACTED),
                votes=self.votes(candidate, path),
            )

        def build_result(candidates: Column) -> Column:
            secrets = drop_nested_spans(
                F.filter(
                    candidates,
                    lambda candidate: candidate["votes"] >= min_vote_fraction,
                )
            )
            n_candidates = size(candidates).cast("long")
            return struct_of(
                n_candidates=n_candidates,
                secrets=secrets,
                redacted=replace_spans(text, secrets),
            )

        quoted_matches = when(
            text.rlike(_OPENING_QUOTE_PATTERN),
            find_matches(text, _QUOTED_CANDIDATE_PATTERN),
        ).otherwise(array())
        candidate_spans = with_context(
            text, concat(find_matches(text, _CANDIDATE_PATTERN), quoted_matches)
        )
        return with_struct_fields(
            docs, bind(transform(candidate_spans, score_candidate), build_result)
        )

    def redact(self, docs: DataFrame, path_column: str | None = None) -> DataFrame:
        """Redact secrets in ``text``, preserving all rows and other columns."""
        path = col(path_column) if path_column else lit("")
        scanned_df = self.scan(
            docs.select(struct("*").alias("row"), "text", path.alias("path")), "path"
        )
        return scanned_df.select(
            col("row").withField("text", col("redacted")).alias("row")
        ).select("row.*")


def build_corpus_dictionary(
    docs: DataFrame, n_words: int = DICTIONARY_WORDS
) -> list[str]:
    """Return ``CODE_WORDS`` plus the top ``n_words`` a-z words by document frequency, breaking ties alphabetically."""
    words = array_distinct(
        regexp_extract_all("text", lit(r"(?<!\S)[a-z]{3,24}+(?!\S)"), 0)
    )
    counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    return sorted(
        {
            *CODE_WORDS,
            *(word for word, _ in counts.orderBy(desc("count"), "word").take(n_words)),
        }
    )


def extract_finding_features(
    finding: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Build a finding's feature vector as an array of doubles."""
    value, before, after, path = (
        coalesce(text, lit(""))
        for text in (finding["value"], finding["before"], finding["after"], path)
    )

    def match_density(pattern: str) -> Column:
        return ratio_or_zero(regexp_count(value, lit(pattern)), length(value))

    words = regexp_extract_all(value, lit("[A-Z]?[a-z]++|[A-Z]+(?![a-z])"), 0)
    dictionary_text = array_join(
        F.filter(words, lambda word: lower(word).isin(*dictionary)), ""
    )
    is_url_password = (
        before.endswith(":") & after.startswith("@") & ~before.endswith("mailto:")
    )
    features = {
        "length": length(value),
        "changes of kind": match_density("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"),
        "doubled characters": match_density(r"(.)(?=\1)"),
        "digits": match_density("[0-9]"),
        "separators": match_density(r"[-_./()\[\]{}<>]"),
        "dictionary coverage": ratio_or_zero(length(dictionary_text), length(value)),
        "vendor prefix": value.rlike(_VENDOR_PREFIX_PATTERN),
        "in a secret's place": before.rlike(
            rf"{_SECRET_NAME_PATTERN}(?: is| *)\W{{1,6}}\z"
        )
        | is_url_password,
        "follows a harmless name": before.rlike(
            rf"{_BENIGN_NAME_PATTERN} *\W{{1,6}}\z"
        ),
        "called a sample": after.rlike(rf"\A[^\n]{{0,40}}{_SAMPLE_WORD_PATTERN}"),
        "in a sample file": path.rlike(_SAMPLE_WORD_PATTERN),
        "in a settings file": path.rlike(_CONFIG_PATH_PATTERN),
    }
    return array(*(feature.cast("double") for feature in features.values()))


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = CODE_WORDS,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> SecretForest:
    """Fit the forest on a deterministic random sample of at most ``max_rows`` labelled findings.

    Each finding has a ``value``, its ``before`` and ``after`` context, a ``path`` and a boolean ``is_secret`` label.
    Unlabelled findings are ignored, and null strings are treated as empty.
    """
    columns = "value", "before", "after", "path", "is_secret"
    sample = (
        findings.where("is_secret IS NOT NULL")
        .select(*columns)
        .orderBy(xxhash64(*columns))
        .limit(max_rows)
    )
    features = extract_finding_features(struct(*columns), col("path"), dictionary)
    with scratch_scope(findings.sparkSession):
        train_df = materialize(
            sample.select(
                features.alias("inputs"), col("is_secret").cast("int").alias("label")
            )
        )
        if train_df.select("label").distinct().count() < 2:
            raise InsufficientTrainingDataError(
                "the labelled findings must include both secrets and false alarms"
            )
        forest = RandomForestClassifier(numTrees=N_TREES, maxDepth=MAX_DEPTH, seed=seed)
        trees = forest.fit(
            train_df.coalesce(1).withColumn("features", array_to_vector("inputs"))
        ).trees
    nodes: list[dict] = []
    roots = [
        _parse_tree(iter(_DEBUG_NODE_PATTERN.findall(tree.toDebugString)), nodes)
        for tree in trees
    ]
    return SecretForest(nodes, roots, dictionary)


def _parse_tree(node_matches: Iterator[tuple[str, str, str]], nodes: list[dict]) -> int:
    """Append a tree parsed from MLlib's depth-first debug string to ``nodes`` and return its root index."""
    index, (feature, threshold, vote) = len(nodes), next(node_matches)
    if vote:
        nodes.append({"vote": float(vote)})
    else:
        nodes.append({"feature": int(feature), "threshold": float(threshold)})
        _parse_tree(node_matches, nodes)
        nodes[index]["right"] = _parse_tree(node_matches, nodes)
    return index
