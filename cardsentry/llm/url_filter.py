"""Allow or block URLs using host and path rules indexed in a sorted digest array."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    get,
    inline,
    left,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    transform,
    translate,
)

from cardsentry.errors import SchemaError
from cardsentry.functions.literals import array_literal
from cardsentry.llm.digest_array import MISSING, DigestArray, array_bytes
from cardsentry.llm.rows import (
    join_packed,
    struct_of,
    unpack_with_fields,
    with_struct_fields,
)
from cardsentry.llm.workers import map_batches
from cardsentry.operators.joins import join_on_keys
from cardsentry.schemas import INT, TEXT, build_schema
from cardsentry.sources.scratch import materialize

RULE_SCHEMA = build_schema(host=TEXT, path=TEXT, verdict=TEXT)
SHARD_BYTES = 32 << 20
# Maximum size of a digest array copied to every executor; enough for the rules of about 15 million hosts.
MAX_ARRAY_BYTES = 1 << 30

# Maps index values to verdicts. Code 0 marks a host that has rules, so path lookups can be skipped for other hosts.
_VERDICT_BY_CODE = (None, "allow", "block")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlFilter:
    """URL rules keyed by ``host + path``. Lookups skip lengths that no rule can match.

    ``index`` is a digest array, or a DataFrame of its entries if the rule set is too large to copy to the executors.
    """

    index: DigestArray | DataFrame
    longest_host: int
    path_lengths: Sequence[int]

    @classmethod
    def build(
        cls,
        rules_df: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        max_bytes: int = MAX_ARRAY_BYTES,
    ) -> "UrlFilter":
        """Validate and index rules that follow ``RULE_SCHEMA``.

        A path must be null, empty or start with a slash, and a verdict must be ``allow`` or ``block``. Rules without
        a host or verdict are ignored. If duplicate rules have conflicting verdicts, ``block`` takes precedence.
        """
        host = _ascii_lower(col("host")).alias("host")
        path = coalesce("path", lit("")).alias("path")
        normalized_df = rules_df.select(host, path, "verdict").where(
            "host != '' AND verdict IS NOT NULL"
        )
        is_valid = expr(
            "verdict IN ('allow', 'block') AND left(path, 1) IN ('', '/') AND NOT contains(host, '/')"
        )
        n_invalid, max_host_length, path_lengths = normalized_df.select(
            count_if(~is_valid), F.max(F.length("host")), collect_set(F.length("path"))
        ).first()
        if n_invalid:
            raise SchemaError(
                f"{n_invalid} URL rules are malformed, such as {normalized_df.where(~is_valid).first()}"
            )
        host_entry = struct_of(key=col("host"), value=lit(0))
        rule_entry = struct_of(
            key=concat("host", "path"), value=expr("IF(verdict = 'allow', 1, 2)")
        )
        keyed_df = normalized_df.select(inline(array(host_entry, rule_entry)))
        entries_df = materialize(
            keyed_df.groupBy("key").agg(F.max("value").alias("value"))
        )
        size_bytes = array_bytes(entries_df)
        index = (
            DigestArray.build(entries_df, size_bytes // shard_bytes + 1)
            if size_bytes <= max_bytes
            else entries_df
        )
        return cls(index, max_host_length or 0, sorted(path_lengths))

    def judge(self, pages_df: DataFrame, default: str = "allow") -> DataFrame:
        """Add ``host``, ``path``, the matching ``rule`` (or null) and ``verdict`` columns for each ``url``.

        A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest match
        takes precedence, with ties broken by the longer host. URLs that are null or lack ``://`` get an empty host
        and path and, like all unmatched URLs, receive the ``default`` verdict.

        A digest array index requires no shuffle. A DataFrame index uses joins and produces the same verdicts.
        """
        host, path = (
            coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
            for group in (1, 2)
        )
        parsed_df = pages_df.withColumns({"host": _ascii_lower(host), "path": path})
        if isinstance(self.index, DataFrame):
            join_keys = {"host": col("host"), "path": col("path")}
            joined_df = join_packed(
                parsed_df, join_keys, self._best_rules_by_join(parsed_df), "left"
            )
            result_struct = struct_of(
                rule=col("rule"), verdict=coalesce("verdict", lit(default))
            )
            return unpack_with_fields(joined_df, result_struct)

        def match_rules(batch: pa.Array) -> list[tuple[str | None, str]]:
            matches = self._best_rules(
                batch.field("host").to_pylist(), batch.field("path").to_pylist()
            )
            return [matches.get(row, (None, default)) for row in range(len(batch))]

        return with_struct_fields(
            parsed_df,
            map_batches(
                match_rules,
                build_schema(rule=TEXT, verdict=TEXT),
                struct("host", "path"),
            ),
        )

    def _best_rules(
        self, hosts: Sequence[str], paths: Sequence[str]
    ) -> dict[int, tuple[str, str]]:
        """Return the best rule and verdict for each matched row index, using two index lookups per batch."""
        domains = [
            (row, domain)
            for row, host in enumerate(hosts)
            for domain in self._domains(host)
        ]
        candidates = [
            (row, domain + paths[row][:length])
            for (row, domain), code in zip(
                domains, self.index.get([domain for _, domain in domains])
            )
            if code != MISSING
            for length in self.path_lengths
            if length <= len(paths[row])
        ]
        best_matches = {}
        for (row, rule), code in zip(
            candidates, self.index.get([rule for _, rule in candidates])
        ):
            if code > 0 and (
                row not in best_matches or len(rule) >= len(best_matches[row][0])
            ):
                best_matches[row] = rule, _VERDICT_BY_CODE[code]
        return best_matches

    def _domains(self, host: str) -> Iterator[str]:
        """Yield the parent domains and the host itself, shortest first, up to ``longest_host`` characters."""
        dot_index = len(host)
        while dot_index >= 0:
            dot_index = host.rfind(".", 0, dot_index)
            if len(host) - dot_index - 1 > self.longest_host:
                return
            yield host[dot_index + 1 :]

    def _best_rules_by_join(self, parsed_df: DataFrame) -> DataFrame:
        """Materialize the best ``rule`` and ``verdict`` for each distinct ``host`` and ``path`` with a match."""
        host_suffix = right(concat(lit("."), "host"), lit(self.longest_host + 1))
        dots = regexp_extract_all(host_suffix, lit(r"\."), 0)
        domains = transform(
            dots,
            lambda dot, i: call_function("substring_index", host_suffix, dot, -i - 1),
        )
        domains_df = materialize(
            parsed_df.select("host", "path").distinct()
        ).withColumn("key", explode(domains))
        matched_domains_df = materialize(
            join_on_keys(domains_df, self.index, ["key"], "left_semi")
        )

        lengths = F.filter(
            array_literal(self.path_lengths, INT),
            lambda length: length <= F.length("path"),
        )
        prefixes_df = matched_domains_df.select(
            "host", "path", col("key").alias("domain"), explode(lengths).alias("length")
        )
        candidates_df = prefixes_df.withColumn(
            "key", concat("domain", left("path", "length"))
        )
        matches_df = join_on_keys(candidates_df, self.index, ["key"], "inner").where(
            "value > 0"
        )
        result_struct = struct_of(
            rule=col("key"), verdict=get(array_literal(_VERDICT_BY_CODE, TEXT), "value")
        )
        best_match = max_by(
            result_struct, struct(F.length("key"), F.length("domain"))
        ).alias("best")
        return materialize(
            matches_df.groupBy("host", "path")
            .agg(best_match)
            .select("host", "path", "best.*")
        )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
