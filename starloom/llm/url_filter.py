"""Allow or block URLs using host and path rules, without joining pages to rules.

A rule can match a URL only if it consists of a suffix of the URL's host and a prefix of its path. These candidate
keys, across the whole corpus, form the universe of a ``Cascade`` built from the rules. The cascade takes a few bytes
per rule regardless of rule length, so it can be broadcast and the pages evaluated without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    left,
    length,
    lit,
    pmod,
    raise_error,
    regexp_count,
    regexp_extract,
    size,
    split,
    split_part,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.cascade import Cascade, key_digest, first_level_bytes
from starloom.llm.documents import lower_ascii
from starloom.llm.tasks import to_list_array, prepare_workers
from starloom.storage.scratch import checkpoint

VERDICTS = ("allow", "block")

# Limits on a rule's host labels and path characters, which bound the number of (labels, path length) shapes.
MAX_HOST_LABELS = 127
MAX_PATH_LENGTH = 2048


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", max_bytes: int = 1 << 26
) -> DataFrame:
    """Evaluate every row (``page_id``, ``url``) against ``rules`` (``verdict``, ``host``, ``path``).

    A rule matches its host and all subdomains when the URL's path starts with the rule's path. The longest match
    (host plus path) wins, with ties going to the longer host and then to ``block``. Duplicate rules are allowed.
    A null path is treated as empty and matches any path. Rules with no host or no verdict are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (its host and path, or null) and ``verdict`` (the rule's, or
    ``default``). A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows. The cascade is exact only for the
    URLs it was built from, so ``pages`` must return the same rows each time it is evaluated.

    Args:
        max_bytes: Maximum size of one cascade level. A rule list that exceeds it is split into partitions,
            which are applied to the pages sequentially.
    """
    prepare_workers(pages.sparkSession)
    parsed_urls = pages.select(
        col("page_id").cast("long"), *split_url(col("url").cast("string"))
    )
    rule_keys = _build_rule_keys(rules)
    shape_counts = rule_keys.groupBy("labels", "path_length").count().collect()
    shapes = sorted(
        (num_labels, path_length) for num_labels, path_length, _ in shape_counts
    )
    candidates = _candidate_rule_keys(shapes)

    universe = parsed_urls.select(explode(candidates).alias("key"))
    universe_size = parsed_urls.count() * len(shapes) * len(VERDICTS)
    num_partitions = (
        1
        + 2
        * first_level_bytes(sum(count for _, _, count in shape_counts), universe_size)
        // max_bytes
    )
    matches = parsed_urls.withColumn("fitting", array().cast("array<string>"))
    for partition in range(num_partitions):
        in_partition = pmod(xxhash64("key"), lit(num_partitions)) == partition
        cascade = Cascade.build(
            rule_keys.filter(in_partition), universe, universe_size, max_bytes
        )
        matches = _add_matching_rules(
            checkpoint(matches) if partition else matches, candidates, cascade
        )

    best_match = array_max(transform("fitting", _rule_priority))
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return matches.withColumn("best", best_match).select(
        "page_id", "host", "path", "best.rule", verdict
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ``host`` (from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased) and the ``path``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    # "#" is a safe delimiter because it cannot appear in a URL's host or path.
    return concat_ws("#", verdict, host, path)


def _rule_priority(key: Column) -> Column:
    verdict, host, path = (split_part(key, lit("#"), lit(part)) for part in (1, 2, 3))
    return struct(
        length(key),
        length(host),
        verdict.alias("verdict"),
        concat(host, path).alias("rule"),
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return each rule's ``key`` and shape: its number of host ``labels`` and its ``path_length``."""
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    num_labels = size(split(host, r"\."))
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & (num_labels <= MAX_HOST_LABELS)
        & (length(path) <= MAX_PATH_LENGTH)
    )
    key = _rule_key(col("verdict"), host, path)
    validated_num_labels = when(is_valid, num_labels).otherwise(
        raise_error(concat(lit("not a valid URL rule: "), key))
    )
    complete_rules = rules.filter("host != '' AND verdict IS NOT NULL")
    return complete_rules.select(
        key.alias("key"),
        validated_num_labels.alias("labels"),
        length(path).alias("path_length"),
    )


def _candidate_rule_keys(shapes: Sequence[tuple[int, int]]) -> Column:
    """Return the keys of all rules with these shapes that would match a row's ``host`` and ``path``."""
    all_shapes = from_json(
        lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )
    num_labels = regexp_count("host", lit(r"\.")) + 1
    applicable_shapes = F.filter(
        all_shapes,
        lambda shape: (shape[0] <= num_labels) & (shape[1] <= length("path")),
    )

    def build_keys(shape: Column) -> Column:
        host_suffix = call_function("substring_index", col("host"), lit("."), -shape[0])
        return array(
            *(
                _rule_key(lit(verdict), host_suffix, left("path", shape[1]))
                for verdict in VERDICTS
            )
        )

    return flatten(transform(applicable_shapes, build_keys))


def _add_matching_rules(
    pages: DataFrame, candidates: Column, cascade: Cascade
) -> DataFrame:
    """Append the candidate keys found in the cascade to each row's matching rules (``fitting``)."""
    broadcast_cascade = pages.sparkSession.sparkContext.broadcast(cascade)

    @arrow_udf("array<boolean>")
    def in_cascade(digests: pa.Array) -> pa.Array:
        hash_pairs = (
            digests.flatten().flatten().to_numpy().view(np.uint64).reshape(-1, 2)
        )
        return to_list_array(
            broadcast_cascade.value.lists(hash_pairs),
            digests.value_lengths().to_numpy(),
        )

    digests = transform("candidates", lambda key: array(*key_digest(key)))
    matching_keys = F.filter("candidates", lambda _, index: col("listed")[index])
    probed = pages.withColumn("candidates", candidates).withColumn(
        "listed", in_cascade(digests)
    )
    return probed.withColumn("fitting", concat("fitting", matching_keys)).drop(
        "candidates", "listed"
    )
