"""Split oversized groups of shingle sets with exact prefix, length and positional filters (Xiao et al., 2008).

Each set's shingles are sorted by ascending frequency within its group. The overlap of two sets cannot exceed the
number of shingles remaining in either one from their first shared shingle onward. Each position therefore bounds
the size of a matching set, and late positions allow no match. For pages built from one template, page-specific
shingles sort first and the boilerplate falls outside the prefix.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import to_byte_buffer
from hashmark.toolkit.joins import broadcast_if_small, null_safe_join
from hashmark.toolkit.scratch import materialize


def split_by_prefixes(
    members: DataFrame, shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Split each `leader` group into subgroups (`part`), one per shingle that could be a pair's first shared shingle.

    If either of two similar members is flagged `stray`, they share a subgroup in which at least one of them is
    flagged. Members that cannot belong to such a pair are dropped.
    """
    prefixes = materialize(
        _prefix_shingles(members, shingle_sets, similarity), "prefixes"
    )
    size_bounds = prefixes.groupBy("key").agg(
        F.expr("min(size) AS smallest"),
        F.expr("max(max_partner) AS most_allowed"),
        F.expr("min(size) FILTER (WHERE stray) AS smallest_stray"),
        F.expr("max(max_partner) FILTER (WHERE stray) AS most_allowed_by_strays"),
    )
    # The smaller set of a similar pair always has size <= max_partner, so a shingle with no such set yields no edge.
    size_bounds = broadcast_if_small(size_bounds.filter("smallest <= most_allowed"))
    has_candidate_match = """
        if(stray, smallest <= max_partner AND size <= most_allowed,
            smallest_stray <= max_partner AND size <= most_allowed_by_strays)
    """
    candidates = (
        null_safe_join(prefixes, size_bounds, ["key"])
        .filter(has_candidate_match)
        .select(*prefixes.columns)
    )
    # For the same reason, those smaller sets can be flagged `stray` instead. Do so when that flags fewer members.
    subgroups = candidates.groupBy("key").agg(
        F.expr("if(min(id) < max(id), xxhash64(min(id), max(id)), NULL) AS part"),
        F.expr("count_if(size <= max_partner) < count_if(stray) AS by_size"),
    )
    assignments = null_safe_join(
        candidates, broadcast_if_small(subgroups.filter("part IS NOT NULL")), ["key"]
    )
    stray_flag = F.expr("bool_or(if(by_size, size <= max_partner, stray)) AS stray")
    return assignments.groupBy("leader", "id", "part").agg(
        F.max("load").alias("load"), stray_flag
    )


def _prefix_shingles(
    members: DataFrame, shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the shared shingles in each set's prefix, with the largest matching set size each position allows."""

    @F.arrow_udf("array<long>")
    def unpack_shingles(payloads: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(payloads)
        return pa.ListArray.from_arrays(offsets // 8, data.copy().view(np.int64))

    unique_members = members.groupBy("leader", "id").agg(
        F.max("load").alias("load"), F.bool_or("stray").alias("stray")
    )
    shingles = (
        unique_members.join(shingle_sets, "id")
        .selectExpr(
            "*", "xxhash64(payload) AS version", "octet_length(payload) DIV 8 AS size"
        )
        .select(
            *unique_members.columns,
            "version",
            "size",
            F.explode(unpack_shingles("payload")).alias("shingle"),
        )
        .selectExpr("* EXCEPT (shingle)", "xxhash64(leader, shingle) AS key")
    )
    # A shingle unique to one set sorts first and cannot produce a match, so it does not need to be ranked.
    frequencies = broadcast_if_small(
        shingles.groupBy("key").count().filter("count > 1")
    )
    n_left_sql = "bigint(dense_rank() OVER (PARTITION BY id, leader, version ORDER BY count DESC, key)) AS n_left"
    numerator = similarity.numerator
    denominator = similarity.denominator
    return (
        null_safe_join(shingles, frequencies, ["key"])
        .selectExpr("*", n_left_sql)
        .filter(f"n_left * {denominator} >= size * {numerator}")
        .selectExpr(
            *unique_members.columns,
            "key",
            "size",
            f"n_left * {numerator + denominator} DIV {numerator} - size AS max_partner",
        )
    )
