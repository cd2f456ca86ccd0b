"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

A single edit leaves one half of a word unchanged, so each word is searched twice in an FM-index, each time with
edits restricted to a *window* covering one half. The same property partitions the vocabulary into shards with one
index each: a search only needs the words that match outside its window. Oversized groups are split by halving the
window again.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import release_memory
from hashmark.llm.fm_index import BidirectionalIndex, find_single_edit_pairs
from hashmark.llm.tables import get_shuffle_partitions
from hashmark.toolkit.joins import hint_by_size, null_safe_join
from hashmark.toolkit.scratch import materialize

LATIN_LETTERS = r"[A-Za-z\u00C0-\u00FF]+"
SHARD_LETTERS = 1_000_000
MAX_GROUP_WORDS = 2_000
_SEARCH_BATCH_SIZE = 4096
_NEIGHBOUR_SCHEMA = "word string, n long, n_near long, near string, near_n long"


def extract_words(docs: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return `doc_id` and `word` for every match in `text`, with A-Z lower-cased. Null or empty texts yield no rows."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word"),
    )


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Return each `word` and its count `n`, given at least `min_length` code points and `min_count` occurrences."""
    # A length filter would be pushed down below the expression that produces the words, evaluating it twice.
    counts = words.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    return counts.filter(F.col("n") >= max(min_count, 1))


def group_variants(
    vocabulary: DataFrame,
    dominance: float = 2,
    shard_letters: int = SHARD_LETTERS,
    max_group: int = MAX_GROUP_WORDS,
) -> DataFrame:
    """Map each `word` with count `n` to its preferred spelling `form` and its canonical spelling `root`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's form is its
    most frequent neighbour, with ties broken by code point order, provided it is at least `dominance` times as
    frequent. The root is found by following forms transitively. `n_near` is the number of neighbours and `form_n` is
    the form's count. Each index holds about `shard_letters` letters; that and `max_group` only affect performance.

    Counts of duplicate words are summed. Rows with a null or empty word, or without a positive count, are dropped.
    Words are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    if not dominance > 1:
        raise ValueError(
            "A form has to be commoner than its variants, so the dominance must be above 1."
        )
    valid_rows = vocabulary.select("word", F.col("n").cast("long")).filter(
        "word != '' AND n > 0"
    )
    words = materialize(
        valid_rows.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
    )
    shard_neighbours = _search_shards(
        _assign_search_groups(words, max_group), shard_letters
    )
    best_neighbour = F.expr(
        "min(struct(-near_n AS rarity, near)) FILTER (WHERE near IS NOT NULL) AS best"
    )
    is_dominant = f"-best.rarity >= {dominance} * n"
    forms = materialize(
        shard_neighbours.unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.expr("coalesce(sum(n_near), 0) AS n_near"), best_neighbour)
        .withColumn("best", F.expr(f"if({is_dominant}, best, NULL)"))
        .selectExpr("* EXCEPT (best)", "best.near AS form", "-best.rarity AS form_n"),
        "forms",
    )
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _assign_search_groups(words: DataFrame, max_group: int) -> DataFrame:
    """Emit one row per word for each `group` in which it is a query or a candidate match.

    The group key hashes the query length `size`, the window from `start` to `stop`, and the letters outside the
    window. An insertion is a deletion from the longer word, so words one letter shorter are only candidate matches.
    """
    size_expr = "explode(array(length(word), length(word) + 1)) AS size"
    pending = words.selectExpr("*", size_expr).selectExpr(
        "*", "0 AS start", "size AS stop"
    )
    midpoint = "int((start + stop) DIV 2)"
    group_key = "xxhash64(size, start, stop, left(word, start), right(word, size - stop)) AS `group`"
    assigned = pending.selectExpr("*", group_key).limit(0)
    while True:
        halves = pending.selectExpr(
            "word",
            "n",
            "size",
            f"stack(2, start, {midpoint}, {midpoint}, stop) AS (start, stop)",
        )
        halves = halves.filter("start < stop").selectExpr("*", group_key)
        # Groups with a one-letter window are bounded by the alphabet size, so they are not split further.
        group_sizes = halves.filter("stop - start > 1").groupBy("group").count()
        oversized = materialize(
            group_sizes.filter(F.col("count") > max_group).select("group"), "crowded"
        )
        if oversized.isEmpty():
            return assigned.unionByName(halves)
        oversized = hint_by_size(oversized)
        assigned = assigned.unionByName(
            null_safe_join(halves, oversized, ["group"], "anti")
        )
        pending = materialize(
            null_safe_join(halves, oversized, ["group"], "semi"), "windows"
        )


def _search_shards(windows: DataFrame, shard_letters: int) -> DataFrame:
    n_letters = windows.agg(F.expr("coalesce(sum(length(word) + 1), 0)")).first()[0]
    n_tasks = get_shuffle_partitions(windows)
    n_shards = n_tasks * max(math.ceil(n_letters / shard_letters / n_tasks), 1)
    sharded = windows.selectExpr(
        "*",
        f"pmod(`group`, {n_shards}) AS shard",
        f"int(pmod(`group`, {n_tasks})) AS task",
    )
    return (
        sharded.repartitionById(n_tasks, "task")
        .groupBy("task", "shard")
        .applyInArrow(_search_shard, _NEIGHBOUR_SCHEMA)
    )


def _search_shard(shard: pa.Table) -> pa.Table:
    """Return the neighbour count and best neighbour of each word that has neighbours in this shard.

    Matching pairs are aggregated after each search batch to bound memory use.
    """
    _, group_ids, group_sizes = np.unique(
        shard["group"], return_inverse=True, return_counts=True
    )
    shard = shard.filter(group_sizes[group_ids] > 1).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    # Word IDs follow the sort order, so the best neighbour is the one with the smallest ID.
    encoded = shard["word"].combine_chunks().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    (counts, n_near), best_ids = np.zeros((2, len(words)), dtype=np.int64), np.full(
        len(words), len(words)
    )
    counts[word_ids] = shard["n"]
    if len(words):
        index = BidirectionalIndex(words.to_pylist())
        sizes, starts, stops = (
            shard[name].to_numpy() for name in ("size", "start", "stop")
        )
        query_rows = np.flatnonzero(index.lengths[word_ids] == sizes)
        for batch in np.split(
            query_rows, range(_SEARCH_BATCH_SIZE, len(query_rows), _SEARCH_BATCH_SIZE)
        ):
            query_ids, match_ids = find_single_edit_pairs(
                index, word_ids[batch], starts[batch], stops[batch]
            )
            is_deletion = index.lengths[match_ids] < index.lengths[query_ids]
            src_ids = np.append(query_ids, match_ids[is_deletion])
            dst_ids = np.append(match_ids, query_ids[is_deletion])
            np.add.at(n_near, src_ids, 1)
            np.minimum.at(best_ids, src_ids, dst_ids)
    release_memory()
    result_ids = np.flatnonzero(n_near)
    near_ids = best_ids[n_near > 0]
    columns = [
        words.take(result_ids),
        counts[result_ids],
        n_near[result_ids],
        words.take(near_ids),
        counts[near_ids],
    ]
    return pa.table(columns, ["word", "n", "n_near", "near", "near_n"])


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each word that has a form, using pointer jumping.

    Chains are short because counts grow geometrically along them, and each iteration halves the remaining length.
    """
    links = forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not links.filter("moved").isEmpty():
        joined = null_safe_join(
            links, links.selectExpr("word AS root", "root AS further"), ["root"], "left"
        )
        updated = joined.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        links = materialize(updated, "roots")
    return links.drop("moved")
