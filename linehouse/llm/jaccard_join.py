"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so exact duplicates add no further cost.
2. Order all shingles by ascending frequency for prefix filtering. Two linked sets must share a shingle in their
   prefixes (their rarest shingles). Most sets share no prefix shingle with any other and are pruned here.
3. Assign each remaining set to the groups of its prefix shingles. A shingle's group is keyed by its leader, the first
   set containing it, so the many shingles shared by near duplicates form one group, and common passages form none.
4. Link sets that contain nearly all of one high-frequency passage, and little else, using counts alone. Large
   clusters of near duplicates form such cliques, whose members are never compared with each other.
5. Search an inverted index within each group using DivideSkip. Large groups are split into blocks, with at most two
   per task. Each task returns a spanning forest and each set's link count, never the pairs themselves.
6. Merge the forests into connected components.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    ifnull,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from linehouse.llm.frames import content_hash, row_key, unique_column_name
from linehouse.llm.occurrence import JaccardIndex
from linehouse.llm.shingles import (
    summarise_shingle_sets,
    count_shared_shingles,
    build_shingle_sets,
)
from linehouse.operators.components import find_connected_components
from linehouse.operators.joins import measured, splittable
from linehouse.operators.ranking import top_n_per_key
from linehouse.session import checkpoint, checkpoint_with_metrics

_BLOCK_SHINGLES = 1 << 19


def link_documents(
    docs: DataFrame, n_words: int = 5, percent: int = 75, block_sets: int = 1024
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    A document's shingles are its distinct sequences of ``n_words`` words; a shorter document is a single shingle.
    Words are split on ASCII whitespace, and A to Z are lowercased. Two rows are linked if their intersection
    is at least ``percent`` percent of their union; a text with no words is never linked.
    ``component_id`` is the smallest id in the row's connected component, including its own, and is null only if
    all ids are null. ``n_links`` counts directly linked rows, including exact copies and duplicate rows.
    ``block_sets`` controls the task size for large groups and does not affect the result.
    """
    components = _find_row_components(docs, n_words, percent, block_sets)
    return components.select(
        "key.doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 75, block_sets: int = 1024
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each ``link_documents`` component, unchanged.

    Rows with the same id and text are deduplicated to one row, even if the text has no words.
    """
    components = _find_row_components(docs, n_words, percent, block_sets)
    key_col, keep_col, rank_col = (
        unique_column_name(docs, name) for name in ("key", "stays", "rank")
    )
    keep_flags = components.groupBy(
        col("key").alias(key_col), (col("key") == col("first")).alias(keep_col)
    ).count()
    duplicate_keys = measured(
        keep_flags.filter(~col(keep_col) | (col("count") > 1)).drop("count")
    )
    flagged = docs.withColumn(key_col, row_key("text")).join(
        duplicate_keys, key_col, "left"
    )
    # Only rows with a known duplicate key are shuffled for tiebreaking.
    deduplicated = top_n_per_key(
        flagged.filter(col(keep_col)), [key_col], [content_hash(docs)], 1, rank_col
    ).drop(rank_col)
    return (
        flagged.filter(isnull(keep_col))
        .unionByName(deduplicated)
        .drop(key_col, keep_col)
    )


def _find_row_components(
    docs: DataFrame, n_words: int, percent: int, block_sets: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and the ``first`` key of its connected component."""
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError("n_words must be at least 1, and percent from 1 to 100")
    texts = docs.select(row_key("text").alias("key"), "text").withColumn(
        "owner", col("key.hash")
    )
    summaries, (n_postings,) = checkpoint_with_metrics(
        summarise_shingle_sets(texts, n_words), zeroifnull(F.sum("n_shingles"))
    )
    first_key = F.min(struct(col("key.doc_id").isNull().alias("unnamed"), "key"))["key"]
    grouped_sets = summaries.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles"
    )
    distinct_sets = checkpoint(
        grouped_sets.agg(first_key.alias("key"), count("*").alias("copies"))
    )

    members = checkpoint(
        _build_prefix_groups(
            distinct_sets,
            count_shared_shingles(texts, summaries, n_postings, n_words),
            percent,
        )
    )
    search_links = _search_similar_sets(
        texts, _assign_blocks(members, block_sets), n_words, percent
    )
    links = checkpoint(
        search_links.unionByName(_build_clique_links(members)).hint("rebalance")
    )

    roots = find_connected_components(
        links.filter(col("digest") != col("tree")).select("digest", "tree")
    )
    by_digest = (
        links.unionByName(roots.toDF("digest", "root"), True)
        .unionByName(distinct_sets, True)
        .groupBy("digest")
    )
    linked_sets = checkpoint(
        by_digest.agg(
            F.max("key").alias("key"),
            ifnull(F.max("root"), "digest").alias("root"),
            (zeroifnull(F.sum("n_links")) + F.max("copies") - 1).alias("n_links"),
        ).filter(col("n_links") > 0)
    )
    components = linked_sets.drop("key").join(
        splittable(linked_sets.groupBy("root").agg(first_key.alias("first"))), "root"
    )
    joined = summaries.join(components, "digest", "left")
    return joined.withColumns(
        {"first": ifnull("first", "key"), "n_links": zeroifnull("n_links")}
    )


def _build_prefix_groups(
    distinct_sets: DataFrame, shared_counts: DataFrame, percent: int
) -> DataFrame:
    """Return one row per distinct set and ``leader`` in its prefix, with the set's ``clique`` or null.

    A set shares at least ``percent`` percent of its shingles with any match. In ascending frequency order, at least
    that many shared shingles must therefore lie at or after the rarest one the two have in common.

    Two sets containing ``a`` and ``b`` of a leader's ``n`` high-frequency shingles share at least ``a + b - n``.
    A set belongs to that leader's clique if ``a - n / 2`` covers its share of the overlap required for a link.
    """
    owner_window = Window.partitionBy("owner")
    window_sums = {
        "n_from_here": F.sum("n_shared").over(
            owner_window.orderBy(desc("commonness"), desc("leader"))
        ),
        "n_held": F.sum("n_shared").over(
            Window.partitionBy("owner", "leader", "n_led")
        ),
    }
    joined = shared_counts.join(
        distinct_sets.withColumn("owner", col("key.hash")), "owner"
    ).withColumns(window_sums)
    in_clique = (100 + percent) * (
        2 * col("n_held") - col("n_led")
    ) >= 2 * percent * col("n_shingles")
    with_clique = joined.withColumn(
        "clique", F.max(when(in_clique, col("leader"))).over(owner_window)
    )
    prefixes = with_clique.filter(
        col("n_from_here") * 100 >= col("n_shingles") * percent
    )
    return prefixes.select(
        "owner", *distinct_sets.columns, "leader", "clique"
    ).distinct()


def _build_clique_links(members: DataFrame) -> DataFrame:
    """Build clique links without searching: one tree per clique, with each set linked to all rows of the other sets."""
    clique_members = (
        members.filter(isnotnull("clique"))
        .select("digest", "copies", "clique")
        .distinct()
    )
    cliques = clique_members.groupBy("clique").agg(
        F.min("digest").alias("tree"), F.sum("copies").alias("n_rows")
    )
    n_links = (col("n_rows") - col("copies")).alias("n_links")
    return clique_members.join(splittable(cliques), "clique").select(
        "digest", "tree", n_links
    )


def _assign_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Return one row per distinct set that needs comparing, with its block assignments in ``groups``.

    Each entry has the group's ``leader``, the set's ``block``, and ``n_blocks``, the number of leading blocks to compare
    against. The group's largest clique occupies the last blocks, which need not be compared with each other.
    """
    load = greatest(col("n_shingles") * block_sets, lit(_BLOCK_SHINGLES))
    clique_stats = members.groupBy("leader", "clique").agg(
        count("*").alias("n_sets"), F.sum(load).alias("load")
    )
    largest_clique = F.max(when(isnotnull("clique"), struct("load", "clique")))
    clique_load = zeroifnull(largest_clique["load"])
    capacity = _BLOCK_SHINGLES * block_sets
    groups = clique_stats.groupBy("leader").agg(
        F.sum("n_sets").alias("n_sets"),
        largest_clique["clique"].alias("largest"),
        ceil((F.sum("load") - clique_load) / capacity).alias("n_loose"),
        ceil(clique_load / capacity).alias("n_tight"),
    )
    n_other_blocks = col("n_loose")
    n_clique_blocks = col("n_tight")
    in_largest_clique = col("clique") == col("largest")
    candidates = members.join(
        splittable(groups.filter((col("n_sets") > 1) & (n_other_blocks > 0))), "leader"
    )
    block = when(
        in_largest_clique, n_other_blocks + pmod("key.hash", n_clique_blocks)
    ).otherwise(pmod("key.hash", n_other_blocks))
    n_blocks = when(in_largest_clique, n_other_blocks).otherwise(
        n_other_blocks + n_clique_blocks
    )
    assignment = struct("leader", block.alias("block"), n_blocks.alias("n_blocks"))
    return candidates.groupBy("key", "digest", "copies", "clique").agg(
        collect_list(assignment).alias("groups")
    )


def _search_similar_sets(
    texts: DataFrame, members: DataFrame, n_words: int, percent: int
) -> DataFrame:
    """Return one row per linked set and task, with the set's spanning ``tree`` and ``n_links`` within that task."""
    candidates = texts.join(measured(members), "key").dropDuplicates(["digest"])
    assignments = candidates.withColumn("leaders", col("groups.leader")).select(
        "*", inline("groups")
    )
    earlier_groups = F.filter("leaders", lambda leader: leader < col("leader"))
    block_pairs = assignments.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    ).select(
        "leader",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        "block",
        "digest",
        "copies",
        "text",
        array_compact(array_append(earlier_groups, bitwise_not("clique"))).alias(
            "earlier_groups"
        ),
    )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, n_words, percent)

    return block_pairs.groupBy("leader", "low", "high").applyInArrow(
        search, "digest binary, tree binary, n_links long"
    )


def _search_cell(cell: pa.Table, n_words: int, percent: int) -> pa.Table:
    """Link similar sets in one cell of the block comparison matrix: within a block or between two blocks.

    Two sets may share several groups. They are compared only in the first, so each link is counted once. A clique,
    identified by the bitwise NOT of its leader, precedes all groups.
    """
    cell = cell.sort_by([("block", "ascending"), ("digest", "ascending")])
    index = JaccardIndex(build_shingle_sets(cell["text"].combine_chunks(), n_words))
    copies = cell["copies"].to_numpy()
    earlier_groups = cell["earlier_groups"].to_pylist()
    rows_by_group = defaultdict(list)
    for row_id, groups in enumerate(earlier_groups):
        for group in groups:
            rows_by_group[group].append(row_id)
    rows_by_group = {
        group: np.array(row_ids) for group, row_ids in rows_by_group.items()
    }

    is_single_block = cell["low"][0] == cell["high"][0]
    first_query = (
        1
        if is_single_block
        else np.count_nonzero(cell["block"].to_numpy() == cell["low"].to_numpy())
    )
    tree_ids = np.arange(len(cell))
    n_links = np.zeros(len(cell), np.int64)
    for query in range(first_query, len(cell)):
        eligible = np.ones(len(cell), bool)
        for group in earlier_groups[query]:
            eligible[rows_by_group[group]] = False
        matches = index.similar(
            query, eligible[: query if is_single_block else first_query], percent
        )
        n_links[query] += copies[matches].sum()
        n_links[matches] += copies[query]
        merge_mask = np.zeros(len(cell), bool)
        merge_mask[tree_ids[matches]] = True
        tree_ids[merge_mask[tree_ids]] = tree_ids[query]
    forest = pa.table(
        {
            "digest": cell["digest"],
            "tree": cell["digest"].take(tree_ids),
            "n_links": n_links,
        }
    )
    return forest.filter(n_links > 0)
