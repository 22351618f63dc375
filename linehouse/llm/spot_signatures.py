"""Document fingerprints from spot signatures, made of built-in functions only.

Function words abound in running prose and are scarce in menus and banners. A spot signature is one
such anchor with the chain of content words that follows it, and a fingerprint is the set of a text's signatures.
Sets whose sizes differ much cannot be alike, so they are partitioned by size and only neighbouring partitions are
compared. The method is from Theobald, Siddharth and Paepcke, "SpotSigs" (SIGIR 2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    col,
    desc_nulls_last,
    explode,
    floor,
    get,
    greatest,
    ifnull,
    least,
    lit,
    log,
    lower,
    lpad,
    row_number,
    sequence,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from linehouse.llm.frames import bind_once
from linehouse.operators.joins import splittable
from linehouse.session import checkpoint

# The commonest function words of English, German, French and Spanish.
COMMON_WORDS = """
    a an and are as at be been by for from had has have in is it of on or that the this to was were with
    als auch auf das dem den der des die ein eine einen für hat im ist mit nicht sich sind und von war zu
    au avec dans de du en est et la le les par pas pour que qui sont sur un une
    al con del el es las lo los no para por se son su una y
""".split()


@dataclass(frozen=True)
class SpotSignatureExtractor:
    """Where ``common_words`` give way to content words, it chains ``chain_length`` of these, ``distance`` apart.

    A chain passes over common words. The start of a text is an anchor too. So is every word after which more than
    ``max_gap`` content words follow in a row; long tables and other languages would otherwise leave no trace.
    """

    common_words: tuple[str, ...] = tuple(COMMON_WORDS)
    chain_length: int = 2
    distance: int = 1
    max_gap: int = 16

    def signatures(self, text: Column) -> Column:
        """The text's distinct signatures as ascending 32-bit hashes.

        Words are runs of letters and digits in lower case. A chain that meets the end of the text counts as far as
        it got. A text of common words only has these as its signatures, and one without words has none.
        """

        def of_words(words: Column) -> Column:
            content = transform(
                words, lambda word, place: when(~word.isin(*self.common_words), place)
            )
            return bind_once(
                array_compact(content), lambda places: self._spots(words, places)
            )

        words = array_remove(split(lower(ifnull(text, lit(""))), r"[^\p{L}\p{N}]+"), "")
        return sort_array(array_distinct(bind_once(words, of_words)))

    def _spots(self, words: Column, places: Column) -> Column:
        """The signatures of ``words``, given the ``places`` of the content words among them."""

        def spot(place: Column, rank: Column) -> Column:
            follows_anchor = ~get(places, rank - 1).eqNullSafe(place - 1)
            starts_gap = get(places, rank + self.max_gap) == place + self.max_gap
            chain = (
                get(words, get(places, rank + link * self.distance))
                for link in range(self.chain_length)
            )
            return when(
                follows_anchor | starts_gap, F.hash(get(words, place - 1), *chain)
            )

        plain = transform(words, lambda word: F.hash(word))
        return when(
            F.size(places) > 0, array_compact(transform(places, spot))
        ).otherwise(plain)


def with_fingerprints(
    docs: DataFrame, spotter: SpotSignatureExtractor = SpotSignatureExtractor()
) -> DataFrame:
    """Add the text's ``signatures`` and, as their spelling, its ``fingerprint``. Both are empty without words."""
    signed = docs.withColumn("signatures", spotter.signatures(col("text")))
    return signed.withColumn("fingerprint", signatures_to_hex(col("signatures")))


def signatures_to_hex(signatures: Column) -> Column:
    """Signatures as one string, with eight hexadecimal digits for each."""
    return array_join(
        transform(
            signatures, lambda value: lpad(F.hex(value.cast("long") + 2**31), 8, "0")
        ),
        "",
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Number the set sizes so that two sets as alike as ``threshold`` get the same or adjacent numbers."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return floor(log(greatest(size, lit(1))) / (1e-9 - math.log(threshold)))


def jaccard_similarity(first: Column, second: Column, threshold: float) -> Column:
    """The Jaccard similarity of two sets of signatures, or 0 if their sizes alone put it under ``threshold``.

    Only sets that pass the test of their partitions and sizes are intersected. Two empty sets are equal, so 1.
    """
    sizes = F.size(first), F.size(second)
    neighbours = (
        F.abs(
            length_partition(sizes[0], threshold)
            - length_partition(sizes[1], threshold)
        )
        <= 1
    )
    jaccard = bind_once(
        F.size(array_intersect(first, second)),
        lambda shared: shared / (sum(sizes) - shared),
    )
    return (
        when(sum(sizes) == 0, 1.0)
        .when(neighbours & (least(*sizes) / greatest(*sizes) >= threshold), jaccard)
        .otherwise(0.0)
    )


def find_matches(
    probes: DataFrame, docs: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """``probe_id``, ``doc_id`` and ``likeness`` wherever a probe and a document are as alike as ``threshold``.

    Both tables come from ``with_fingerprints``. Equal sets are searched once. Signatures are ordered from rare to
    common among ``docs``, and two sets are compared only if they lie in neighbouring partitions and share a
    signature so early in both that enough of the rest could be shared. No match is lost by that, and a footer that
    many pages have pairs none of them. Texts without words match nothing, and repeated rows give their matches once.
    """
    (probe_ids, probe_sets), (doc_ids, doc_sets) = _deduplicate_sets(
        probes, "probe"
    ), _deduplicate_sets(docs, "doc")
    pairs = (
        splittable(_candidates(probe_sets, doc_sets, threshold))
        .join(probe_sets, "probe")
        .join(doc_sets, "doc")
    )
    scored = pairs.select(
        "probe",
        "doc",
        jaccard_similarity(col("probe_set"), col("doc_set"), threshold).alias(
            "likeness"
        ),
    )
    matches = (
        scored.filter(col("likeness") >= threshold)
        .join(probe_ids, "probe")
        .join(doc_ids, "doc")
    )
    return matches.select("probe_id", "doc_id", "likeness")


def _deduplicate_sets(rows: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """Each id with the digest of its set, and each digest with its set, under column names of that side."""
    digest = sha2("fingerprint", 256).alias(side)
    ids = f"{side}_id"
    sets = f"{side}_set"
    named = checkpoint(
        rows.select(digest, col("doc_id").alias(ids), col("signatures").alias(sets))
    )
    named = named.filter(F.size(sets) > 0)
    return splittable(named.select(side, ids).distinct()), checkpoint(
        named.select(side, sets).distinct()
    )


def _candidates(
    probe_sets: DataFrame, doc_sets: DataFrame, threshold: float
) -> DataFrame:
    """The pairs of sets that would match if they shared all they can after the rarest signature that they share."""
    counts = checkpoint(
        doc_sets.select(explode("doc_set").alias("signature"))
        .groupBy("signature")
        .count()
    )
    asked = _build_prefixes(probe_sets, "probe", counts, threshold)
    asked = asked.withColumn(
        "partition", explode(sequence(col("partition") - 1, col("partition") + 1))
    )
    met = asked.join(
        _build_prefixes(doc_sets, "doc", counts, threshold), ["partition", "signature"]
    )
    shared = least("probe_left", "doc_left")
    at_best = shared / (col("probe_size") + col("doc_size") - shared)
    return met.filter(at_best >= threshold).select("probe", "doc").distinct()


def _build_prefixes(
    sets: DataFrame, side: str, counts: DataFrame, threshold: float
) -> DataFrame:
    """Each set's rarest signatures, with its size and how many of its signatures are left from that one on."""
    size, left = f"{side}_size", f"{side}_left"
    postings = sets.select(
        side,
        F.size(f"{side}_set").alias(size),
        explode(f"{side}_set").alias("signature"),
    )
    commonest_first = Window.partitionBy(side).orderBy(
        desc_nulls_last("count"), "signature"
    )
    ranked = postings.join(counts, "signature", "left").withColumn(
        left, row_number().over(commonest_first)
    )
    partition = length_partition(col(size), threshold).alias("partition")
    return ranked.filter(col(left) / col(size) >= threshold).select(
        side, size, left, partition, "signature"
    )
