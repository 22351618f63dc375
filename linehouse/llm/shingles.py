"""Build word shingle sets and count the shingles that each document shares with others.

The DataFrame functions expect ``texts`` to have a ``text`` column and an ``owner`` column, a long row identifier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, inline

from linehouse.llm.arrays import (
    HashLookup,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    value_counts,
)
from linehouse.llm.memory import map_batches, release_memory
from linehouse.llm.texts import (
    NOT_WHITESPACE,
    RaggedHashes,
    hash_ngrams,
    iter_batch_slices,
    hash_words,
)

_PACKED_POSTINGS_SCHEMA = "bucket long, owners binary, repeats binary, codes binary"
_POSTINGS_PER_BUCKET = 1 << 20
_MIN_BUCKETS = 128
_CHUNK_BYTES, _CHUNK_ROWS = 8 << 20, 1 << 16
# A shingle is hot if at least _HOT_IN_CHUNK documents in one chunk contain it. The top _MAX_HOT are salted.
_HOT_IN_CHUNK, _MAX_HOT = 8, 1 << 18
# Codes at or above this value are truncated shingle hashes. Lower codes are indices into the hot shingles.
_FIRST_PLAIN_CODE = np.uint32(1 << 31)
# Added to the frequency level (commonness) of hot shingles so that they sort after all others.
_HOT_FREQUENCY_LEVEL = 64


class _HotShingles(NamedTuple):
    hashes: np.ndarray
    commonness: np.ndarray
    leaders: np.ndarray


def build_shingle_sets(texts: pa.Array, n_words: int) -> RaggedHashes:
    """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case."""
    values, sizes = [], []
    for batch_slice in iter_batch_slices(texts):
        shingles = hash_ngrams(
            hash_words(pc.ascii_lower(texts[batch_slice]), NOT_WHITESPACE), n_words
        )
        for start, end in pairwise(shingles.bounds.tolist()):
            shingles.values[start:end].sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.bounds] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        values.append(shingles.values[unique_indices])
        sizes.append(np.diff(np.searchsorted(unique_indices, shingles.bounds)))
    return RaggedHashes(np.concatenate(values), sizes_to_offsets(np.concatenate(sizes)))


def summarise_shingle_sets(texts: DataFrame, n_words: int) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a 128-bit ``digest`` of the shingle set, and ``hot``.

    ``hot`` lists each chunk's hot shingles and their counts, each on the row of its smallest owner in that chunk.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            sets = build_shingle_sets(chunk["text"], n_words)
            digests = [
                hashlib.sha256(sets.values[start:end]).digest()[:16]
                for start, end in pairwise(sets.bounds)
            ]
            passthrough = chunk.drop_columns("text")
            summary_columns = [
                pa.array(sets.sizes),
                pa.array(digests),
                _find_chunk_hot_shingles(sets, chunk["owner"].to_numpy()),
            ]
            yield pa.record_batch(
                [*passthrough.columns, *summary_columns],
                [*passthrough.column_names, "n_shingles", "digest", "hot"],
            )

    summary_schema = (
        "n_shingles long, digest binary, hot array<struct<shingle long, count long>>"
    )
    return map_batches(
        texts,
        summarise_batches,
        f"{texts.drop('text').schema.toDDL()}, {summary_schema}",
    )


def count_shared_shingles(
    texts: DataFrame, summaries: DataFrame, n_postings: int, n_words: int
) -> DataFrame:
    """Count the shingles each ``owner`` shares with other rows, as ``n_shared`` per ``commonness`` and ``leader``.

    ``commonness`` is the bit length of a shingle's document frequency, and ``leader`` is its smallest owner.
    Postings are packed with 31 bits of their hash and shuffled into buckets of about a million. Shingles that
    collide in a bucket are merged, and duplicate rows are each counted, so counts can only be overestimates.

    Hot shingles are salted by owner across all buckets, so their ``commonness`` and ``leader`` are precomputed.
    Their counts are exact and include ``n_led``, the total number of hot shingles with that leader.
    """
    n_buckets = max(n_postings // _POSTINGS_PER_BUCKET, _MIN_BUCKETS)
    hot = _collect_hot_shingles(summaries)
    packed = map_batches(
        texts.select("owner", "text"),
        partial(_pack_postings, n_words, n_buckets, hot),
        _PACKED_POSTINGS_SCHEMA,
    )

    def count_postings(postings: pa.Table) -> pa.Table:
        counts = _count_bucket(postings, hot)
        release_memory()
        return counts

    schema = "owner long, commonness int, leader long, n_shared long, n_led long"
    grouped = (
        packed.groupBy("bucket")
        .applyInArrow(count_postings, schema)
        .groupBy("owner", "commonness", "leader", "n_led")
    )
    return grouped.agg(F.sum("n_shared").alias("n_shared"))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_batch_slices(batch["text"], _CHUNK_BYTES, _CHUNK_ROWS)
    )


def _find_chunk_hot_shingles(sets: RaggedHashes, owners: np.ndarray) -> pa.ListArray:
    shingles, counts = value_counts(sets.values)
    shingles = shingles[counts >= _HOT_IN_CHUNK]
    counts = counts[counts >= _HOT_IN_CHUNK]
    hot_postings, hot_indices = HashLookup(shingles).find(sets.values)
    leaders = np.full(len(shingles), np.iinfo(np.int64).max)
    np.minimum.at(
        leaders, hot_indices, owners[offsets_to_segment_ids(sets.bounds)[hot_postings]]
    )
    owner_order = np.argsort(owners)
    leader_rows = owner_order[np.searchsorted(owners, leaders, sorter=owner_order)]
    order = np.argsort(leader_rows)
    entries = pa.StructArray.from_arrays(
        [shingles[order].view(np.int64), counts[order]], ["shingle", "count"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(leader_rows, minlength=len(owners))), entries
    )


def _collect_hot_shingles(summaries: DataFrame) -> _HotShingles:
    by_shingle = summaries.select("owner", inline("hot")).groupBy("shingle")
    totals = by_shingle.agg(
        F.sum("count").alias("count"), F.min("owner").alias("leader")
    )
    top_shingles = totals.orderBy(desc("count"), "shingle").limit(_MAX_HOT).toArrow()
    hashes = top_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequency_levels = (
        _HOT_FREQUENCY_LEVEL + np.frexp(top_shingles["count"].to_numpy())[1]
    )
    return _HotShingles(
        hashes[order], frequency_levels[order], top_shingles["leader"].to_numpy()[order]
    )


def _pack_postings(
    n_words: int, n_buckets: int, hot: _HotShingles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack postings into one row per chunk and bucket, holding their codes and run-length encoded owners."""
    lookup = HashLookup(hot.hashes)
    for chunk in _iter_chunks(batches):
        sets = build_shingle_sets(chunk["text"], n_words)
        owners = np.repeat(chunk["owner"].to_numpy(), sets.sizes)
        codes = sets.values.astype(np.uint32) | _FIRST_PLAIN_CODE
        bucket_keys = (sets.values >> np.uint64(32)).astype(np.uint32)
        hot_postings, hot_indices = lookup.find(sets.values)
        codes[hot_postings], bucket_keys[hot_postings] = hot_indices, owners[
            hot_postings
        ].astype(np.uint32)

        buckets, order = _sort_with_indices(bucket_keys % np.uint32(n_buckets))
        owners, codes = owners[order], codes[order]
        rows = []
        for start, end in pairwise(find_run_offsets(buckets).tolist()):
            run_offsets = find_run_offsets(owners[start:end])
            fields = (
                owners[start + run_offsets[:-1]],
                np.diff(run_offsets).astype(np.uint32),
                codes[start:end],
            )
            rows.append((int(buckets[start]), *(field.tobytes() for field in fields)))
        if rows:
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))),
                ["bucket", "owners", "repeats", "codes"],
            )


def _unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's sorted codes and their owners.

    Duplicate rows share an owner, so their hot postings land in the same bucket and are deduplicated here. All other
    postings are kept, because equal codes for one owner may be hash collisions between different shingles.
    """

    def decode_column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(postings[name].to_pylist()), dtype)

    owners, owner_indices = np.unique(
        decode_column("owners", np.int64), return_inverse=True
    )
    owner_indices = np.repeat(
        owner_indices.astype(np.uint64), decode_column("repeats", np.uint32)
    )
    packed = np.sort(
        (decode_column("codes", np.uint32).astype(np.uint64) << np.uint64(32))
        | owner_indices
    )
    codes = (packed >> np.uint64(32)).astype(np.uint32)
    keep_mask = codes >= _FIRST_PLAIN_CODE
    keep_mask[find_run_offsets(packed)[:-1]] = True
    return codes[keep_mask], owners[packed[keep_mask].astype(np.uint32)]


def _count_bucket(postings: pa.Table, hot: _HotShingles) -> pa.Table:
    codes, owners = _unpack_postings(postings)
    run_offsets = find_run_offsets(codes)
    codes = codes[run_offsets[:-1]]
    run_lengths = np.diff(run_offsets)
    frequency_levels = np.frexp(run_lengths)[1]
    leaders = np.minimum.reduceat(owners, run_offsets[:-1])
    is_hot = codes < _FIRST_PLAIN_CODE
    frequency_levels[is_hot], leaders[is_hot] = (
        hot.commonness[codes[is_hot]],
        hot.leaders[codes[is_hot]],
    )

    is_shared = frequency_levels > 1
    keys = {
        "owner": owners[np.repeat(is_shared, run_lengths)],
        "commonness": np.repeat(frequency_levels[is_shared], run_lengths[is_shared]),
        "leader": np.repeat(leaders[is_shared], run_lengths[is_shared]),
    }
    counts = (
        pa.table(keys)
        .group_by(list(keys), use_threads=False)
        .aggregate([([], "count_all")])
    )
    start, end = (
        np.searchsorted(np.sort(hot.leaders), counts["leader"], side)
        for side in ("left", "right")
    )
    n_led = pa.array(
        end - start, mask=counts["commonness"].to_numpy() < _HOT_FREQUENCY_LEVEL
    )
    return counts.rename_columns({"count_all": "n_shared"}).append_column(
        "n_led", n_led
    )


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 32-bit values and their stable argsort. Sorting packed (value, index) pairs is much faster."""
    packed = np.sort(
        (values.astype(np.uint64) << np.uint64(32))
        | np.arange(len(values), dtype=np.uint64)
    )
    return (packed >> np.uint64(32)).astype(np.uint32), packed.astype(np.uint32).astype(
        np.intp
    )
