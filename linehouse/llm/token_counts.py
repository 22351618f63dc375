"""Count the tokens of every document in flat, unindexed token files.

Each file is a sequence of fixed-width token ids, with a separator id marking the end of each document. Files are
split into blocks that tasks search for the separator independently. A prefix scan over the block summaries then
gives each block the number of preceding documents and the start offset of the document that continues into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)

from linehouse.operators.sequences import with_preceding_aggregates
from linehouse.session import checkpoint, task_count
from linehouse.sources.objects import resolve_filesystem

# The prefix scan runs within groups of this many blocks, then across groups, so no task handles a whole large file.
_BLOCKS_PER_GROUP = 64


def list_token_files(
    spark: SparkSession, path: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``n_bytes`` of the files whose names match ``pattern``."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path", col("length").alias("n_bytes"))


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return each document's ``path``, ``doc_index`` in its file, ``first_token``, ``n_tokens`` and ``terminated``.

    ``files`` has each file's ``path`` and ``n_bytes``, and ``dtype`` is the NumPy dtype of a token. Separators are not
    counted, so two in a row delimit an empty document. Tokens after a file's last separator form an unterminated
    document. Empty files, rows with nulls and extra columns are ignored, and a file listed more than once is read
    once, at its largest listed size. A file that ends mid-token or is shorter than its listed size raises an error.
    """
    token_bytes = np.dtype(dtype).itemsize
    file_sizes = (
        files.select("path", "n_bytes")
        .dropna()
        .groupBy("path")
        .agg(F.max("n_bytes").cast("long").alias("n_bytes"))
    )
    last_block = expr(f"(n_bytes - 1) div {block_tokens * token_bytes}")
    blocks = file_sizes.filter(col("n_bytes") > 0).withColumn(
        "block", explode(sequence(lit(0), last_block))
    )
    block_summaries = blocks.repartition(
        task_count(files.sparkSession), "path", "block"
    ).mapInArrow(
        partial(_find_document_ends, separator, dtype, block_tokens),
        "path string, block long, size long, ends array<long>",
    )

    with_offsets = with_preceding_aggregates(
        checkpoint(block_summaries),
        ["path"],
        ["block"],
        expr(f"block div {_BLOCKS_PER_GROUP}"),
        sums={"n_earlier": size("ends")},
        maxima={"earlier_end": array_max("ends")},
    )
    starts = transform(
        "ends", lambda _, i: coalesce(get("ends", i - 1), "earlier_end", lit(-1)) + 1
    )
    spans = posexplode(arrays_zip(starts.alias("start"), col("ends").alias("end")))
    return with_offsets.select(
        "path", "size", "n_earlier", spans.alias("place", "span")
    ).select(
        "path",
        (col("n_earlier") + col("place")).alias("doc_index"),
        col("span.start").alias("first_token"),
        (col("span.end") - col("span.start")).alias("n_tokens"),
        (col("span.end") < col("size")).alias("terminated"),
    )


def _find_document_ends(
    separator: int, dtype: str, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield the file's ``size`` in tokens and the file-level token offsets where documents end."""
    token_bytes = np.dtype(dtype).itemsize
    for block in (row for batch in batches for row in batch.to_pylist()):
        file_tokens = block["n_bytes"] // token_bytes
        start = block["block"] * block_tokens
        tokens_to_read = min(block_tokens, file_tokens - start)
        filesystem, path = resolve_filesystem(block["path"])
        with filesystem.open_input_file(path) as file:
            data = file.read_at(tokens_to_read * token_bytes, start * token_bytes)
        if block["n_bytes"] % token_bytes or len(data) < tokens_to_read * token_bytes:
            raise ValueError(
                f"{block['path']} is cut off, or does not hold tokens of {token_bytes} bytes"
            )
        token_ids = np.frombuffer(data, dtype)
        ends = start + np.flatnonzero(token_ids == separator)
        if start + tokens_to_read == file_tokens and token_ids[-1] != separator:
            ends = np.append(ends, file_tokens)
        yield pa.record_batch(
            {
                "path": [block["path"]],
                "block": [block["block"]],
                "size": [file_tokens],
                "ends": [ends],
            }
        )
