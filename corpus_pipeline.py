"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
``benchmark`` and ``labels`` tables. Only the last stage modifies rows, by adding shard assignments. Stages
handle null, empty and duplicate values like their operators in ``linehouse.llm``, pass extra columns through,
and return empty output for empty input.

When run as a script, writes the shards and prints each stage's row count. An interrupted run resumes from the
first incomplete stage.
"""

from __future__ import annotations

import argparse
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linehouse.llm.decontamination import drop_contaminated
from linehouse.llm.jaccard_join import drop_near_duplicates
from linehouse.llm.language import filter_by_language, fit_language_model
from linehouse.llm.mixing import sample_mixture
from linehouse.llm.queries import N_SHARDS, read_table, training_mixture
from linehouse.llm.sharding import assign_shards, write_shards
from linehouse.session import build_session, new_scratch_path
from linehouse.sources.folders import Folder


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents that match no known language or have no letters."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (75% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to match the target token share of each domain and source."""
    return sample_mixture(
        docs, *training_mixture(docs, read_table(spark, data_dir, "labels"))
    )


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``row_number`` and assign each row a ``shard`` and ``slot`` using a deterministic shuffle."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``. Each one's result is stored under ``spark.checkpoint.dir``."""
    return run_stages(spark, data_dir, new_scratch_path(spark, "corpus"))["sharding"]


def run_stages(
    spark: SparkSession, data_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Run the stages not yet completed in ``work_dir`` and return every stage's output by name.

    Each attempt writes to its own directory and then commits a manifest pointing to it, so partial output is never
    read. Raises ``ValueError`` if a manifest records a different input path. Use a new ``work_dir`` if the data
    has changed under the same path.
    """
    work_folder, results = Folder(spark, work_dir), {}
    docs = read_table(spark, data_dir, "documents")
    input_path = data_dir.rstrip("/")
    for name, stage in STAGES:
        if not work_folder.exists(f"{name}.json"):
            attempt_path = f"{name}/{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(
                f"{work_folder.uri}/{attempt_path}"
            )
            work_folder.create_text(
                f"{name}.json",
                json.dumps({"input": input_path, "result": attempt_path}),
            )
        manifest = json.loads(work_folder.read_text(f"{name}.json"))
        if manifest["input"] != input_path:
            raise ValueError(
                f"{work_folder.uri} holds {name} of {manifest['input']}, not of {input_path}"
            )
        input_path = manifest["result"]
        docs = results[name] = spark.read.parquet(f"{work_folder.uri}/{input_path}")
    return results


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the stages, and write the shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents, benchmark and labels as NAME.parquet",
    )
    parser.add_argument(
        "--work",
        required=True,
        help="where the stages are stored; name it again to resume",
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args(argv)
    results = run_stages(spark or build_session("corpus"), args.data, args.work)
    write_shards(results["sharding"], args.output)
    print(json.dumps({name: df.count() for name, df in results.items()}))


if __name__ == "__main__":
    main()
