"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    ifnull,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from linehouse.llm.decontamination import find_leaks
from linehouse.llm.domains import DomainModel, fit_domain_model
from linehouse.llm.jaccard_join import link_documents
from linehouse.llm.language import identify_languages, fit_language_model
from linehouse.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    compute_tempered_shares,
)
from linehouse.llm.quality import fit_quality_model, score_quality
from linehouse.llm.secret_scan import (
    NOVEL,
    PATTERNS,
    find_common_identifiers,
    scan_secrets,
)
from linehouse.llm.sharding import assign_shards
from linehouse.llm.url_rules import ALLOW, BLOCK, apply_url_rules

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
DOMAIN_WEIGHTS = {"clean": 0.94, "low_quality": 0.04, "toxic": 0.02}
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_mixture(
    docs: DataFrame, labels: DataFrame
) -> tuple[DomainModel, MixtureConfig]:
    """Return a domain model fitted to ``labels`` and a mostly clean mixture of 60% of the tokens, without upsampling."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("quality") == 1) & (col("toxic") == 0), "clean")
    )
    model = fit_domain_model(
        docs, labels.select("doc_id", domain.alias("label")), list(DOMAIN_WEIGHTS)
    )
    return model, MixtureConfig(
        DOMAIN_WEIGHTS, compute_tempered_shares(docs, power=0.8), size=0.6, max_rate=1
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    model = fit_quality_model(docs, labels, metadata=["floor(log2(n_chars + 1))"])
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its regex-matched spans, and all its spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in [*PATTERNS, NOVEL]
    }
    return scan_secrets(docs, find_common_identifiers(docs)).select(
        "doc_id",
        *(counts[kind] for kind in PATTERNS),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        counts[NOVEL],
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copy count in the training mixture."""
    docs = read_table(spark, data_dir, "documents")
    rates = fit_sampling_rates(
        docs, *training_mixture(docs, read_table(spark, data_dir, "labels"))
    )
    posteriors = (
        col("posteriors")[domain].alias(f"p_{domain}") for domain in DOMAIN_WEIGHTS
    )
    return rates.select("doc_id", "source", "n_tokens", *posteriors, "rate", "n_copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum similarity."""
    with_leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        zeroifnull(array_max("leaks.similarity")).alias("similarity"),
        "leaks",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    text_bytes = ifnull("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(doc_metadata, N_SHARDS)
    return sharded.select(
        *doc_metadata.columns, strategy, "shard", "slot", grown_shard, "row_number"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near duplicates and its number of direct links."""
    linked = link_documents(read_table(spark, data_dir, "documents"))
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``of``, equals ``fold``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
