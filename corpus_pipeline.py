"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All but the last
preserve the input columns, including extra ones; the last adds ``shard`` and ``slot``, overwriting them
if they already exist. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from meteo_spark.llm.decontamination import drop_contaminated
from meteo_spark.llm.divergence import drop_low_quality, fit_references
from meteo_spark.llm.mixing import mix, assign_cyclic_weights
from meteo_spark.llm.near_duplicates import drop_near_duplicates
from meteo_spark.llm.sharding import with_shards
from meteo_spark.llm.tables import read_table
from meteo_spark.storage import intermediate_results


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or match no reference language, including null and empty texts."""
    return drop_low_quality(docs, fit_references(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words or a null id are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with benchmark text, since they may also leak the answer. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match source weights that cycle through 5, 2 and 1 (null source last)."""
    return mix(docs, assign_cyclic_weights(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique slot in one of 40 shards of similar byte size; identical texts share a shard."""
    return with_shards(docs)


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        with intermediate_results(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
