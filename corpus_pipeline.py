"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and needs no other table.
All but the last return rows of ``docs`` with their columns unchanged. Every stage returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.llm import jaccard, languages, mixing, queries
from caseflow.queries.data import table
from caseflow.storage.scratch import keeps_only_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no dominant known language.

    The model is trained on the documents with a language label. If there are none, all documents with letters are kept.
    """
    return languages.filter_languages(docs, languages.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group, even if that row is repeated."""
    return jaccard.drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to match its weight. Repeated documents keep their id."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document copy into training sequences, returning one row per chunk."""
    return queries.piece_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, materializing each output as Parquet for the next."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs
