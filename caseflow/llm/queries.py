"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caseflow.errors import InvalidSettingError
from caseflow.llm import (
    embeddings,
    extraction,
    jaccard,
    languages,
    licenses,
    mixing,
    packing,
    sharding,
    urls,
)
from caseflow.queries.data import table

# Weights assigned cyclically to the sources in code-point order.
SOURCE_WEIGHTS = (5, 2, 1)

SHARDS = 40

SITE_RULES = (
    urls.SiteRule(urls.BLOCK, "net"),
    urls.SiteRule(urls.ALLOW, "example.net", "/en/"),
    urls.SiteRule(urls.BLOCK, "example.com", "/de/"),
    urls.SiteRule(urls.ALLOW, "org", "/fr/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"

# Hold out 20% of the documents from training to measure the language model's accuracy.
IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, by default the local directory $TOKENIZER_DIR."""
    if tokenizer_dir is None and "TOKENIZER_DIR" not in os.environ:
        raise InvalidSettingError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"


def piece_manifest(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` and return each piece's position, with a checksum instead of its token ids."""
    pieces = packing.tokenize_into_pieces(documents, tokenizer_path(tokenizer_dir))
    return packing.place_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard.near_duplicate_groups(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a weighted source mix samples from each document, including repeats."""
    return mixing.plan_mix(
        table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared anywhere in each document's text."""
    documents = table(spark, data_dir, "documents")
    return licenses.license_report(documents, licenses.find_notices(documents))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, and its shard if one more were added."""
    metadata = table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    scaled_out = sharding.assign_shards(
        metadata, sharding.ShardTree.regular(SHARDS + 1)
    )
    sharded = sharding.assign_shards(
        scaled_out.withColumnRenamed("shard", "grown_shard"),
        sharding.ShardTree.regular(SHARDS),
    )
    return sharding.number_slots(sharded).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'key' AS law",
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, notices, ads and comments."""
    pages = table(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(pages, extraction.train_extractor(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to rules mined from the labels.

    The last number in a page's path is the id of the document it displays. A page is labelled bad if that
    document is labelled toxic or low quality.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    doc_id_expr = f"try_cast(regexp_extract({urls.url_path('url')}, '(?<![0-9])([0-9]++)[^0-9]*+$') AS bigint)"
    labels = table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS is_bad"
    )
    rules = urls.mine_rules(
        pages.selectExpr("url", f"{doc_id_expr} AS doc_id").join(labels, "doc_id")
    )
    return urls.classify_urls(pages, rules, SITE_RULES).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out of training."""
    documents = table(spark, data_dir, "documents")
    model = languages.train_language_model(documents.filter(f"NOT {IS_HOLDOUT}"))
    return languages.identify_languages(documents, model).selectExpr(
        "doc_id", f"{IS_HOLDOUT} AS held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in cost-balanced training sequences of 4096 tokens."""
    return piece_manifest(table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its group, and whether deduplication keeps it."""
    return embeddings.near_duplicate_vectors(table(spark, data_dir, "embeddings"))
