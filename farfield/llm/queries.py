"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from farfield.functions.frames import add_columns
from farfield.llm import (
    byte_bpe,
    packing,
    secret_scan,
    sharding,
    simhash,
    url_filter,
    warc,
)
from farfield.llm.graph_search import search_to_recall
from farfield.llm.language import fit_language_model, identify_languages
from farfield.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from farfield.llm.neighbor_graph import build_graph
from farfield.llm.tokenizing import resolve_vocabulary_path
from farfield.sources.scratch import new_folder
from farfield.sources.tables import read_table, table_path

SIMILARITY_CONFIG = SimilarityConfig(shingle_words=4, min_percent=80)

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)

PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

N_SHARDS = 24
N_NEIGHBORS, QUERY_EVERY = 5, 50


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those matching a known pattern."""

    def count_kind_sql(kind: str) -> str:
        return f"BIGINT(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    known_spans = f"filter(secrets, s -> s.kind != '{secret_scan.NOVEL_KIND}')"
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *map(count_kind_sql, secret_scan.SECRET_PATTERNS),
        f"sha2({format_spans_sql(known_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        "array_max(secrets.novelty) AS max_novelty",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains the document."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), SIMILARITY_CONFIG
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token IDs."""
    tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    pieces = packing.tokenize_into_pieces(docs, tokenizer)
    return packing.pack_pieces(add_columns(pieces, ids_crc32="crc32(ids)").drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as the planner can, and return the layout."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read them back and index them."""
    records = warc.build_page_records(read_table(spark, data_dir, "pages"))
    archives = warc.write_archives(records, new_folder(spark, "warc"), in_order=True)
    return warc.build_page_index(warc.read_archives(archives))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the rule or terms that determined it."""
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "array_join(strict_terms, ',') AS strict_terms",
        "array_join(soft_terms, ',') AS soft_terms",
        "soft_weight",
    )


_RULE_ROWS = ", ".join(
    f"('{rule.verdict}', '{rule.host}', '{rule.path}')" for rule in URL_RULES
)

# Verdicts based on the URL rules only, without term matching.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {_RULE_ROWS}),
parts AS (
    SELECT page_id,
        lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY rank() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with 20% of the documents held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = add_columns(docs, held_out="crc32(STRING(doc_id)) % 5 = 0")
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors for each embedding whose ID is a multiple of 50."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    query_vectors = vectors.filter(f"vec_id % {QUERY_EVERY} = 0")
    return search_to_recall(build_graph(vectors), query_vectors, N_NEIGHBORS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of its token IDs and decoded bytes."""
    tokenizer = byte_bpe.load_tiktoken_tokenizer(
        resolve_vocabulary_path(BYTE_VOCABULARY)
    )
    return byte_bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "BIGINT(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the number of others within Hamming distance 3."""
    return simhash.with_near_counts(
        simhash.compute_fingerprints(read_table(spark, data_dir, "documents"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by row count, co-locating duplicate texts."""
    docs = read_table(spark, data_dir, "documents")
    doc_stats = docs.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return sharding.assign_shards(
        doc_stats, sharding.duplicate_text_links(docs), N_SHARDS
    ).selectExpr(
        *doc_stats.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )
