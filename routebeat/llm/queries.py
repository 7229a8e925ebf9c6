"""Jobs that run the corpus operators on the `documents` and `pages` tables in a data directory.

The jobs return row-level results with digests instead of text, so runs are cheap to compare and audit. Use the
underlying modules to get the actual texts, ids and files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from routebeat.functions import named
from routebeat.llm import (
    bpe,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    sharding,
    token_files,
    vocabularies,
    warc,
    web_archive,
)
from routebeat.llm.frames import SIZE, TEXT, read_corpus
from routebeat.llm.sketches import SimilaritySettings
from routebeat.workspace import materialize, new_folder

SHARD_DIMENSIONS = ("n_chars", "lang", "source")
IS_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and a position in it. Shards are balanced by bytes and clustered by metadata."""
    metric_cols = named(size=SIZE, text_crc32=f"crc32({TEXT})")
    docs = materialize(
        read_corpus(spark, data_dir).select("doc_id", *metric_cols, *SHARD_DIMENSIONS)
    )
    tree = sharding.build_tree(docs, SHARD_DIMENSIONS, n_shards=n_shards, size="size")
    return sharding.with_slot(sharding.with_shard(docs, tree)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        *SHARD_DIMENSIONS,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 20% split, flagged `held_out`, is excluded from training."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", *named(held_out=IS_HELD_OUT)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as compressed token ids, read it back, and return each document's offset and checksum."""
    output_path = output_dir or new_folder(spark, "tokens")
    tokenizer_path = vocabularies.resolve_tokenizer_path(
        vocabularies.TOKENIZER_FILE, tokenizer_dir
    )
    token_files.write_token_files(
        read_corpus(spark, data_dir), output_path, tokenizer_path, end_id
    )
    stored_tokens = token_files.read_token_files(spark, output_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", *named(ids_crc32="crc32(packed_ids)")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return each document's line counts and the remaining text's digest."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", *named(kept_sha256=f"sha2({TEXT}, 256)")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalised text."""
    return exact_dedup.label_exact_duplicates(read_corpus(spark, data_dir))


def near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return near_dedup.label_near_duplicates(
        read_corpus(spark, data_dir), SimilaritySettings(shingle_words, percent)
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Sample a shuffled, corpus-sized mix. `weights` defaults to the square root of each source's size."""
    docs = read_corpus(spark, data_dir)
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs, weights))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC records, read them back, and return metadata for each record and its payload."""
    output_path = output_dir or new_folder(spark, "archive")
    web_archive.archive_pages(read_corpus(spark, data_dir, "pages"), output_path)
    return web_archive.read_archive(spark, output_path).select(
        *named(
            page_id=f"bigint({warc.field('fields', web_archive.PAGE_FIELD)})",
            payload_bytes="bigint(length(payload))",
            payload_digest=warc.payload_digest("payload"),
            record_type=warc.field("fields", "WARC-Type"),
            refers_to=f"bigint({warc.field('fields', web_archive.REFERRED_PAGE_FIELD)})",
            record_crc32="crc32(record)",
        )
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary; return digests of the ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        vocabularies.resolve_tokenizer_path(vocabularies.RANKS_FILE, tokenizer_dir)
    )
    return bpe.with_round_trip(
        read_corpus(spark, data_dir).select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        *named(
            n_tokens="bigint(size(token_ids))",
            ids_sha256="sha2(concat_ws(',', cast(token_ids AS array<string>)), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )
