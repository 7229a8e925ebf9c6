"""Store a corpus as compressed token ids, sorted by doc_id.

Each file holds one doc_id range as a series of *frames*. A frame contains a few megabytes of whole documents: their
ids, their lengths, and their tokens as one `range_coder` block (several for very large documents). Frames are stored
as rows of a Parquet table, so Spark can commit the files on any file system and readers can skip frames by their
min and max doc_id.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from routebeat.functions import named
from routebeat.llm.batches import (
    to_binary_array,
    broadcast_with_code,
    get_binary_buffers,
    batch_by_size,
    lengths_to_offsets,
    iter_chunks,
)
from routebeat.llm.frames import TEXT_BYTES
from routebeat.llm.range_coder import decode_block, encode_block
from routebeat.llm.words import TOKEN_ID, Encoder, WordCache
from routebeat.session import get_shuffle_partitions
from routebeat.sinks.tables import table_path, write_table

TABLE = "token_frames"
FRAME_SCHEMA = (
    "file_no int, start_in_file bigint, n_tokens bigint, first_id bigint, last_id bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary"

FRAME_IDS = 1 << 21
MAX_BLOCK_IDS = 1 << 22
WORD_CACHE_SIZE = 2_000_000

Document = tuple[int | None, np.ndarray]


def _is_standard_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain, lossless byte-level BPE with the standard split pattern."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    unsupported_options = ("end_of_word_suffix", "continuing_subword_prefix", "dropout")
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(token.special for token in added_tokens)
        and not any(
            getattr(tokenizer.model, option, None) for option in unsupported_options
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
    )


def load_encoder(tokenizer_path: str) -> Encoder:
    """Load an encoder from a Hugging Face `tokenizer.json`, adding a word cache if that yields identical ids.

    The encoder does not truncate, pad or add special tokens, and treats special token strings as ordinary text.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        # Neither setting is serialized with the tokenizer, so set both on the executor, where each task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.encode_special_tokens = True
        strings = texts.cast(pa.string()).to_pylist()
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in strings
        )
        return pa.array(
            [np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings],
            pa.binary(),
        )

    if not _is_standard_byte_bpe(tokenizer):
        return encode
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return WordCache(encode, token_bytes, WORD_CACHE_SIZE)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encode: Encoder, end_id: int
) -> Iterator[Document]:
    end_token = np.array([end_id], TOKEN_ID)
    for batch in batches:
        for chunk in iter_chunks(batch["bytes"]):
            data, offsets = get_binary_buffers(encode(batch["bytes"][chunk]))
            for doc_id, token_ids in zip(
                batch["doc_id"][chunk].to_pylist(), np.split(data, offsets[1:-1])
            ):
                yield doc_id, np.concatenate([token_ids.view(TOKEN_ID), end_token])


def _build_frames(documents: Iterable[Document]) -> Iterator[dict]:
    """Batch the documents of one file into compressed frames."""
    token_offset = 0
    for batch in batch_by_size(documents, lambda document: len(document[1]), FRAME_IDS):
        doc_ids, doc_tokens = zip(*batch)
        token_ids = np.concatenate(doc_tokens)
        non_null_doc_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
        yield {
            "start_in_file": token_offset,
            "n_tokens": len(token_ids),
            "first_id": min(non_null_doc_ids, default=None),
            "last_id": max(non_null_doc_ids, default=None),
            "doc_ids": doc_ids,
            "lengths": list(map(len, doc_tokens)),
            "blocks": list(
                map(
                    encode_block,
                    np.array_split(
                        token_ids, math.ceil(len(token_ids) / MAX_BLOCK_IDS)
                    ),
                )
            ),
        }
        token_offset += len(token_ids)


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Range-partition doc_id and text evenly by doc_id. `repartitionByRange` would read all texts to sample bounds."""
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    keyed = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "coalesce(double(doc_id), 1e300D) AS place"
    )
    probabilities = [i / n_partitions for i in range(n_partitions)]
    bounds = sorted(
        set(keyed.approxQuantile("place", probabilities, 0.02 / n_partitions))
    ) or [0]
    bucketed = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="place", outputCol="part"
    ).transform(keyed)
    return bucketed.repartitionById(
        len(bounds), F.expr("greatest(int(part) - 1, 0)")
    ).select("doc_id", "text")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to the `token_frames` table in `folder`.

    A null or empty text yields only `end_id`. Duplicate rows are kept, and rows with the same doc_id are sorted by
    text. The texts are shuffled once. The tokenizer is loaded on the driver and broadcast.
    """
    encoder = broadcast_with_code(docs.sparkSession, load_encoder(tokenizer_path))
    schema = StructType(StructType.fromDDL(FRAME_SCHEMA).fields[1:])
    arrow_schema = to_arrow_schema(schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _build_frames(_encode_documents(batches, encoder.value, end_id)):
            yield pa.RecordBatch.from_pylist([frame], arrow_schema)

    partitioned = _partition_by_id_range(docs).sortWithinPartitions(
        F.asc_nulls_last("doc_id"), "text"
    )
    sorted_docs = partitioned.select("doc_id", *named(bytes=TEXT_BYTES))
    write_table(
        sorted_docs.mapInArrow(encode_partition, schema).selectExpr(
            "spark_partition_id() AS file_no", "*"
        ),
        folder,
        TABLE,
    )


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read documents as doc_id, start, n_tokens and packed_ids, optionally filtered to an inclusive doc_id range.

    `start` is the document's token offset in the corpus, and `packed_ids` holds its token ids as little-endian
    uint32 values. A corrupt block raises an error. Only one row per file is shuffled and broadcast.
    """
    frames = spark.read.schema(FRAME_SCHEMA).parquet(table_path(folder, TABLE))
    file_sizes = frames.groupBy("file_no").agg(*named(size="sum(n_tokens)"))
    file_offsets = file_sizes.select(
        "file_no", *named(file_start="sum(size) OVER (ORDER BY file_no) - size")
    )
    if id_range:
        frames = frames.where(f"last_id >= {id_range[0]} AND first_id <= {id_range[1]}")
    arrow_schema = to_arrow_schema(StructType.fromDDL(DOCUMENT_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            offsets = lengths_to_offsets(frame["lengths"])
            starts = frame["file_start"] + frame["start_in_file"] + offsets[:-1]
            packed_ids = to_binary_array(
                np.concatenate(list(map(decode_block, frame["blocks"]))), offsets
            )
            yield pa.record_batch(
                [frame["doc_ids"], starts, frame["lengths"], packed_ids], arrow_schema
            )

    documents = frames.join(F.broadcast(file_offsets), "file_no").mapInArrow(
        decode_partition, DOCUMENT_SCHEMA
    )
    return (
        documents.where(F.col("doc_id").between(*id_range)) if id_range else documents
    )
