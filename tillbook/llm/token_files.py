"""Store a corpus as a single token id stream, sorted by ascending `doc_id`, in patched frame-of-reference blocks.

Each task writes one `part-N.pfor` file for its `doc_id` range. A file is a sequence of segments, each containing
complete documents that total a few megabytes of text:

    header      "PFOR", CRC-32 of the body (u32), document count (u32), body size in bytes (u64)
    documents   doc_id (i64), doc_id null flag (u8), token count (u32)
    ids         token ids encoded by `patched_blocks`

The `segments.parquet` manifest lists each segment's `file`, byte `offset`, `n_tokens` and `start` in the stream. It
is written last and readers rely only on it, so partial output from a failed job is never mistaken for a corpus.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from tillbook.llm import patched_blocks
from tillbook.llm.arrays import RaggedArray, split_batches
from tillbook.llm.part_files import new_file, open_file, get_part_file_name
from tillbook.llm.rows import to_keyed_rows
from tillbook.llm.tokenizing import (
    TEXT_BYTES_PER_BATCH,
    TOKEN_ID_DTYPE,
    Encoder,
    broadcast_tokenizer,
)
from tillbook.operators.numbering import with_running_sum
from tillbook.session import get_shuffle_partitions
from tillbook.sources.files import Location
from tillbook.sources.scratch import materialize, short_lived_scratch

_MAGIC = b"PFOR"
_HEADER_FORMAT = "<4sIIQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_SEGMENT_MANIFEST = "segments.parquet"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Write each text's token ids, followed by `end_id`, to a new or empty `folder` shared by all executors.

    Each block's bit width fits `percentile` percent of its token ids. Null or empty texts are stored as just `end_id`,
    and texts are never truncated. Rows with a duplicate `doc_id` are all written, in deterministic order, and
    null ids sort last. Empty input produces an empty corpus. Other columns are ignored.
    """
    target = Location(docs.sparkSession, folder)
    target.make_empty_folder()
    folder_uri = target.uri()
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value, end_id)
        file_name = get_part_file_name("pfor")
        with new_file(folder_uri, file_name) as stream:
            for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
                token_ids = encoder(batch["text"])
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        "offset": [stream.tell()],
                        "n_tokens": [len(token_ids.values)],
                    }
                )
                stream.write(_encode_segment(batch["doc_id"], token_ids, percentile))

    texts = to_keyed_rows(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    ).select("key", "row.*")
    sorted_texts = texts.repartitionByRange("key").sortWithinPartitions("key")
    with short_lived_scratch():
        segments = materialize(
            sorted_texts.mapInArrow(
                write_partition, "file string, offset long, n_tokens long"
            )
        )
        running_totals = with_running_sum(segments, ["file", "offset"], "n_tokens")
        manifest = running_totals.selectExpr(
            *segments.columns, "running_sum - n_tokens AS start"
        )
        manifest.write.parquet((target / _SEGMENT_MANIFEST).path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids` (little-endian uint32).

    Raises an error if a segment fails checksum validation.
    """
    folder_uri = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_start, documents, encoded in _load_segments(folder_uri, batches):
            token_ids = RaggedArray(
                patched_blocks.decode(encoded).astype(TOKEN_ID_DTYPE, copy=False),
                documents["n_tokens"],
            )
            doc_ids = pa.array(
                documents["doc_id"].copy(), mask=documents["no_id"].copy()
            )
            span_columns = {
                "start": segment_start + token_ids.bounds[:-1],
                "n_tokens": token_ids.lengths,
            }
            yield pa.record_batch(
                {"doc_id": doc_ids, **span_columns, "ids": token_ids.to_binary()}
            )

    segments = spark.read.parquet(f"{folder_uri}/{_SEGMENT_MANIFEST}").repartition(
        get_shuffle_partitions(spark), "start"
    )
    return segments.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token range `[start, stop)` as rows of `start` and `ids`, decoding only the overlapping blocks."""
    folder_uri = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_start, _, encoded in _load_segments(folder_uri, batches):
            token_ids = patched_blocks.decode(
                encoded, max(start - segment_start, 0), stop - segment_start
            )
            yield pa.record_batch(
                {
                    "start": [max(start, segment_start)],
                    "ids": [token_ids.astype(TOKEN_ID_DTYPE).tobytes()],
                }
            )

    segments = spark.read.parquet(f"{folder_uri}/{_SEGMENT_MANIFEST}")
    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    matching_segments = segments.where(overlaps_range).repartition(
        get_shuffle_partitions(spark), "start"
    )
    return matching_segments.mapInArrow(read_partition, "start long, ids binary")


def _encode_segment(
    doc_ids: pa.Array, token_ids: RaggedArray, percentile: float
) -> bytes:
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0), doc_ids.is_null(), token_ids.lengths],
        dtype=_DOCUMENT_DTYPE,
    )
    body = documents.tobytes() + patched_blocks.encode(token_ids.values, percentile)
    return (
        struct.pack(_HEADER_FORMAT, _MAGIC, zlib.crc32(body), len(documents), len(body))
        + body
    )


def _load_segments(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, memoryview]]:
    """Yield the starting token offset, document metadata and encoded token ids for each manifest row."""
    for segment in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder_uri}/{segment['file']}") as stream:
            stream.seek(segment["offset"])
            magic, checksum, n_documents, n_bytes = struct.unpack(
                _HEADER_FORMAT, stream.read(_HEADER_BYTES)
            )
            body = stream.read(min(n_bytes, stream.size()))
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise OSError(
                f"The segment at byte {segment['offset']} of {segment['file']} is damaged."
            )
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
        yield segment["start"], documents, memoryview(body)[documents.nbytes :]
