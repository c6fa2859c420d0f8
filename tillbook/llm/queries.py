"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `pages.parquet` (page_id, url, html)
and `embeddings.parquet` (vec_id, embedding). Queries return checksums in place of large operator outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, rint, transform

from tillbook.llm.language_model import fit_language_model
from tillbook.llm.languages import identify_languages, extract_page_features
from tillbook.llm.line_templates import drop_recurring_lines
from tillbook.llm.near_duplicates import mark_near_duplicates
from tillbook.llm.nearest import top_k
from tillbook.llm.recipe import read_table, plan_training_mix, pack_training_documents
from tillbook.llm.sharding import assign_shards
from tillbook.llm.spot_signatures import group_similar
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizing import default_tokenizer_path
from tillbook.llm.warc import read_warc, write_warc
from tillbook.sources.scratch import create_temp_folder


def shuffled_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Return each document's shard, slot, stored size (text plus an 8-byte id) and text checksum.

    Shards are balanced by row count, as recorded in `law`. The shard count cannot be increased in place, so
    `grown_shard` is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(read_table(spark, data_dir, "documents"), n_shards).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag the document to keep in each group."""
    marked_df = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents, and report the removed line numbers."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    pieces = pack_training_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` inner-product matches for each vector whose id is divisible by 50.

    Components are first quantized by scaling by 256 and rounding down.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * 256)
    # Unlike floor(), this preserves non-finite components, so the search can still filter out those vectors.
    quantized = transform(scaled, lambda x: rint(x) - (rint(x) > x).cast("double"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    matches = top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k)
    return matches.withColumn("score", col("score").try_cast("long"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose spot signatures are at least 80% similar."""
    return group_similar(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_signatures", "group_id"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files (in a temporary directory by default) and read back the record metadata."""
    archive_dir = archive_dir or create_temp_folder(spark, "warc")[0].path
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).records
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document (`doc_id`) and page (`page_id`) with a model trained on document labels.

    Pages also provide markup and a URL. Documents use their source as the host; their own label is not a feature.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs)
    pages = extract_page_features(read_table(spark, data_dir, "pages"))
    output_columns = ("language", "confidence", "accepted")
    doc_predictions = identify_languages(docs, model, host="source").select(
        "doc_id", *output_columns
    )
    page_predictions = identify_languages(
        pages, model, host="host", declared="declared", id_column="page_id"
    )
    return doc_predictions.unionByName(
        page_predictions.select("page_id", *output_columns), allowMissingColumns=True
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files (in a temporary directory by default) and summarize the data read back."""
    token_dir = token_dir or create_temp_folder(spark, "tokens")[0].path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        default_tokenizer_path(),
        end_id=0,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and shards in the training mix, along with the target for its source."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).usage()
