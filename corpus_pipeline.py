"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last return
only the columns of the `documents` table. Rows with duplicate or null ids are treated as separate documents,
texts are never truncated, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillbook.llm.language_model import fit_language_model
from tillbook.llm.languages import identify_languages
from tillbook.llm.line_templates import drop_recurring_lines
from tillbook.llm.near_duplicates import mark_near_duplicates
from tillbook.llm.recipe import read_table, plan_training_mix, pack_training_documents
from tillbook.session import build_session, scale_shuffle_partitions
from tillbook.sources.files import Location
from tillbook.sources.scratch import short_lived_scratch, make_iterative_materializer

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to documents written in one of the labelled languages, and set `lang` to the detected language.

    This corrects null or wrong labels. Null and empty texts are dropped. If no row is labelled, all rows are dropped.
    """
    classified_df = identify_languages(
        docs.select(DOCUMENT_COLUMNS), fit_language_model(docs), host="source"
    )
    return (
        classified_df.where("accepted")
        .withColumn("lang", col("language"))
        .select(DOCUMENT_COLUMNS)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents that become blank as a result.

    Each template is kept in the first document that contains it, so heavily duplicated texts are not lost entirely.
    Null and empty texts have no lines to remove and are retained.
    """
    cleaned_df = drop_recurring_lines(docs.select(DOCUMENT_COLUMNS), keep_first=True)
    return cleaned_df.where(
        (size("dropped_lines") == 0) | col("text").rlike(r"\S")
    ).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster at 80% five-word shingle similarity. Texts with no words are all retained."""
    marked_df = mark_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )
    return marked_df.where("kept").select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix in shuffled shards, one row per sampled copy. Documents with no words are dropped."""
    return (
        plan_training_mix(docs.select(DOCUMENT_COLUMNS))
        .documents()
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position. Null or empty text yields only the EOS id."""
    return pack_training_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = make_iterative_materializer()
    for _, stage in STAGES:
        with short_lived_scratch(materializer) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    scale_shuffle_partitions(
        spark, (Location(spark, args.data_dir) / "documents.parquet").size()
    )
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
