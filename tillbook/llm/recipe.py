"""Table locations and training run settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillbook.llm.mixing import MixPlan, mix_sources
from tillbook.llm.packing import pack_documents
from tillbook.llm.tokenizing import default_tokenizer_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus word count, cycling source weights 3, 1, 2, with at most 2 epochs per source."""
    return mix_sources(docs, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences and add a CRC32 checksum of each piece's `ids`."""
    return pack_documents(
        docs, default_tokenizer_path(), capacity=1024, end_id=2
    ).withColumn("ids_crc32", crc32("ids"))
