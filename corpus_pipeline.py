"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which also contains the
labels and benchmark tables. All stages except the last preserve the document schema. Null texts and ids, duplicate
rows and extra columns are handled as documented by each operator, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from wardhouse.llm import jobs
from wardhouse.llm.decontamination import drop_contaminated
from wardhouse.llm.frames import temp_column_name, materialize_and_clean_shuffle
from wardhouse.llm.near_duplicates import drop_near_duplicates
from wardhouse.llm.packing import pack_pieces
from wardhouse.llm.quality import drop_low_quality
from wardhouse.llm.repeats import remove_repeats
from wardhouse.runtime.scratch import create_scratch_folder
from wardhouse.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop all documents that it rejects."""
    model = jobs.train_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, jobs.QUALITY_THRESHOLD)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings, update ``n_chars`` for shortened texts, and drop emptied documents."""
    original_size_col = temp_column_name()
    deduplicated_df = remove_repeats(
        docs.withColumn(original_size_col, octet_length("text"))
    )
    n_chars = when(
        octet_length("text") < col(original_size_col), length("text")
    ).otherwise(col("n_chars"))
    return deduplicated_df.withColumn("n_chars", n_chars).drop(original_size_col)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids, sequence id and offset."""
    return pack_pieces(
        materialize_and_clean_shuffle(jobs.build_token_pieces(docs)),
        jobs.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    Each stage's output is materialized in shared scratch space and deleted once the next stage's output is written.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
