"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. All but the last keep the ``documents`` schema.
The first stage drops texts that are null, empty or have no letters, and the second drops duplicate
rows. An empty table passes through every stage and produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillworks.llm.decontamination import remove_contaminated_documents
from rillworks.llm.language import fit_language_model, filter_by_language
from rillworks.llm.packing import pack_documents
from rillworks.llm.queries import read_table
from rillworks.llm.simhash import remove_near_duplicates
from rillworks.llm.substrings import deduplicate_substrings
from rillworks.storage import create_scratch_folder, write_and_reload


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents in a language learned from the labelled documents."""
    return filter_by_language(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return remove_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop any documents left empty."""
    return deduplicate_substrings(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning the document segments with ids."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, keeping each result as Parquet until the next is done."""
    scratch_folder = create_scratch_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        stage_folder = scratch_folder.new_folder(name)
        docs = write_and_reload(stage(spark, docs, sf_dir), stage_folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = stage_folder
    return docs
