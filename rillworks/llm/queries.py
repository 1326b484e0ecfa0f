"""Queries that run the operators with standard parameters on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from rillworks.llm.cover_tree import quantize_embeddings, find_top_inner_products
from rillworks.llm.cross_entropy import score_cross_entropy_difference
from rillworks.llm.decontamination import find_contamination
from rillworks.llm.language import fit_language_model, identify_languages
from rillworks.llm.licenses import fit_license_model, scan_licenses
from rillworks.llm.main_text import extract_main_text, fit_block_labeller
from rillworks.llm.packing import pack_documents
from rillworks.llm.quality import fit_quality_model, grade_documents
from rillworks.llm.simhash import find_near_duplicate_groups
from rillworks.llm.substrings import remove_repeated_spans

# Ordinal grades derived from the quality and toxic labels. Toxic is the lowest because each
# offensive word shifts the score further, which would overshoot a middle grade.
TOXIC, JUNK, CLEAN = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product, using every 100th ``vec_id`` as a query."""
    vectors = quantize_embeddings(read_table(spark, sf_dir, "embeddings"))
    return find_top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def summarize_packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and a CRC32 of its ids."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def detect_document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the license families named in each document's notices."""
    documents = read_table(spark, sf_dir, "documents")
    return scan_licenses(documents, fit_license_model(documents))


def detect_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    return identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "family")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``grade`` from ``quality`` and ``toxic``, null if no rule matches."""
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when((col("quality") == 0) & (col("toxic") == 0), JUNK)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def score_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and ``keep`` flag."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(
        documents, labels_to_ratings(read_table(spark, sf_dir, "labels"))
    )
    return grade_documents(documents, model, min_grade=CLEAN)


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = read_table(spark, sf_dir, "pages")
    texts = extract_main_text(pages, fit_block_labeller(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def score_target_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those rated clean as the target set."""
    target = labels_to_ratings(read_table(spark, sf_dir, "labels")).filter(
        col("grade") == CLEAN
    )
    return score_cross_entropy_difference(
        read_table(spark, sf_dir, "documents"), target
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated spans and hash the remaining text."""
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ``doc_id`` in its connected component."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages and hash the matched item ids."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
