"""Turn raw documents into packed training sequences: quality filtering, line and near-duplicate removal, packing.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the input
columns. Only ``doc_id`` and the full ``text`` are read, so other columns may have any name and contain nulls; an
integer ``n_chars`` column is kept in sync with the text. Deduplication of lines and documents keeps the lowest id,
with null ids sorting first. Duplicate rows are treated identically until the third stage keeps one of them. Null and
empty texts are dropped by either of the first two stages, and count as duplicates of each other in the third. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from provendor.llm.line_dedup import remove_repeated_lines
from provendor.llm.packing import tokenize_and_split, pack_pieces
from provendor.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_CAPACITY,
    SEQUENCE_END_ID,
    WORD_TOKENIZER_FILE,
    quality_model,
)
from provendor.llm.simhash import drop_near_duplicates
from provendor.llm.tables import read_corpus_table, resolve_vocabulary_path
from provendor.sources.scratch import scratch_scope, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including any whose text is null or has no words."""
    return docs.filter(quality_model(docs, sf_dir).score("text") >= QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, drop documents left without words, and update ``n_chars`` if present."""
    deduped_df = remove_repeated_lines(docs).filter(col("text").rlike(r"\S"))
    dtype = dict(docs.dtypes).get("n_chars")
    return (
        deduped_df.withColumn("n_chars", length("text").cast(dtype))
        if dtype in ("int", "bigint")
        else deduped_df
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of SimHash near-duplicates or duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and position. Null text is treated as empty."""
    pieces_df = tokenize_and_split(
        docs,
        resolve_vocabulary_path(WORD_TOKENIZER_FILE),
        SEQUENCE_CAPACITY,
        SEQUENCE_END_ID,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_CAPACITY, docs.count()
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory, materializing each result as Parquet.

    A stage's scratch data is released once the next stage's result has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_scope() as scratch:
        for _, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir))
            scratch.release(docs)
        return scratch.keep(docs)
