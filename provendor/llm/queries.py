"""Queries that run each corpus operator on its full input table in a data directory, using production settings.

These queries report token ids as digests. The underlying operators return the full ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    struct,
)

from provendor.llm import byte_bpe, sentence_pieces
from provendor.llm.conversations import audit_conversations, repair_conversations
from provendor.llm.embedding_dedup import find_near_duplicate_vectors
from provendor.llm.html_extraction import extract_main_text, train_extractor
from provendor.llm.language_model import SubwordModel
from provendor.llm.line_dedup import remove_repeated_lines
from provendor.llm.packing import tokenize_and_split, pack_pieces
from provendor.llm.page_layouts import generate_labelled_pages
from provendor.llm.quality import QualityModel, score_corpus, train_quality_model
from provendor.llm.simhash import find_near_duplicate_groups
from provendor.llm.sketches import sketch_documents
from provendor.llm.tables import read_corpus_table, resolve_vocabulary_path
from provendor.llm.token_files import read_token_files, write_token_files
from provendor.llm.tokenizing import PACKED_ID_DTYPE
from provendor.llm.whitening import fit_whitening, quantise
from provendor.llm.word_counts import compute_laplace_scores, count_words
from provendor.sources.scratch import resolve_output_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SUBWORD_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

SEQUENCE_CAPACITY = 2048
SEQUENCE_END_ID = 0
FILE_END_ID = 1
QUALITY_THRESHOLD = 0.3


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute document log10 probabilities under the subword lattice and a word baseline, holding out one seventh."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    counts_df = count_words(documents_df.filter(~held_out))
    model = SubwordModel.from_sentencepiece(
        resolve_vocabulary_path(SUBWORD_MODEL_FILE, tokenizer_dir)
    ).adapted_to(counts_df)
    join_key = struct("doc_id", "text_hash").alias("row")
    baseline_df = compute_laplace_scores(documents_df, counts_df).select(
        join_key, "n_tokens", "n_known", "train_tokens", "base_score"
    )
    scored_df = (
        model.score(documents_df)
        .select(join_key, "doc_id", "score")
        .join(baseline_df, "row")
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *baseline_df.columns[1:], "score"
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte BPE; return the token count and SHA-256 of the ids and decoded text."""
    rank_file = resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    encoded_df = byte_bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), rank_file
    )
    return byte_bpe.decode(encoded_df, rank_file).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether to keep it."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages_df, train_extractor(generate_labelled_pages(pages_df))
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document for estimating pairwise overlap."""
    return sketch_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "sketch"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, token count and CRC-32."""
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    output_path = resolve_output_folder(spark, output_dir)
    write_token_files(
        documents_df,
        output_path,
        resolve_vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        FILE_END_ID,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out one fifth from training."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_corpus(
        documents_df,
        _read_trusted_labels(spark, data_dir),
        held_out=_is_in_fold(0, of=5),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_model(documents_df: DataFrame, data_dir: str) -> QualityModel:
    """Train on the documents marked as good in ``labels``, treating the rest as unlabelled and holding out one fifth."""
    return train_quality_model(
        documents_df.filter(~_is_in_fold(0, of=5)),
        _read_trusted_labels(documents_df.sparkSession, data_dir),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token training sequences and return each piece's position."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    tokenizer_file = resolve_vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    pieces_df = tokenize_and_split(
        documents_df, tokenizer_file, SEQUENCE_CAPACITY, SEQUENCE_END_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_CAPACITY,
        documents_df.count(),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones; return each document's remaining text and removed line numbers."""
    texts_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_lines(texts_df, list_in="removed_lines")
    return deduplicated_df.withColumn("n_removed", size("removed_lines").cast("long"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant roles alternate."""
    return repair_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    ).turns


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors, the edits that repair it, and the SHA-256 of the result."""
    return audit_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece; return the token count and SHA-256 of the ids and decoded text."""
    model_file = resolve_vocabulary_path(SUBWORD_MODEL_FILE, tokenizer_dir)
    encoded_df = sentence_pieces.encode(
        read_corpus_table(spark, data_dir, "documents"), model_file
    )
    return sentence_pieces.decode(encoded_df, model_file).select(
        "doc_id",
        (length("ids") / PACKED_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Return one row per valid vector and principal component, with the whitened value and fit statistics.

    ``deviation`` is null if it overflows a long, which requires about 50 million distinct unit vectors.
    """
    vectors_df = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    model = fit_whitening(vectors_df, components)
    whitened_df = model.apply(vectors_df).select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    )
    return whitened_df.select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), col("index")).alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def _read_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~_is_in_fold(0, of=5)
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


COMMANDS = {
    "Extracting and scoring": (page_main_texts, quality_scores, document_likelihoods),
    "Finding copies": (
        deduplicated_lines,
        simhash_groups,
        embedding_groups,
        document_sketches,
    ),
    "Tokens": (
        byte_bpe_digests,
        sentence_piece_digests,
        token_file_index,
        packed_pieces,
    ),
    "Conversations and embeddings": (
        repaired_conversations,
        conversation_faults,
        whitened_embeddings,
    ),
}
