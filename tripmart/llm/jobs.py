"""Jobs that run each corpus operator on its full input table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label). When an operator outputs text or token ids, its job
returns their checksums instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.embedding_dedup import cluster_embeddings
from tripmart.llm.exact_dedup import find_exact_duplicates
from tripmart.llm.jaccard_join import cluster_by_jaccard
from tripmart.llm.language import train_language_id
from tripmart.llm.mixing import mix_sources, compute_tempered_weights
from tripmart.llm.packing import pack_documents
from tripmart.llm.quality import QualityModel, train_quality
from tripmart.llm.substring_dedup import remove_repeated_spans
from tripmart.llm.token_files import read_token_files, write_token_files
from tripmart.llm.tokens import Vocabulary
from tripmart.llm.toxicity import ToxicityModel, train_toxicity
from tripmart.scratch import create_scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document's quality, with a quarter of the labels held out from training."""
    return _predict_labels(
        spark, data_dir, "quality", train_quality, _in_fold(2, of=4), threshold
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document's toxicity, with a fifth of the labels held out from training."""
    return _predict_labels(
        spark, data_dir, "toxic", train_toxicity, _in_fold(0, of=5), threshold
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, with a fifth of the documents held out from training."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    prediction = (
        train_language_id(docs.filter(~is_held_out)).identify().alias("verdict")
    )
    return docs.select("doc_id", is_held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", "verdict.*"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation, marking the first of each as kept."""
    return find_exact_duplicates(read_table(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_by_jaccard(read_table(spark, data_dir))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.98."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    """Remove every previously seen span of ``width`` words, and summarise the remaining text."""
    return remove_repeated_spans(read_table(spark, data_dir), width).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str, exponent: float = 0.5) -> DataFrame:
    """Interleave sources evenly, weighted by size raised to ``exponent`` to downweight large ones."""
    docs = read_table(spark, data_dir)
    return mix_sources(docs, compute_tempered_weights(docs, exponent))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and return each segment's position."""
    segments = pack_documents(
        read_table(spark, data_dir), Vocabulary.load(tokenizer), end_id
    )
    return segments.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as binary token files, then read them back to summarise each document."""
    tokens_dir = f"{out_dir or create_scratch_folder(spark)}/tokens"
    write_token_files(
        read_table(spark, data_dir), tokens_dir, Vocabulary.load(tokenizer), end_id
    )
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predict_labels(
    spark: SparkSession,
    data_dir: str,
    label_col: str,
    train_fn: Callable[[DataFrame, DataFrame], QualityModel | ToxicityModel],
    is_held_out: Column,
    threshold: float,
) -> DataFrame:
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = train_fn(
        docs,
        labels.filter(~is_held_out).select("doc_id", F.col(label_col).alias("label")),
    )
    scores = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        toxicity_scores,
        document_languages,
        exact_copies,
        near_copies,
        near_vectors,
        repeated_passages,
        source_mix,
        packed_pieces,
        token_corpus,
    )
}
