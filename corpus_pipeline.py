"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output. All but
the last preserve the input columns, regardless of their names. Long texts are never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.exact_dedup import drop_exact_duplicates
from tripmart.llm.jaccard_join import drop_near_duplicates
from tripmart.llm.jobs import read_table
from tripmart.llm.language import drop_rejected, train_language_id
from tripmart.llm.mixing import mix_documents, compute_tempered_weights
from tripmart.llm.packing import pack_documents
from tripmart.llm.tables import materialise
from tripmart.llm.tokens import Vocabulary

END_ID = 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the corpus and drop documents it cannot confidently classify.

    Texts that are null, empty or have no letters are dropped. A null ``lang`` only excludes the row
    from training, but if no row has a ``lang``, all rows are dropped. IDs do not affect predictions.
    """
    return drop_rejected(docs, train_language_id(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, keeping the lowest ID.

    Null and empty texts are treated as equal. From this stage on, rows with a null ID are dropped
    and only one row is kept per ID.
    """
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, clustering at a Jaccard threshold of 0.8 on five-word shingles.

    Each cluster keeps its lowest ID. Null texts and texts under five words only match texts with
    the same words.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling those that are overrepresented.

    Each source, including null, has its own weight. Sampling uses a hash of the ID and does not
    depend on the text.
    """
    return mix_documents(docs, compute_tempered_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their segments into sequences of 2048 tokens.

    Each document ends with ``END_ID``; a null or empty text yields only that token. The output can
    be passed to ``assemble_sequences``.
    """
    return pack_documents(docs, Vocabulary.load(), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("jaccard_join", keep_first_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
