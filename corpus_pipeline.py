"""Pipeline from raw documents to token ids in training order.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet to shared storage, so executor loss never recomputes a completed
stage. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from marketbars.distributed.checkpoints import releasing_shuffles, checkpoint_to_parquet
from marketbars.llm.exact_dedup import drop_exact_duplicates
from marketbars.llm.jaccard_join import JaccardJoin
from marketbars.llm.mixing import (
    with_stored_position,
    mix_documents,
    build_linear_schedule,
)
from marketbars.llm.queries import (
    SOURCE_WEIGHTS,
    resolve_tokenizer_path,
    read_table,
    toxicity_model,
)
from marketbars.llm.sentence_pieces import encode_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on ``sf_dir`` labels. Null text scores as empty."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all documents with no words."""
    return JaccardJoin(docs).drop_near_duplicates()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order documents to match the source weights, dropping those with no words."""
    return mix_documents(docs, build_linear_schedule(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's verified SentencePiece ids and training position. Null text has no ids."""
    return encode_documents(
        with_stored_position(docs), resolve_tokenizer_path(), keep=["position"]
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. Empty input gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
