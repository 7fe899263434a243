"""Corpus jobs, each of which applies an operator to a full table in a data directory.

The tables are ``documents (doc_id, text, source, ...)``, ``labels (doc_id, toxic)``,
``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``. Jobs that can be expressed
in plain SQL are followed by the equivalent DuckDB query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from marketbars.distributed.checkpoints import new_checkpoint_path
from marketbars.llm import warc
from marketbars.llm.exact_dedup import find_exact_duplicates
from marketbars.llm.jaccard_join import JaccardJoin
from marketbars.llm.license_scan import scan_licenses
from marketbars.llm.mixing import plan_mix, build_linear_schedule
from marketbars.llm.pii import find_pii
from marketbars.llm.pii_patterns import BASE_KINDS
from marketbars.llm.sentence_pieces import encode_documents
from marketbars.llm.suffix_dedup import remove_repeated_substrings
from marketbars.llm.threshold_search import quantise, top_k_search
from marketbars.llm.toxicity import ToxicityModel, fit_toxicity_model

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model."
        )
    return os.path.join(model_dir, "piece_bpe_32k.model")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model, holding out 20% of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_holdout())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = output_dir or new_checkpoint_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.index_records(warc.read_records(spark, archive_dir)).drop(
        "path", "offset"
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER copies AS first_id,
           row_number() OVER (copies ORDER BY page_id NULLS LAST) > 1
               AND strlen(coalesce(html, '')) >= 100 AS is_revisit
    FROM pages WINDOW copies AS (PARTITION BY coalesce(html, ''))
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN first_id END AS refers_to
FROM payloads
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product of each vector whose id is a multiple of 100.

    Embeddings are quantised to units of 1/1024 before scoring.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_k_search(vectors, vectors.where(col("vec_id") % 100 == 0))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) q
    JOIN vectors c ON c.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-known licenses detected in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.8 on 5-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        concat_ws(' ', w[1], w[2], w[3], w[4], w[5])
        FOR w IN list_zip(words, words[2:], words[3:], words[4:], words[5:])
    ][:greatest(len(words) - 4, 1)]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""


def token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, with round-trip and reference parity checks."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, resolve_tokenizer_path(tokenizer_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarise each document's removed and kept text."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document a corpus-sized curriculum samples, and when."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, build_linear_schedule(docs, SOURCE_WEIGHTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scores = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
