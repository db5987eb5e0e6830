"""Report queries that run each corpus operator with its production settings.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains the Parquet tables
``documents``, ``embeddings``, ``benchmark`` and ``labels``. Queries that can be expressed in DuckDB
are preceded by the equivalent SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from shelfcast.llm import mixing, sharding
from shelfcast.llm.decontamination import find_benchmark_items
from shelfcast.llm.jaccard_join import similar_groups
from shelfcast.llm.language_id import identify_languages, train_language_model
from shelfcast.llm.license_scan import scan_licenses
from shelfcast.llm.line_dedup import dedup_lines
from shelfcast.llm.secret_scan import GENERIC_RULES, scan_secrets
from shelfcast.llm.top_k import top_k_search
from shelfcast.llm.toxicity import score_toxicity, train_toxicity_model

N_SHARDS = 16
# Target fraction of tokens per language in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_language_mixture(docs: DataFrame) -> mixing.Mixture:
    """Fit sampling rates to ``LANGUAGE_WEIGHTS``, training the domain model on ``lang`` labels."""
    labeled_df = docs.select("doc_id", "text", col("lang").alias("domain"))
    return mixing.fit_mixture(
        docs, mixing.train_domain_model(labeled_df), LANGUAGE_WEIGHTS
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, scale=256
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and its license category."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum for 16 shards of similar byte size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shard_documents(docs, N_SHARDS).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors and its sampling rate in the training mix."""
    mixture = fit_language_mixture(read_table(spark, data_dir, "documents"))
    posteriors = [
        col("posteriors")[lang].alias(f"p_{lang}") for lang in LANGUAGE_WEIGHTS
    ]
    return mixture.rates.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 1) + 1), lambda i: array_to_string(w[i:i + 3], ' ')
    )) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return similar_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a hash for generic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS w, text
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION SELECT true, item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT is_item, id, md5(text) AS version, unnest(list_transform(
        range(1, greatest(len(w) - 4, 1) + 1), lambda i: array_to_string(w[i:i + 4], ' ')
    )) AS shingle
    FROM words WHERE len(w) > 0
), items AS (
    SELECT id, version, shingle, count(*) OVER (PARTITION BY id, version) AS n
    FROM shingles WHERE is_item
), pairs AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / i.n AS containment
    FROM shingles d JOIN items i USING (shingle) WHERE NOT d.is_item
    GROUP BY d.id, i.id, i.version, i.n HAVING 5 * count(*) >= 4 * i.n
), found AS (
    SELECT doc_id, item_id, max(containment) AS containment FROM pairs GROUP BY ALL
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN found USING (doc_id) GROUP BY ALL
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and maximum containment."""
    docs = read_table(spark, data_dir, "documents")
    matches_df = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    agg_exprs = count("*").alias("n"), F.max("containment").alias("best")
    doc_stats_df = matches_df.groupBy("doc_id").agg(*agg_exprs)
    return (
        docs.select("doc_id")
        .join(doc_stats_df, "doc_id", "left")
        .select(
            "doc_id",
            col("n").isNotNull().alias("contaminated"),
            coalesce("n", lit(0)).alias("n_items"),
            coalesce("best", lit(0.0)).alias("containment"),
        )
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    is_held_out = _in_fold(0, of=5)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
