"""Corpus jobs over the tables of a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (
    bpe_codec,
    centroid_clustering,
    filter_audit,
    language_id,
    license_scan,
    line_dedup,
    near_dedup,
    ngram_quality,
    packing,
    quality_rules,
    secret_scan,
    source_mixing,
    topk_search,
)
from storepulse.llm.text import read


def vocabulary_definition(path: str | None = None) -> str:
    """Content of a byte-level BPE file; by default the one in the folder $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every document without passages that an earlier document or line already has."""
    return line_dedup.dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of their decoded text."""
    definition = vocabulary_definition()
    tokens = bpe_codec.encode(read(spark, data_dir, "documents"), definition)
    return bpe_codec.decode(tokens, definition).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents, by the checksum of their
    id, is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(language_id.sample_passages(docs.filter(~held_out)))
    return language_id.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences and a checksum."""
    pieces = packing.pack(read(spark, data_dir, "documents"), vocabulary_definition())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, a digest of the places that the patterns
    found, and all places with those of known values that stand alone."""
    found = secret_scan.scan_secrets(read(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, secret_scan.NAMES))
    own = F.filter("spans", lambda s: s["kind"] < len(secret_scan.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
            ),
            ",",
        )

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(number(n).alias(f"n_{kind.name}") for n, kind in enumerate(secret_scan.KINDS)),
        F.sha2(listed(own), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the phrases that must stand word for
    word (``n_base``, ``first_word``, ``last_word``, ``base_labels``)."""
    found = license_scan.find_notices(read(spark, data_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(phrases, lambda m: m["first_word"])

    def labels(matches: Column) -> Column:
        distinct = F.array_distinct(F.transform(matches, lambda m: m["label"]))
        return F.array_join(F.sort_array(distinct), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias(
            "score"
        ),
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document; texts labelled as good are the trusted ones."""
    trusted = read(spark, data_dir, "labels").filter("quality = 1")
    return ngram_quality.score_perplexity(read(spark, data_dir, "documents"), trusted)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and rule verdict of every document."""
    return quality_rules.score_quality(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document: three-word shingles, similarity of 0.85."""
    return near_dedup.find_groups(read(spark, data_dir, "documents"), size=3, percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings of highest inner product for every twentieth embedding."""
    vectors = topk_search.whole_vectors(read(spark, data_dir, "embeddings"))
    return topk_search.top_k(vectors, "vec_id % 20 = 0", 20)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, for each language."""
    docs = read(spark, data_dir, "documents")
    masks = filter_audit.text_masks(docs, filter_audit.TEXT_FILTERS, copies="E")
    labels = read(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return filter_audit.audit_orders(masks.join(labels, "id", "left"), "ABCDE")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mix = source_mixing.mix_sources(read(spark, data_dir, "documents"))
    return mix.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia and a digest of its centroid."""
    vectors = centroid_clustering.whole_components(read(spark, data_dir, "embeddings"), size=64)
    clusters, centroids = centroid_clustering.cluster_vectors(vectors)
    names = [(n, ",".join(map(str, centroid))) for n, centroid in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(names, "cluster int, components string")
    # One row for each centroid, so both tables are small enough to broadcast.
    sums = clusters.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = clusters.agg(F.sum("distance").alias("inertia"))
    of_cluster = sums.join(digests, "cluster").join(F.broadcast(total))
    return clusters.join(F.broadcast(of_cluster), "cluster").select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2("components", 256).alias("centroid_sha256"),
    )
