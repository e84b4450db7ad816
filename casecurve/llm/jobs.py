"""The operators applied to the tables of a folder.

Each job takes ``(spark, data_dir)`` and reads whole tables: ``documents``, ``pages``,
``embeddings`` and ``labels``, as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecurve.llm.archives import capture_history, write_archives
from casecurve.llm.clusters import cluster_vectors
from casecurve.llm.collocations import collocations
from casecurve.llm.credentials import credentials
from casecurve.llm.embedding_duplicates import linked_vectors
from casecurve.llm.language_model import model_scores
from casecurve.llm.line_duplicates import duplicate_lines
from casecurve.llm.mixing import Mix
from casecurve.llm.near_duplicates import near_duplicates
from casecurve.llm.packing import packed_sequences
from casecurve.llm.personal_data import personal_data
from casecurve.llm.storage import new_folder, stored
from casecurve.llm.top_k import highest_products
from casecurve.llm.toxicity import toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of two-word shingles, its group of near copies and whether it is kept."""
    return near_duplicates(table(spark, data_dir, "documents"), words=2).withColumnRenamed("id", "doc_id")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: its place in the packed sequences and a checksum of its ids."""
    pieces = packed_sequences(table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words the mix of all sources takes, beside its source's target."""
    taken = Mix(table(spark, data_dir, "documents")).taken().withColumnRenamed("id", "doc_id")
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def held_out(id_column: str, parts: int, part: int):
    """Whether a document belongs to the held-out part, by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % parts == part


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity score, learned from the labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1))
    scores = toxicity(table(spark, data_dir, "documents"), labels)
    return scores.select(
        F.col("id").alias("doc_id"),
        F.coalesce(held_out("id", 3, 1), F.lit(False)).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"),
    )


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability under a language model of the documents that are not held out."""
    part = "crc32(CAST(id AS STRING)) % 7"
    return model_scores(table(spark, data_dir, "documents"), f"{part} = 2", f"{part} = 3").withColumnRenamed("id", "doc_id")


def span_summary(found: DataFrame, basic: tuple[str, ...]) -> DataFrame:
    """Counts and a checksum of the spans of the ``basic`` kinds, and all spans as text."""
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.name = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in basic]
    base = listed(F.filter("spans", lambda s: s["name"].isin(*basic)))
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of its e-mail and network addresses, card and phone numbers, and all spans found."""
    return span_summary(personal_data(table(spark, data_dir, "documents")), ("email", "ip", "card", "phone"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of its assigned secrets, access keys and long hexadecimal numbers, and all spans found."""
    return span_summary(credentials(table(spark, data_dir, "documents")), ("assign", "access", "hex"))


def near_copies_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line with any words: its group of near copies and whether it is the one to keep."""
    return duplicate_lines(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner products."""
    return highest_products(table(spark, data_dir, "embeddings"), "id % 50 = 0")


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: how many others are linked with it by a cosine of 0.9, its group and whether it is kept."""
    return linked_vectors(table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into WARC files, and return what the archives hold of each."""
    path = new_folder(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "key", "history")
    return capture_history(spark, path).select(*columns)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: its cluster among 40, its squared distance, and the sums of these distances."""
    found, centroids = cluster_vectors(table(spark, data_dir, "embeddings"))
    found = stored(found, "clusters")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster from here on.
    texts = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids)], "cluster int, components string")
    whole = F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))
    about = inertia.withColumn("inertia", whole).join(texts, "cluster").withColumn("centroid_sha256", F.sha2("components", 256))
    return found.join(F.broadcast(about), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the 2000 phrases whose words occur together far more often than apart."""
    return collocations(table(spark, data_dir, "documents"))
