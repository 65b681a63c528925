"""Queries that apply the operators to the corpus tables. Each takes a Spark session and a data directory.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id, quality and toxic for a subset of the
documents; ``benchmark`` has item_id and text; ``embeddings`` has vec_id and embedding.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import toxicity
from tillhouse.llm.batches import use_small_batches
from tillhouse.llm.cross_entropy import cross_entropy_difference
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.languages import identify_languages, train_languages
from tillhouse.llm.license_rules import CORE_RULES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import mix_sources, word_count
from tillhouse.llm.secrets import SIGNATURES, scan_secrets
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.top_k import quantize, top_k_inner_products
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session with small batches for long texts, then read a corpus table."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _join_sorted_distinct(values: Column | str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and detections, with the count and first and last offsets of core matches."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["rule"] < len(CORE_RULES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _join_sorted_distinct("base.label").alias("base_labels"),
        _join_sorted_distinct(F.concat("base.label", "labels")).alias("labels"),
        "score",
        F.expr(
            "array_join(transform(detections, d -> concat_ws(':', d.label, d.start, d.end)), ',') AS detections"
        ),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with per-kind counts and a digest of the signature matches.

    An assignment's span runs from its keyword to the end of its value.
    """

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    kinds = [signature.kind for signature in SIGNATURES]
    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a quarter for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    return toxicity.train_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, holdout flag and toxic sentence spans as start:end."""
    scored = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.expr(
            "array_join(transform(sentences, s -> concat_ws(':', s.start, s.end)), ',') AS sentences"
        ),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product of every 100th embedding, after quantizing to steps of 1/1024."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 1024)
    )
    return top_k_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents when training the prototypes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_languages(docs.filter(~_in_fold(0, 5)))
    )
    return predictions.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same word count with more balanced sources, one row per sampled occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    word_counts = materialize(
        docs.select("doc_id", "source", word_count("text").alias("n_words"))
    )
    mixture = mix_sources(word_counts, tokens=F.col("n_words"))
    weights = mixture.sources.select("source", "weight")
    return lookup(
        mixture.rows,
        weights,
        ["source"],
        spread_by="doc_id",
        null_matches_null=True,
        keys_like=word_counts,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Two documents are connected if the Hamming distance between their fingerprints is at most 4.
    """
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the documents labelled high quality and the corpus."""
    high_quality = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), high_quality
    )
