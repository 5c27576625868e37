"""Queries that run each corpus operator on a full table, using the corpus build settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, lit, octet_length, sha2, transform

from wattledger.llm import recipe
from wattledger.llm.decontamination import flag_contaminated
from wattledger.llm.frames import text_key, text_or_empty
from wattledger.llm.jaccard.join import jaccard_groups
from wattledger.llm.language_model import score_texts
from wattledger.llm.line_dedup import drop_common_lines
from wattledger.llm.mixing import plan_mixture
from wattledger.llm.recipe import read_table, get_tokenizer_path
from wattledger.llm.runtime import materialize_result
from wattledger.llm.sharding import assign_shards, record_size
from wattledger.llm.token_counts import count_tokens
from wattledger.llm.top_k import is_finite_vector, top_inner_products

COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUANTISATION_STEPS = 64
SHARDS = 24


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to ORC and return their location and checksum from the written files."""
    return recipe.store_tokens(read_table(spark, data_dir, "documents")).checksums()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a rule ensemble trained without the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = recipe.train_quality_model(spark, data_dir).score(
        docs.select("doc_id", "text")
    )
    predicted = (col("score") >= recipe.MIN_QUALITY).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", recipe.is_quality_holdout().alias("held_out"), "score", predicted
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized token budget at the target weights, capped at two epochs, with one row per draw."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(recipe.TRAINING_TOKENIZER),
    )
    metadata_df = materialize_result(
        counts_df.select(
            "doc_id", recipe.domain().alias("domain"), "lang", "source", "n_tokens"
        )
    )
    return plan_mixture(metadata_df, recipe.build_mixture_levels(), max_epochs=2).draw(
        metadata_df
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding, by inner product of integer-quantised vectors."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantised = transform(
        "embedding",
        lambda component: floor(component.cast("double") * QUANTISATION_STEPS),
    )
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    matches = top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)
    return matches.withColumn("score", col("score").try_cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count (Jaccard threshold 0.9 on 3-word shingles)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_groups(docs, width=3, similarity=0.9).drop("text")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents, and return line counts and a hash of each cleaned text."""
    cleaned_df = drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=3, min_length=20
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model and a unigram baseline, both trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", recipe.in_fold(0, 10).alias("held_out")
    )
    scored_df, _ = score_texts(docs, train=~col("held_out"), order=3)
    return scored_df.drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes per shard and co-locating identical texts."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        text_key().alias("text_key"),
    )
    sharded_df = assign_shards(
        materialize_result(records), SHARDS, group=col("text_key"), size=col("size")
    )
    # Balancing by bytes gives no placement guarantee when a shard is added, so grown_shard is null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
