"""Corpus build configuration: input tables, tokenizers, holdout splits and target mixture."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from wattledger.llm.mixing import MixtureLevel
from wattledger.llm.quality import RuleEnsemble, fit_rule_ensemble
from wattledger.llm.token_store import TokenStore
from wattledger.sources.scratch import Scratch

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0

MIN_QUALITY = 0.7

# Curated sources by domain. All other sources default to the web domain.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.2, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, using the CRC-32 of its id string so other tools can reproduce it."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Return whether a document is in the 25% holdout set excluded from quality model training."""
    return in_fold(2, 4)


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train a rule ensemble on the documents and quality labels in ``data_dir``, excluding the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return fit_rule_ensemble(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def domain() -> Column:
    """Map a document's source to its domain."""
    curated_cases = (
        when(col("source").isin(*sources), name)
        for name, sources in CURATED_SOURCES.items()
    )
    return coalesce(*curated_cases, lit("web"))


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the target mixture hierarchy: weighted domains, weighted languages, then equally weighted sources."""
    return [
        MixtureLevel(domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def store_tokens(docs: DataFrame, path: str | None = None) -> TokenStore:
    """Write the documents' training tokens to ``path``, by default a new directory in the session's scratch space."""
    store = TokenStore(
        docs.sparkSession, path or Scratch(docs.sparkSession).folder.path
    )
    store.write(docs, get_tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID)
    return store
