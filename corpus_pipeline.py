"""Training corpus pipeline: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which contains the
labels and benchmark tables. Every stage except the last returns retained rows unchanged, including any
extra columns. Texts are never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wattledger.llm import recipe
from wattledger.llm.decontamination import drop_contaminated
from wattledger.llm.jaccard.join import drop_near_duplicates
from wattledger.llm.mixing import plan_mixture
from wattledger.llm.runtime import (
    Workspace,
    materialize_result,
    write_once,
    write_table,
)
from wattledger.llm.token_counts import count_tokens
from wattledger.session import get_session, local_session
from wattledger.sources.folders import Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Fraction of the cleaned corpus's tokens to include in the mixture. Documents are sampled without replacement.
MIXED_SHARE = 0.8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble scores below the quality threshold.

    Null and empty texts are scored normally, duplicate rows get the same result, and scores equal to
    the threshold are kept.
    """
    scored = recipe.train_quality_model(spark, sf_dir).score(
        docs.select("text", struct("*").alias("row"))
    )
    return scored.filter(col("score") >= recipe.MIN_QUALITY).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    All rows in the group with that ID are kept. A null ID is kept only if the group has no non-null ID.
    Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target domain, language and source weights as closely as possible.

    A null language or source forms its own group. Null and empty texts count as zero tokens, and duplicate
    rows are kept or dropped together.
    """
    counted = count_tokens(docs, recipe.get_tokenizer_path(recipe.TRAINING_TOKENIZER))
    mixture = plan_mixture(
        counted, recipe.build_mixture_levels(), share=MIXED_SHARE, max_epochs=1
    )
    return mixture.draw(
        docs.select("doc_id", "lang", "source", struct("*").alias("row"))
    ).select("row.*")


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token store and read back each document's position, length and checksum.

    All rows are written, with null IDs first. A null or empty text is encoded as just the end token.
    """
    return recipe.store_tokens(docs, path).checksums()


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    Output goes to the session's shared directory. Use :func:`run_pipeline` to choose the output directory.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = recipe.read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> str:
    """Write each stage's result to ``output/<stage name>`` and return the token store path.

    Completed stages are skipped, so an interrupted run resumes where it stopped. Use a new ``output``
    whenever the corpus or recipe changes.
    """
    *filter_stages, (final_stage_name, final_stage) = STAGES
    root = Location(spark, output)
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in filter_stages:
        docs = spark.read.parquet(
            write_once(root / name, partial(_write_stage, stage, docs, sf_dir))
        )
    return write_once(
        root / final_stage_name, partial(final_stage, spark, docs, sf_dir)
    )


def _write_stage(stage: Stage, docs: DataFrame, sf_dir: str, path: str) -> None:
    write_table(stage(docs.sparkSession, docs, sf_dir), path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run :func:`run_pipeline` from the command line and print the token store path."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into training tokens."
    )
    parser.add_argument(
        "corpus", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result; give it again to resume"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine and not on a cluster",
    )
    args = parser.parse_args(argv)
    print(
        run_pipeline(
            local_session(args.local) if args.local else get_session(),
            args.corpus,
            args.output,
        )
    )


if __name__ == "__main__":
    main()
