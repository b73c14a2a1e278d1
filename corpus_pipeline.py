"""Five-stage pipeline that turns raw documents into a training mix. Each stage reads the previous stage's output.

A stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and returns the columns of the
documents table, dropping any others. Empty input produces empty output, long texts are never truncated on read, and
``lang`` and ``n_chars`` never affect filtering or sampling.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.decontamination import find_benchmark_leaks
from pricewright.llm.mixing import mix_sources, assign_cyclic_weights, select_mixture
from pricewright.llm.near_dedup import MinHashConfig, drop_near_duplicates
from pricewright.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_table,
    read_training_labels,
)
from pricewright.llm.suffix_dedup import remove_repeated_passages
from pricewright.llm.toxicity import fit_toxicity_model
from pricewright.runtime.session import build_session
from pricewright.runtime.storage import materialize_steps

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_REPEAT_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Null and empty texts are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    scored_df = fit_toxicity_model(docs, read_training_labels(spark, sf_dir)).transform(
        docs
    )
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with MinHash, keeping the smallest ID per cluster and one copy of duplicate rows.

    Rows with blank text or a null ID are not clustered.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), MinHashConfig(shingle_words=5, min_percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of 50 or more words, and drop documents left empty as a result.

    Passages are removed at word boundaries, so the text stays valid. Rows without a repeated passage, including
    those with null text, are unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select(*DOCUMENT_COLUMNS), MIN_REPEAT_WORDS, "words"
    )
    has_removals = F.col("n_removed") > 0
    remaining_text = F.col("kept").cast("string")
    updates = {"text": remaining_text, "n_chars": F.length(remaining_text)}
    return (
        deduped_df.filter(~has_removals | (F.col("n_removed") < F.col("n_tokens")))
        .withColumns(
            {
                name: F.when(has_removals, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = find_benchmark_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, using the input word count as the budget.

    Returns one row per sampled copy, numbered by ``copy``. A null source is treated as a separate source.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return select_mixture(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", keep_first_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet for the next stage.

    Once a stage's output is written, the previous output and the stage's temporary tables are deleted. Shared storage
    therefore holds at most two versions of the corpus, and only the training mix at the end.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        return materialize_steps(
            spark, name, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)
