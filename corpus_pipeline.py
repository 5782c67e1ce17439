"""Build a training mix from raw documents: language and toxicity filters, deduplication, decontamination and mixing.

Each stage takes the session, the output of the previous stage, and the directory containing the
corpus tables. Models are trained on those tables, so a document's score does not depend on the other
input rows. Extra columns pass through, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from growthledger.llm.decontamination import drop_contaminated
from growthledger.llm.language import fit_language_model, keep_languages
from growthledger.llm.mixing import mix_sources
from growthledger.llm.queries import TRAINING_MIX, read_table, table_path
from growthledger.llm.simhash import drop_near_duplicates
from growthledger.llm.span_labels import labelled_sample, with_cue_spans
from growthledger.llm.stages import stored_stage, version_of
from growthledger.llm.toxicity import drop_toxic, fit_toxicity_model
from growthledger.session import build_session
from growthledger.storage.folders import new_scratch_folder

TABLES = ("documents", "labels", "benchmark")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not identified as one of the corpus languages.

    Each row is classified on its full text only, so null ids, null labels and duplicate rows have no effect.
    """
    return keep_languages(
        docs, fit_language_model(read_table(spark, sf_dir, "documents"))
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5, scoring each row on its full text only.

    Null and empty texts are kept. If the corpus has no labels, all rows are kept.
    """
    labelled = labelled_sample(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(with_cue_spans(labelled)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate texts, including identical rows, keeping the smallest id (nulls last).

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even with up to 20% of its words edited.

    Each row is checked on its full text only. Null and empty texts are kept, as are all rows if the benchmark is empty.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, with at most two copies each, numbered in the `copy` column.

    Null is treated as its own source, duplicate rows count separately, and texts with no words are dropped.
    """
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Build the training mix, checkpointing each stage's output as Parquet in the shared directory.

    If `store` is set, checkpoints are written there, and a rerun on the same files resumes after the last
    completed stage. The run restarts if any table's files have changed. Use a new store after modifying a stage.
    """
    if store is None:
        checkpoint_dir = new_scratch_folder(spark, "corpus")
    else:
        checkpoint_dir = f"{store}/corpus-{version_of(spark, [table_path(sf_dir, name) for name in TABLES])}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_stage(
            spark, checkpoint_dir, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Entry point for `spark-submit`."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus of raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help=f"the folder with the Parquet tables {', '.join(TABLES)}"
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--store",
        help="a shared folder for the stages' results, from which a stopped run goes on",
    )
    args = parser.parse_args()
    run(build_session(), args.corpus, args.store).write.parquet(args.output)


if __name__ == "__main__":
    main()
