"""From raw documents to a training mixture, in five stages that each work on what the one before has kept.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir DIR]

Every stage accepts empty input and passes through any columns beyond the ``documents`` schema.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from assaylake.llm.corpus import read_corpus_table
from assaylake.llm.decontamination import drop_contaminated, split_items
from assaylake.llm.mixing import mix_sources
from assaylake.llm.pii import bootstrap_tagger, redact_personal_data
from assaylake.llm.quality import filter_by_quality
from assaylake.llm.simhash import drop_near_duplicates
from assaylake.plans.track import Stage, Track
from assaylake.session import create_session
from assaylake.sources.tables import table_signature
from assaylake.sources.workspace import Workspace, log


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or an outlier for its language and source."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Repeated rows are duplicates, as are all texts without words."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item of the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_personal_data(docs, bootstrap_tagger(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` under ``sf_dir``, passing intermediate outputs between them as Parquet.

    Outputs are stored by stage name in ``work_dir``, so a rerun on the same input files skips completed stages.
    """
    workspace = Workspace(spark, work_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_signature = table_signature(spark, sf_dir, "documents", "benchmark")
    stages = {}
    previous = None

    def load_output(name: str | None) -> DataFrame:
        return workspace.load(name, docs.schema) if name else docs

    def run_stage(name: str, upstream: str | None) -> None:
        output_df = workspace.store(
            name, dict(STAGES)[name](spark, load_output(upstream), sf_dir)
        )
        log.info("Stage %s kept %d documents.", name, output_df.count())

    for name, _ in STAGES[:-1]:
        stages[name], previous = (
            Stage(partial(run_stage, name, previous), previous, input_signature),
            name,
        )
    Track(workspace, stages).run()
    # The caller writes the mixture, since reading it back from Parquet would not preserve row order.
    return STAGES[-1][1](spark, load_output(previous), sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the mixture")
    parser.add_argument(
        "--work-dir",
        help="where to keep each stage's documents, so that a stopped run can resume",
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run(create_session(), options.data_dir, options.work_dir).write.parquet(
        options.output_dir
    )
