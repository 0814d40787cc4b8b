"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory.
All stages preserve the input columns, and the last also adds ``epoch``. See each operator's module
for how it handles nulls, empty and long texts, duplicate rows and extra columns. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from strandwork.llm.corpus import read_corpus_table
from strandwork.llm.decontamination import drop_contaminated
from strandwork.llm.jaccard_join import drop_near_duplicates
from strandwork.llm.language_id import filter_known_languages
from strandwork.llm.personal_data import redact_personal_data
from strandwork.llm.queries import standard_mix, standard_profiles
from strandwork.plans.scratch import keeping_last_table, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return filter_known_languages(docs, standard_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a corpus benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with a placeholder for its type. No documents are dropped."""
    return redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, with one row per document and epoch."""
    return standard_mix(docs).documents()


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("source_mixing", mix_sources),
]


@keeping_last_table()
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the corpus documents, materializing the output of each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
