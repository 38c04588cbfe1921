"""From raw documents to training tokens: five stages, each written and read again before the next.

The first four return the documents that they keep, with all columns; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.blocks import stored
from cohortlens.llm.byte_pairs import VOCABULARY, encode_documents, read_ranks
from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.languages import fit_profiles, keep_known_languages, least_closeness
from cohortlens.llm.near_duplicates import keep_one_of_each
from cohortlens.llm.quality_classifier import fit_quality_model, keep_good
from cohortlens.plans.tables import table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, predicts to be bad."""
    return keep_good(docs, fit_quality_model(docs, table(spark, sf_dir, "labels")))


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language in the corpus."""
    profiles = fit_profiles(docs)
    return keep_known_languages(docs, profiles, least_closeness(docs, profiles))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_documents(docs, read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


STAGES = [
    ("quality classifier", filter_quality),
    ("language identification", filter_languages),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
