"""Build a tokenized training mix from raw documents: filter by language, deduplicate, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages but the last
preserve their input schema. `run` writes each stage's output before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebeat import cli
from routebeat.llm import bpe, exact_dedup, language, mixing, near_dedup, vocabularies
from routebeat.llm.frames import read_corpus, repartition_small_table
from routebeat.sinks.tables import write_table
from routebeat.workspace import new_folder, scratch


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the corpus's labelled languages with a probability of at least 0.5.

    Documents whose text is null or has no letters are dropped. A null or incorrect label does not by itself exclude
    a document, but if the corpus has no labels, the model has no languages and every document is dropped.
    """
    return language.filter_identified_languages(
        docs, language.train_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id. Null text counts as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (80% overlap of five-word shingles).

    Rows with no words or a null id are retained, as are all rows that share a retained id.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source (including null) by the square root of its size."""
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs), numbered=False)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its BPE `token_ids`. Null or empty text produces no tokens."""
    vocabulary = bpe.Vocabulary.from_file(
        vocabularies.resolve_tokenizer_path(vocabularies.RANKS_FILE)
    )
    return bpe.with_token_ids(docs, vocabulary).drop("text")


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table, write a table named after each stage and return the last one.

    A stage's intermediate tables are released as soon as its output is written.
    """
    output_root = output_dir or new_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with scratch(spark):
            stage_output = write_table(stage(spark, docs, sf_dir), output_root, name)
        # Row order is significant after source mixing, so don't repartition that stage's output.
        docs = (
            stage_output
            if stage is mix_sources
            else repartition_small_table(stage_output)
        )
    return stage_output


if __name__ == "__main__":
    cli.main(parser=cli.build_parser({"run": run}, purpose=__doc__))
