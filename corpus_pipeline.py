"""Pack raw documents into training sequences: `python corpus_pipeline.py DATA_DIR OUTPUT`.

Each stage reads the previous stage's output. All stages except the last return documents.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.sql import with_columns
from fleetmix.llm.language import fit_language_model, identify_language
from fleetmix.llm.mixing import mix_sources
from fleetmix.llm.near_duplicates import drop_near_duplicates
from fleetmix.llm.packing import pack_documents
from fleetmix.llm.passages import remove_repeated_passages
from fleetmix.llm.tables import DOCUMENTS
from fleetmix.operators.lineage import discard, retain_materialized, materialize
from fleetmix.session import build_session
from fleetmix.sources.paths import scratch_scope

MIN_LANGUAGE_SCORE = 0.4


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    The model is trained on the input's `lang` column, and a null `lang` is filled with the
    prediction. If no document is labelled, language detection is skipped and every document
    containing a letter is kept.
    """
    docs = docs.select(*DOCUMENTS.columns)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\pL"))
    accepted_df = identify_language(docs, model).filter(
        f"score >= {MIN_LANGUAGE_SCORE}D"
    )
    return with_columns(accepted_df, lang="coalesce(lang, lang_pred)").select(
        *DOCUMENTS.columns
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster sharing 80% of its five-word shingles."""
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document; drop documents this empties."""
    cleaned_df = remove_repeated_passages(docs.select(*DOCUMENTS.columns))
    remaining_df = cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
    recounted_df = with_columns(
        remaining_df, n_chars="IF(n_removed = 0, n_chars, length(text))"
    )
    return recounted_df.select(*DOCUMENTS.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting sources by sqrt(size). Upsampled rows keep their id."""
    return mix_sources(docs.select(*DOCUMENTS.columns)).select(*DOCUMENTS.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of at most 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        with scratch_scope():
            result_df = retain_materialized(materialize(stage(spark, docs, sf_dir)))
        if stage_index:
            discard(docs)
        docs = result_df
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
