"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.sql import with_columns, aliased_exprs, literal
from fleetmix.llm.language import fit_language_model, identify_language
from fleetmix.llm.main_text import extract_main_text
from fleetmix.llm.mixing import mix_sources
from fleetmix.llm.near_duplicates import group_near_duplicates
from fleetmix.llm.packing import pack_documents
from fleetmix.llm.passages import remove_repeated_passages
from fleetmix.llm.search import quantise, find_top_k_matches
from fleetmix.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from fleetmix.llm.toxicity import fit_toxicity_model, score_toxicity
from fleetmix.llm.training import HOLDOUT_CONDITION
from fleetmix.llm.warc import WarcArchive
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize
from fleetmix.sources.paths import create_scratch_folder

TOXICITY_THRESHOLD = 0.7

_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a hash of the deduplicated text."""
    cleaned = remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    normalised_text_expr = f"trim(regexp_replace(coalesce(text, ''), {literal(_IRREGULAR_WHITESPACE_PATTERN)}, ' '))"
    digest = aliased_exprs(kept_sha256=f"sha2({normalised_text_expr}, 256)")
    return cleaned.select("doc_id", "n_words", "n_removed", *digest)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive and return their record and payload metadata."""
    archive = WarcArchive(spark, create_scratch_folder(spark, "archive"))
    archive.write(PAGES.read(spark, data_dir))
    payload_columns = {
        "payload_bytes": "bigint(length(payload))",
        "payload_digest": "sha1(payload)",
    }
    records = materialize(
        with_columns(archive.read(), **payload_columns).drop("payload", "url")
    )

    responses = records.filter("record_type = 'response'")
    payload_lookup = responses.select(
        *aliased_exprs(refers_to_record="record_id", refers_to="page_id"),
        *payload_columns,
    )
    revisits = records.filter("record_type = 'revisit'").drop(*payload_columns)
    resolved_revisits = lookup_join(
        revisits, payload_lookup.distinct(), ["refers_to_record"]
    )
    pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return pages.select("page_id", *payload_columns, "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the held-out third's labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = fit_toxicity_model(
        docs, LABELS.read(spark, data_dir).filter(f"NOT {HOLDOUT_CONDITION}")
    )
    columns = aliased_exprs(
        held_out=HOLDOUT_CONDITION,
        score="score",
        predicted=f"int(score >= {TOXICITY_THRESHOLD}D)",
    )
    return score_toxicity(docs, model, keep=["doc_id"]).select("doc_id", *columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out third."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = fit_language_model(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    predictions = identify_language(docs, model, keep=["doc_id"])
    return predictions.select(
        "doc_id", *aliased_exprs(held_out=HOLDOUT_CONDITION), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    texts = extract_main_text(PAGES.read(spark, data_dir), keep=["page_id", "url"])
    return with_columns(texts, n_chars="bigint(length(text))")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, with each source weighted by the square root of its size."""
    return mix_sources(DOCUMENTS.read(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = quantise(EMBEDDINGS.read(spark, data_dir))
    matches = find_top_k_matches(vectors.filter("id % 20 = 0"), vectors, k=20)
    return matches.withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, at 80% similarity of two-word shingles."""
    return group_near_duplicates(DOCUMENTS.read(spark, data_dir), shingle_words=2)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each piece's position and token CRC-32."""
    pieces = with_columns(
        pack_documents(DOCUMENTS.read(spark, data_dir)), ids_crc32="crc32(token_ids)"
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
