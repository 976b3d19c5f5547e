"""Names and schemas of the corpus tables in a data directory."""

from fleetmix.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
