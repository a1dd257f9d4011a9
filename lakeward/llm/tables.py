"""The corpus tables and their declared schemas."""

from lakeward.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Dataset("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Dataset("benchmark", "item_id bigint, text string")
PAGES = Dataset("pages", "page_id bigint, url string, html string")
