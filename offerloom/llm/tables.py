"""Input tables in a corpus directory. Each is a Parquet file or directory, ``<name>.parquet``."""

from pyspark.sql.types import ArrayType

from offerloom.schemas import DOUBLE, INT, LONG, STRING, build_schema
from offerloom.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    build_schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG),
    has_documents=True,
)
WEB_PAGES = InputTable(
    "pages", build_schema(page_id=LONG, url=STRING, html=STRING), has_documents=True
)
LABELS = InputTable("labels", build_schema(doc_id=LONG, quality=INT, toxic=INT))
EMBEDDINGS = InputTable(
    "embeddings", build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))
)
