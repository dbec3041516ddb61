"""PDF text extraction with a caller-supplied reader, such as one built on ``pypdf``."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from mandilake.documents.admission import with_status

# Returns the text of each page, or raises if the file is unreadable. Runs on the executors.
PdfReader = Callable[[bytes], list[str]]


def extract_pdf_text(pdfs: DataFrame, reader: PdfReader) -> DataFrame:
    """Extract ``text`` from ``content`` and set each PDF's status. An unreadable PDF fails without aborting the job."""

    def read_or_none(content: bytes) -> str | None:
        try:
            return "\n".join(reader(content))
        except Exception:
            return None

    @pandas_udf("string")
    def extract_text_udf(contents: pd.Series) -> pd.Series:
        return pd.Series([read_or_none(content) for content in contents], dtype=object)

    with_text = pdfs.withColumn(
        "text", extract_text_udf.asNondeterministic()("content")
    )
    return with_status(with_text, {"unreadable_pdf": col("text").isNull()})
