"""Exact nearest neighbor search over document chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mandilake.business import require_between
from mandilake.documents.admission import READY
from mandilake.documents.embedding import EmbeddingModel, embed, hashed_words
from mandilake.functions.text import is_blank
from mandilake.operators.nearest import is_valid_embedding, find_nearest_neighbors

DEFAULT_TOP_K = 5
MAX_TOP_K = 100

# These columns identify a chunk and, in this order, break ties in similarity.
CHUNK_KEY = ("document_id", "chunk_index", "chunk_id")


def searchable_chunks(chunks: DataFrame, register: DataFrame) -> DataFrame:
    """Return the chunks that have a valid embedding and belong to a ready document."""
    ready_documents = register.filter(col("status") == READY)
    return chunks.filter(is_valid_embedding("embedding")).join(
        ready_documents, "document_id", "left_semi"
    )


def search_exact(
    searches: DataFrame, candidates: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` candidates by dot product for each search with query text and a valid embedding."""
    require_between("k", k, 1, MAX_TOP_K)
    return as_hits(
        find_nearest_neighbors(
            valid_searches(searches), candidates, "search_id", CHUNK_KEY, k
        )
    )


def search_by_text(
    searches: DataFrame,
    candidates: DataFrame,
    k: int = DEFAULT_TOP_K,
    model: EmbeddingModel = hashed_words,
) -> DataFrame:
    """Embed the query text and run ``search_exact``. ``model`` must be the one used to embed the candidates."""
    return search_exact(
        searches.withColumn("embedding", embed("query_text", model)), candidates, k
    )


def with_filenames(hits: DataFrame, register: DataFrame) -> DataFrame:
    """Add the source document's ``filename`` to each hit."""
    joined = hits.join(register.select("document_id", "filename"), "document_id")
    return joined.select(*hits.drop("score").columns, "filename", "score")


def valid_searches(searches: DataFrame) -> DataFrame:
    """Return the ID and embedding of each search with non-blank query text and a valid embedding."""
    return searches.filter(
        ~is_blank(col("query_text")) & is_valid_embedding("embedding")
    ).select("search_id", "embedding")


def as_hits(matches: DataFrame) -> DataFrame:
    """Convert nearest neighbor matches to the hit schema, with the rounded similarity as ``score``."""
    score = F.round("similarity", 4).alias("score")
    return matches.select(
        "search_id", "hit_rank", "chunk_id", "document_id", "chunk_index", score
    )
