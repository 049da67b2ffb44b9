"""Expose the corpus queries as subcommands of ``python -m tradewind.llm``."""

from tradewind.cli import main
from tradewind.llm import queries

_QUERIES = (
    queries.embedding_near_duplicates,
    queries.embedding_neighbors,
    queries.packed_pieces,
    queries.quality_scores,
    queries.simhash_near_duplicates,
    queries.source_mix,
    queries.texts_without_repeats,
    queries.token_counts,
    queries.toxicity_scores,
    queries.wavelet_token_shards,
)

QUERIES = {query.__name__: query for query in _QUERIES}

if __name__ == "__main__":
    main(jobs=QUERIES)
