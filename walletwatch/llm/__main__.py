"""Run a corpus job from the command line."""

from walletwatch.cli import build_parser, main
from walletwatch.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    queries.embedding_duplicate_groups,
    queries.source_mix,
    queries.sentence_piece_round_trip,
    queries.token_file_round_trip,
    queries.balanced_shards,
)

if __name__ == "__main__":
    main(parser=build_parser({job.__name__: job for job in JOBS}, "walletwatch.llm"))
