"""Table-level jobs: bronze to silver derivations, the gold refresh, the
daily refresh from landing to gold, backfills, replays and the post-state
merge.  Each job is a chain of DataFrame operators with writes at the end."""
