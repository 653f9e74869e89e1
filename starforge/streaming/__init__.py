"""Live-feed jobs: streaming ingest, running scores, card windows, upserts and quarantine."""
