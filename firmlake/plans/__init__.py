"""The jobs that build and maintain the lake: ingest, load, profile, merge, backfill and publish."""
