"""Incremental jobs: transaction lines read as a stream, and weekly upserts."""
