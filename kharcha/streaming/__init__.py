"""Structured Streaming jobs: expense and delete requests applied as they arrive, and
live month figures kept current while ledger rows stream in."""
