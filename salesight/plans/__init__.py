"""Multi-step jobs: storing tables, incremental loads and whole runs."""
