"""Batch plans: the shared header-level plan, the full batch job and incremental runs."""
