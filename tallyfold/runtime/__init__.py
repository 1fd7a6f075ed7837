"""Cluster runtime utilities: shared storage, size-checked joins and concurrent actions."""
