"""Ingestion jobs for raw API response pages, their layouts and metadata, and boundary notices."""
