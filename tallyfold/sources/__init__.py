"""Readers for census tables, landed JSON responses, boundary notices and merger events."""
