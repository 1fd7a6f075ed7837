"""Reconciliation checks across fact families."""
