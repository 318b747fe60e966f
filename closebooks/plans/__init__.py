"""Extracts and reconciliations: DataFrame in, typed DataFrame out."""
