"""Batch jobs that load downloaded data through the Bronze, Silver and Gold layers."""
