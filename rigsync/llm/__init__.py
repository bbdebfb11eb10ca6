"""Operators that prepare text and embedding tables for model training."""
