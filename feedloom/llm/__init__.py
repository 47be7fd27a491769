"""Operators that prepare text, web and embedding tables for training language models."""
