"""Operators that turn raw document collections into training data for language models."""
