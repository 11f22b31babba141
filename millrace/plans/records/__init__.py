"""Untyped sign-up records: validation, null filtering and a training experiment with an accuracy gate."""
