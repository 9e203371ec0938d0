"""Removal of exact and near-duplicate passages across documents."""
