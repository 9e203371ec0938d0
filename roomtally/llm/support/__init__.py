"""Shared utilities for corpus operators: array kernels, model fitting and skew-safe helpers."""
