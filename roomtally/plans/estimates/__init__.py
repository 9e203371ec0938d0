"""Approximate metrics from mergeable sketches, used where exact results need too large a shuffle."""
