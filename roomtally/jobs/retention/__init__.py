"""Data retention jobs: expire old rooms and apply user erasure requests."""
