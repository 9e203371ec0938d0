"""The ten monthly report tables."""
