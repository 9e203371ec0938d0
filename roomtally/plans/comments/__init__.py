"""Text analysis of closing comments."""
