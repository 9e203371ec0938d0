"""Text quality classification, with or without labelled examples."""
