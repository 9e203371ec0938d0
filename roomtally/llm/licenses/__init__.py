"""Detection of licences declared in documents."""
