"""Table readers and writers. Stored data is never overwritten or deleted."""
