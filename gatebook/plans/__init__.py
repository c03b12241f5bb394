"""Plan shapes that the operators share, each built to hold when one key has a third of all rows."""
