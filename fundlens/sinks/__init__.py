"""Table writers: appends with a row count, partition refreshes and quarantine."""
