"""Table maintenance: incremental refreshes, upserts, archiving and exports."""
