"""Update stored tables without a full rebuild: appends, merges and incremental refresh."""
