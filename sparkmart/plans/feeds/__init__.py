"""Feed monitoring: landed files, missing deliveries, and diffs between consecutive snapshots."""
