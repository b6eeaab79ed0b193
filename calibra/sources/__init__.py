"""Table sources and sinks: input folders, snapshots, shards, bundles."""
