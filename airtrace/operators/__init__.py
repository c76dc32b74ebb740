"""DataFrame-to-DataFrame operators: readings, snapshots, lookups, rankings, exports and digests."""
