"""History that a full reload loses, built from the feed: daily snapshots, posting versions and lifetimes."""
