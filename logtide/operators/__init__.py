"""DataFrame-to-DataFrame operators over message logs, keyed tables and offsets."""
