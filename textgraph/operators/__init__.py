"""DataFrame-to-DataFrame operators for text, graphs, shards and run logs."""
