"""The batch jobs that move prices from the feed through Bronze and Silver into the warehouse."""
