"""DataFrame-to-DataFrame operators. They never read the clock, collect data or write files."""
