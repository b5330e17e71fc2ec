"""DataFrame-to-DataFrame transformations that write no persistent output."""
