"""DataFrame-to-DataFrame operators of the season panel."""
