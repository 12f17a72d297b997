"""DataFrame-to-DataFrame operators of the lending book."""
