"""DataFrame-to-DataFrame operators of the verification pipeline."""
