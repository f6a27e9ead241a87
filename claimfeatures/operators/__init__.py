"""DataFrame-to-DataFrame operators of the feature pipeline."""
