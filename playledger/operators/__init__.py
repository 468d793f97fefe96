"""DataFrame-to-DataFrame operators over events, catalogue and star tables."""
