"""Jobs that prepare text for training language models: filters, near-copies, tokens and mixes."""
