"""DataFrame-to-DataFrame operators, valid for batch and streaming input."""
