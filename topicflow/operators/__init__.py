"""DataFrame -> DataFrame transforms; each runs unchanged on batch and streaming input."""
