"""streaming of hearthline."""
