"""sources of hearthline."""
