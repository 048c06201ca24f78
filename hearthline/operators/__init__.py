"""operators of hearthline."""
