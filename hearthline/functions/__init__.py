"""functions of hearthline."""
