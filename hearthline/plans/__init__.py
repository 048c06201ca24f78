"""plans of hearthline."""
