"""Graph analytics with cards as nodes and successful transfers as edges."""
