"""The fifteen table loads of the star schema. ``entry_points`` runs them; the other modules implement them."""
