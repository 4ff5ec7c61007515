"""Graph analytics on the relationships between locations, employers and adverts."""
