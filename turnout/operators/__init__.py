"""DataFrame transformations, all scoped by ``club_id``."""
