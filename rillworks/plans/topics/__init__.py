"""Topic-level plans: consumption, archiving, offsets, traffic and sessions."""
