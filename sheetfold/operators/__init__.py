"""DataFrame operators of the record merge: conform, clean, merge, enrich, sort."""
