"""Jobs over the input tables: each takes a session and the tables folder."""
