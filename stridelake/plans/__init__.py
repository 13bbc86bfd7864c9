"""Published queries and jobs over the landed tables under one folder."""
