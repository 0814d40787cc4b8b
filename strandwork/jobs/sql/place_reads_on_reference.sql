FROM read_places
