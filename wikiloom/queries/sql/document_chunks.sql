{{chunks_of: stored_pages}}
