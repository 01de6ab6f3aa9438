"""Names of the tables that jobs write to a store. Streams also declare their own log tables."""

# Raw data from the latest crawl, and rejected input.
RAW_PAGES = "raw_pages"
REJECTED_ITEMS = "rejected_items"
REJECTED_RECORDS = "rejected_records"
REJECTED_RESPONSES = "rejected_responses"

# Current state of the wiki, merged from all loads.
PAGES = "pages"
PAGE_ANCESTORS = "page_ancestors"
PAGE_LABELS = "page_labels"
HIERARCHY = "hierarchy"

# Backlog loads and their staged rows awaiting merge.
FINISHED_LOADS = "finished_loads"
LOADED_PAGES = "loaded_pages"
LOADED_EDGES = "loaded_edges"

# Curated tables.
DOCUMENTS = "dim_documents"
CHUNKS = "fct_chunks"
REMOVED_CHUNKS = "removed_chunks"
CHECK_RESULTS = "check_results"
# The source record that a stream last chunked for each page.
INDEXED_RECORDS = "indexed_records"

# Vectors and the tables derived from them.
VECTORS = "chunk_embeddings"
CANDIDATE_VECTORS = "candidate_embeddings"
QUANTIZED_VECTORS = "quantized_embeddings"
PROJECTION = "projection"
TOPIC_CENTRES = "topic_centres"
CHUNK_INDEX = "chunk_index"
DOCUMENT_INDEX = "document_index"
CODED_VECTORS = "coded_embeddings"
CODED_CELLS = f"{CODED_VECTORS}_cells"
CODEBOOK = "codebook"
SEARCH_EFFORT = "search_effort"

# Cached model responses, keyed by prompt.
ANSWER_CACHE = "answer_cache"

# Trained models.
LABEL_CLASSES = "label_classes"
LABEL_TERMS = "label_terms"
RERANKER_WEIGHTS = "reranker_weights"
