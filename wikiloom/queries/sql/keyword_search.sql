{{best_five: ({{bm25}})}}
