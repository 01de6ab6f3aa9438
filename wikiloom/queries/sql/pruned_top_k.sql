{{best_five: ({{cosines}})}}
