{{audit}}
