"""Reports built as lazy DataFrame plans over the catalogue and the ratings log."""
