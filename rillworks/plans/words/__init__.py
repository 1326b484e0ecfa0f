"""Word analytics on the text topic: running counts, windows, sketches and themes."""
