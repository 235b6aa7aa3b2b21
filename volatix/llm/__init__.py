"""Jobs that prepare text, web pages and vectors as training data."""
