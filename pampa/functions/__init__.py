"""Column functions: text cleaning, URL keys, HTML main text, JSON lines."""
