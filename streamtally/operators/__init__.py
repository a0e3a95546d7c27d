"""DataFrame -> DataFrame building blocks: parsing, tokens, counts, windows, sequences, messages."""
