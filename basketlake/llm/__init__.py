"""Training-data operators over text, chat and embedding tables."""
