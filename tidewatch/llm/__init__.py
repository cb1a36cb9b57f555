"""Training-data preparation over a corpus of documents, pages, vectors and conversations."""
