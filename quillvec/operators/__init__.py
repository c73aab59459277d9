"""DataFrame-to-DataFrame operations on corpora, vocabularies, vectors and classifiers."""
