"""Operators that prepare text and embeddings as language-model training data:
URL rules, near-duplicate detection, classifiers, token counts, byte-pair
coding, sequence packing and nearest-neighbour search."""
