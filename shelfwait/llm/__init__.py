"""Text corpus preprocessing for language-model training. Not imported by the rest of the library."""
