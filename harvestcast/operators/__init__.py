"""Lazy DataFrame-to-DataFrame transformations with no file I/O."""
